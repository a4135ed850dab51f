-- Hourly panel: grid rows left-joined to the hourly tables, measures merged by source priority.
SELECT g.subject_id, g.hadm_id, g.icustay_id, g.hr,
       v.heartrate, v.sysbp, v.diabp, v.meanbp, v.resprate,
       c.gcs, c.gcseyes, c.gcsverbal, c.gcsmotor, c.endotrachflag,
       b.po2 AS bg_po2, b.pco2 AS bg_pco2, b.pao2fio2ratio AS bg_pao2fio2ratio, b.ph AS bg_ph,
       b.baseexcess AS bg_baseexcess, b.totalco2 AS bg_totalco2,
       b.carboxyhemoglobin AS bg_carboxyhemoglobin, b.methemoglobin AS bg_methemoglobin,
       l.aniongap, l.albumin, l.bands,
       coalesce(l.bicarbonate, b.bicarbonate) AS bicarbonate,
       l.bilirubin, l.bun, b.calcium,
       coalesce(l.chloride, b.chloride) AS chloride,
       l.creatinine,
       coalesce(l.glucose, b.glucose, v.glucose) AS glucose,
       coalesce(l.hematocrit, b.hematocrit) AS hematocrit,
       coalesce(l.hemoglobin, b.hemoglobin) AS hemoglobin,
       l.inr,
       coalesce(l.lactate, b.lactate) AS lactate,
       l.platelet,
       coalesce(l.potassium, b.potassium) AS potassium,
       l.ptt,
       coalesce(l.sodium, b.sodium) AS sodium,
       coalesce(b.so2, v.spo2) AS spo2,
       coalesce(b.temperature, v.tempc) AS tempc,
       l.wbc, u.urineoutput
FROM grid g
LEFT JOIN vitals v ON v.icustay_id = g.icustay_id AND v.hr = g.hr
LEFT JOIN gcs c ON c.icustay_id = g.icustay_id AND c.hr = g.hr
LEFT JOIN urine u ON u.icustay_id = g.icustay_id AND u.hr = g.hr
LEFT JOIN labs l ON l.hadm_id = g.hadm_id AND l.hr = g.hr
LEFT JOIN arterial_gas b ON b.hadm_id = g.hadm_id AND b.hr = g.hr
