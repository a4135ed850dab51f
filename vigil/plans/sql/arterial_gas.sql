-- Hourly arterial blood gases: latest samples of each (admission, hr) that are arterial by label or score.
WITH latest AS (
    SELECT *, max(charttime) OVER (PARTITION BY hadm_id, hr) AS last_time FROM arterial_score
), kept AS (
    SELECT *, coalesce(fio2, fio2_chartevents) AS f
    FROM latest
    WHERE charttime = last_time AND (specimen = 'ART' OR specimen_prob > 0.75)
)
SELECT hadm_id, hr, charttime, specimen,
       CASE WHEN specimen IS NOT NULL THEN specimen WHEN specimen_prob > 0.75 THEN 'ART' END AS specimen_pred,
       specimen_prob, po2, so2, spo2, pco2, fio2, fio2_chartevents, aado2,
       CASE WHEN po2 IS NOT NULL AND pco2 IS NOT NULL AND f IS NOT NULL
            THEN (f / 100) * (760 - 47) - (pco2 / 0.8) - po2 END AS aado2_calc,
       CASE WHEN po2 IS NOT NULL AND f IS NOT NULL THEN po2 / (f * 0.01) END AS pao2fio2ratio,
       requiredo2, peep, o2flow, ph, baseexcess, bicarbonate, totalco2, hematocrit, hemoglobin,
       carboxyhemoglobin, methemoglobin, chloride, calcium, sodium, potassium, lactate, glucose,
       temperature, intubated, tidalvolume, ventilationrate, ventilator
FROM kept
