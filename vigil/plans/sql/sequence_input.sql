-- Panel vitals for hours 0 to 6 of each included stay with its in-hospital death label.
SELECT p.icustay_id, p.hr, p.heartrate, p.sysbp, p.diabp, p.meanbp, p.resprate, p.spo2, c.hospital_expire_flag
FROM panel p JOIN cohort c ON c.icustay_id = p.icustay_id
WHERE p.hr BETWEEN 0 AND 6
