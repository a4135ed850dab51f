-- Time-to-death class of included stays that died in hospital with a non-negative death time.
SELECT icustay_id, subject_id, hosp_deathtime_hours,
       CAST(CASE WHEN hosp_deathtime_hours < 24 THEN 0 WHEN hosp_deathtime_hours < 168 THEN 1 ELSE 2 END AS INTEGER)
           AS death_class
FROM cohort
WHERE excluded = 0 AND hospital_expire_flag = 1 AND hosp_deathtime_hours >= 0
