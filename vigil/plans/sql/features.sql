-- Stay features: summaries of the panel over hours 0 to {horizon}, with outcome and static columns.
WITH agg AS (
    SELECT p.subject_id, p.hadm_id, p.icustay_id,
       {summaries}
    FROM panel p
    WHERE p.hr >= 0 AND p.hr <= {horizon}
    GROUP BY p.subject_id, p.hadm_id, p.icustay_id
)
SELECT a.subject_id, a.hadm_id, a.icustay_id, c.dbsource, c.expire_flag, c.hospital_expire_flag,
       c.deathtime_hours, c.hosp_deathtime_hours, c.age, c.gender, c.ethnicity, c.admission_type,
       c.icustay_num, a.* EXCLUDE (subject_id, hadm_id, icustay_id)
FROM agg a JOIN cohort c ON c.icustay_id = a.icustay_id
