-- Study cohort: heart-rate bounds, demographics, outcomes and exclusion flags per ICU stay.
WITH hr_bounds AS (
    SELECT ce.icustay_id,
           date_trunc('hour', min(ce.charttime) + INTERVAL 59 MINUTE) AS intime_hr,
           date_trunc('hour', max(ce.charttime) + INTERVAL 59 MINUTE) AS outtime_hr
    FROM icustays icu
    JOIN chartevents ce
      ON icu.icustay_id = ce.icustay_id
     AND ce.charttime > icu.intime - INTERVAL 12 HOUR
     AND ce.charttime < icu.outtime + INTERVAL 12 HOUR
    WHERE ce.itemid IN (211, 220045)
    GROUP BY ce.icustay_id
), numbered AS (
    SELECT icu.*, b.intime_hr, b.outtime_hr,
           row_number() OVER (PARTITION BY icu.subject_id ORDER BY b.intime_hr, icu.icustay_id) AS icustay_num
    FROM icustays icu JOIN hr_bounds b ON b.icustay_id = icu.icustay_id
), joined AS (
    SELECT n.*, a.admittime, a.dischtime, a.deathtime, a.admission_type, a.ethnicity, a.diagnosis,
           a.hospital_expire_flag, a.has_chartevents_data, p.gender, p.dob, p.dod, p.expire_flag,
           -- age in years to 4 places, rounded half up in exact integer arithmetic
           (2 * 10000000 * date_diff('day', CAST(p.dob AS DATE), CAST(a.admittime AS DATE)) + 365242)
               // 730484 / 10000.0 AS age_years
    FROM numbered n
    JOIN admissions a ON a.hadm_id = n.hadm_id
    JOIN patients p ON p.subject_id = n.subject_id
), flagged AS (
    SELECT *,
           CASE WHEN age_years <= 16 OR age_years > 89 THEN 1 ELSE 0 END AS f_adult,
           CASE WHEN has_chartevents_data = 0 OR intime IS NULL OR outtime IS NULL
                     OR intime_hr IS NULL OR outtime_hr IS NULL THEN 1 ELSE 0 END AS f_valid,
           CASE WHEN outtime_hr - intime_hr <= INTERVAL 4 HOUR THEN 1 ELSE 0 END AS f_4hr,
           CASE WHEN outtime_hr - intime_hr <= INTERVAL 1 HOUR THEN 1 ELSE 0 END AS f_1hr,
           CASE WHEN deathtime IS NOT NULL AND (lower(diagnosis) LIKE '%organ doner%'
                                                OR lower(diagnosis) LIKE '%doner account%') THEN 1 ELSE 0 END AS f_donor
    FROM joined
)
SELECT subject_id, hadm_id, icustay_id, dbsource,
       CAST(intime_hr AS TIMESTAMP) AS intime, CAST(outtime_hr AS TIMESTAMP) AS outtime,
       CAST(age_years AS DOUBLE) AS age, gender, ethnicity, admission_type,
       CAST(icustay_num AS INTEGER) AS icustay_num, hospital_expire_flag, expire_flag,
       CASE WHEN dod <= admittime + INTERVAL 30 DAY THEN 1 ELSE 0 END AS thirtyday_expire_flag,
       los AS icu_los,
       date_diff('microsecond', admittime, dischtime) / 86400000000.0 AS hosp_los,
       CAST(ceil(date_diff('microsecond', intime_hr, deathtime) / 3600000000.0) AS BIGINT) AS hosp_deathtime_hours,
       CAST(ceil(date_diff('microsecond', intime_hr, dod) / 3600000000.0) AS BIGINT) AS deathtime_hours,
       deathtime AS deathtime_check,
       f_adult AS exclusion_adult, f_valid AS exclusion_valid_data, f_4hr AS exclusion_short_stay_4hr,
       f_1hr AS exclusion_short_stay_1hr, f_donor AS exclusion_organ_donor,
       greatest(f_adult, f_valid, f_1hr, f_donor) AS excluded
FROM flagged
