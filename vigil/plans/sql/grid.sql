-- Hourly grid of included stays: hours -24 through the stay's last whole hour.
SELECT subject_id, hadm_id, icustay_id, CAST(unnest(generate_series(-24, last_hr)) AS INTEGER) AS hr
FROM (
    SELECT subject_id, hadm_id, icustay_id,
           CAST(ceil(date_diff('microsecond', intime, outtime) / 3600000000.0) AS BIGINT) AS last_hr
    FROM cohort WHERE excluded = 0
) s
