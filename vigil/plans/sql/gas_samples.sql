-- Candidate samples (pO2 present) of admissions with an included stay; hr from the lowest stay id.
SELECT g.*, CAST(ceil(date_diff('microsecond', a.intime, g.charttime) / 3600000000.0) AS INTEGER) AS hr
FROM blood_gas g
JOIN (SELECT hadm_id, arg_min(intime, icustay_id) AS intime FROM cohort WHERE excluded = 0 GROUP BY hadm_id) a
  ON a.hadm_id = g.hadm_id
WHERE g.po2 IS NOT NULL
