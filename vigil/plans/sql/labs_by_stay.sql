-- Hourly means of nineteen laboratory measures per included stay, from positive values only.
WITH measure(itemid, name, most) AS (
    VALUES (50868, 'aniongap', 10000), (50862, 'albumin', 10), (51144, 'bands', 100), (50882, 'bicarbonate', 10000),
           (50885, 'bilirubin', 150), (50912, 'creatinine', 150), (50902, 'chloride', 10000), (50931, 'glucose', 10000),
           (51221, 'hematocrit', 100), (51222, 'hemoglobin', 50), (50813, 'lactate', 50), (51265, 'platelet', 10000),
           (50971, 'potassium', 30), (51275, 'ptt', 150), (51237, 'inr', 50), (51274, 'pt', 150), (50983, 'sodium', 200),
           (51006, 'bun', 300), (51300, 'wbc', 1000), (51301, 'wbc', 1000)
), lab AS (
    SELECT c.icustay_id, CAST(ceil(date_diff('microsecond', c.intime, le.charttime) / 3600000000.0) AS INTEGER) AS hr,
           m.name, CASE WHEN le.valuenum <= m.most THEN le.valuenum END AS v
    FROM labevents le
    JOIN measure m ON m.itemid = le.itemid
    JOIN cohort c ON c.hadm_id = le.hadm_id AND c.excluded = 0
    WHERE le.valuenum > 0
)
SELECT icustay_id, hr, avg(v) FILTER (name = 'aniongap') AS aniongap,
       avg(v) FILTER (name = 'albumin') AS albumin,
       avg(v) FILTER (name = 'bands') AS bands,
       avg(v) FILTER (name = 'bicarbonate') AS bicarbonate,
       avg(v) FILTER (name = 'bilirubin') AS bilirubin,
       avg(v) FILTER (name = 'creatinine') AS creatinine,
       avg(v) FILTER (name = 'chloride') AS chloride,
       avg(v) FILTER (name = 'glucose') AS glucose,
       avg(v) FILTER (name = 'hematocrit') AS hematocrit,
       avg(v) FILTER (name = 'hemoglobin') AS hemoglobin,
       avg(v) FILTER (name = 'lactate') AS lactate,
       avg(v) FILTER (name = 'platelet') AS platelet,
       avg(v) FILTER (name = 'potassium') AS potassium,
       avg(v) FILTER (name = 'ptt') AS ptt,
       avg(v) FILTER (name = 'inr') AS inr,
       avg(v) FILTER (name = 'pt') AS pt,
       avg(v) FILTER (name = 'sodium') AS sodium,
       avg(v) FILTER (name = 'bun') AS bun,
       avg(v) FILTER (name = 'wbc') AS wbc
FROM lab
GROUP BY icustay_id, hr
