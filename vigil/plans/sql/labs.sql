-- Hourly means of nineteen laboratory measures per admission of an included stay.
WITH lab AS (
    SELECT le.hadm_id, le.itemid, le.valuenum AS v,
           CAST(ceil(date_diff('microsecond', c.intime, le.charttime) / 3600000000.0) AS INTEGER) AS hr
    FROM labevents le
    JOIN cohort c ON c.hadm_id = le.hadm_id AND c.excluded = 0
    WHERE le.itemid IN (50868, 50862, 51144, 50882, 50885, 50912, 50902, 50931, 51221, 51222, 50813,
                        51265, 50971, 51275, 51237, 51274, 50983, 51006, 51300, 51301)
)
SELECT hadm_id, hr,
       avg(CASE WHEN itemid = 50868 AND v > 0 AND v <= 10000 THEN v END) AS aniongap,
       avg(CASE WHEN itemid = 50862 AND v > 0 AND v <= 10 THEN v END) AS albumin,
       avg(CASE WHEN itemid = 51144 AND v > 0 AND v <= 100 THEN v END) AS bands,
       avg(CASE WHEN itemid = 50882 AND v > 0 AND v <= 10000 THEN v END) AS bicarbonate,
       avg(CASE WHEN itemid = 50885 AND v > 0 AND v <= 150 THEN v END) AS bilirubin,
       avg(CASE WHEN itemid = 50912 AND v > 0 AND v <= 150 THEN v END) AS creatinine,
       avg(CASE WHEN itemid = 50902 AND v > 0 AND v <= 10000 THEN v END) AS chloride,
       avg(CASE WHEN itemid = 50931 AND v > 0 AND v <= 10000 THEN v END) AS glucose,
       avg(CASE WHEN itemid = 51221 AND v > 0 AND v <= 100 THEN v END) AS hematocrit,
       avg(CASE WHEN itemid = 51222 AND v > 0 AND v <= 50 THEN v END) AS hemoglobin,
       avg(CASE WHEN itemid = 50813 AND v > 0 AND v <= 50 THEN v END) AS lactate,
       avg(CASE WHEN itemid = 51265 AND v > 0 AND v <= 10000 THEN v END) AS platelet,
       avg(CASE WHEN itemid = 50971 AND v > 0 AND v <= 30 THEN v END) AS potassium,
       avg(CASE WHEN itemid = 51275 AND v > 0 AND v <= 150 THEN v END) AS ptt,
       avg(CASE WHEN itemid = 51237 AND v > 0 AND v <= 50 THEN v END) AS inr,
       avg(CASE WHEN itemid = 51274 AND v > 0 AND v <= 150 THEN v END) AS pt,
       avg(CASE WHEN itemid = 50983 AND v > 0 AND v <= 200 THEN v END) AS sodium,
       avg(CASE WHEN itemid = 51006 AND v > 0 AND v <= 300 THEN v END) AS bun,
       avg(CASE WHEN itemid IN (51300, 51301) AND v > 0 AND v <= 1000 THEN v END) AS wbc
FROM lab
GROUP BY hadm_id, hr
