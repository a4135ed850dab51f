-- Latest charted FiO2 (percent) in the four hours up to each candidate sample.
WITH fi AS (
    SELECT hadm_id, charttime,
           max(CASE WHEN itemid = 190 AND valuenum > 0.20 AND valuenum <= 1 THEN valuenum * 100
                    WHEN itemid IN (3420, 3422) THEN valuenum
                    WHEN itemid = 223835 AND valuenum >= 0.21 AND valuenum <= 1 THEN valuenum * 100
                    WHEN itemid = 223835 AND valuenum >= 21 AND valuenum <= 100 THEN valuenum END) AS fio2_chartevents
    FROM chartevents
    WHERE itemid IN (190, 3420, 3422, 223835) AND valuenum > 0 AND valuenum < 100
      AND error IS DISTINCT FROM 1
    GROUP BY hadm_id, charttime
), m AS (
    SELECT s.hadm_id, s.charttime, s.hr, fi.fio2_chartevents,
           row_number() OVER (PARTITION BY s.hadm_id, s.charttime ORDER BY fi.charttime DESC NULLS LAST) AS rn
    FROM gas_samples s
    LEFT JOIN fi ON fi.hadm_id = s.hadm_id
                AND fi.charttime BETWEEN s.charttime - INTERVAL 4 HOUR AND s.charttime
                AND fi.fio2_chartevents > 0
)
SELECT hadm_id, charttime, hr, fio2_chartevents FROM m WHERE rn = 1
