-- Latest charted SpO2 in the two hours up to each candidate sample.
WITH sp AS (
    SELECT hadm_id, charttime, avg(valuenum) AS spo2
    FROM chartevents
    WHERE itemid IN (646, 220277) AND valuenum > 0 AND valuenum <= 100 AND error IS DISTINCT FROM 1
    GROUP BY hadm_id, charttime
), m AS (
    SELECT s.hadm_id, s.charttime, s.hr, sp.spo2,
           row_number() OVER (PARTITION BY s.hadm_id, s.charttime ORDER BY sp.charttime DESC NULLS LAST) AS rn
    FROM gas_samples s
    LEFT JOIN sp ON sp.hadm_id = s.hadm_id
                AND sp.charttime BETWEEN s.charttime - INTERVAL 2 HOUR AND s.charttime
)
SELECT hadm_id, charttime, hr, spo2 FROM m WHERE rn = 1
