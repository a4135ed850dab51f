-- Hourly means of eight vital signs per included stay after error, range and unit cleaning.
WITH ev AS (
    SELECT ce.icustay_id, ce.itemid, ce.valuenum AS v,
           CAST(ceil(date_diff('microsecond', c.intime, ce.charttime) / 3600000000.0) AS INTEGER) AS hr
    FROM chartevents ce
    JOIN cohort c ON c.icustay_id = ce.icustay_id AND c.excluded = 0
    WHERE ce.error IS DISTINCT FROM 1
      AND ce.itemid IN (211, 220045, 51, 442, 455, 6701, 220179, 220050, 8368, 8440, 8441, 8555, 220180,
                        220051, 52, 6702, 443, 456, 220052, 220181, 225312, 618, 615, 220210, 224690,
                        646, 220277, 807, 811, 1529, 3745, 3744, 225664, 220621, 226537, 223761, 678,
                        223762, 676)
)
SELECT icustay_id, hr,
       avg(CASE WHEN itemid IN (211, 220045) AND v > 0 AND v < 300 THEN v END) AS heartrate,
       avg(CASE WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) AND v > 0 AND v < 400 THEN v END) AS sysbp,
       avg(CASE WHEN itemid IN (8368, 8440, 8441, 8555, 220180, 220051) AND v > 0 AND v < 300 THEN v END) AS diabp,
       avg(CASE WHEN itemid IN (52, 6702, 443, 456, 220052, 220181, 225312) AND v > 0 AND v < 300 THEN v END) AS meanbp,
       avg(CASE WHEN itemid IN (618, 615, 220210, 224690) AND v > 0 AND v < 70 THEN v END) AS resprate,
       avg(CASE WHEN itemid IN (646, 220277) AND v > 0 AND v <= 100 THEN v END) AS spo2,
       avg(CASE WHEN itemid IN (807, 811, 1529, 3745, 3744, 225664, 220621, 226537) AND v > 0 THEN v END) AS glucose,
       avg(CASE WHEN itemid IN (223761, 678) AND v > 70 AND v < 120 THEN (v - 32) / 1.8
                WHEN itemid IN (223762, 676) AND v > 10 AND v < 50 THEN v END) AS tempc
FROM ev
GROUP BY icustay_id, hr
