-- Net hourly urine volume per included stay.
SELECT oe.icustay_id,
       CAST(ceil(date_diff('microsecond', c.intime, oe.charttime) / 3600000000.0) AS INTEGER) AS hr,
       sum(CASE WHEN oe.itemid = 227488 AND oe.value > 0 THEN -oe.value ELSE oe.value END) AS urineoutput
FROM outputevents oe
JOIN cohort c ON c.icustay_id = oe.icustay_id AND c.excluded = 0
WHERE oe.iserror IS DISTINCT FROM 1
  AND oe.itemid IN (40055, 43175, 40069, 40094, 40715, 40473, 40085, 40086, 40057, 40056, 40405, 40428,
                    40096, 40651, 226559, 226560, 226561, 226584, 226563, 226564, 226565, 226567, 226557,
                    226558, 227488, 227489)
GROUP BY 1, 2
