-- Best coma-scale assessment per included stay and hour.
WITH ev AS (
    SELECT ce.icustay_id, ce.charttime, c.intime,
           CASE WHEN ce.itemid IN (184, 220739) THEN 'e'
                WHEN ce.itemid IN (723, 223900) THEN 'v'
                ELSE 'm' END AS comp,
           CASE WHEN ce.itemid = 723 AND ce.value = '1.0 ET/Trach' THEN 0
                WHEN ce.itemid = 223900 AND ce.value = 'No Response-ETT' THEN 0
                ELSE ce.valuenum END AS v
    FROM chartevents ce
    JOIN cohort c ON c.icustay_id = ce.icustay_id AND c.excluded = 0
    WHERE ce.itemid IN (184, 220739, 723, 223900, 454, 223901)
      AND ce.error IS DISTINCT FROM 1
), assessed AS (
    SELECT icustay_id, charttime, max(intime) AS intime,
           max(CASE WHEN comp = 'e' THEN v END) AS e,
           max(CASE WHEN comp = 'v' THEN v END) AS vb,
           max(CASE WHEN comp = 'm' THEN v END) AS m
    FROM ev GROUP BY icustay_id, charttime
), with_prev AS (
    SELECT *,
           lag(charttime) OVER w AS pt, lag(e) OVER w AS pe0, lag(vb) OVER w AS pv0, lag(m) OVER w AS pm0
    FROM assessed
    WINDOW w AS (PARTITION BY icustay_id ORDER BY charttime)
), prev AS (
    SELECT *,
           CASE WHEN pt > charttime - INTERVAL 6 HOUR THEN pe0 END AS pe,
           CASE WHEN pt > charttime - INTERVAL 6 HOUR THEN pv0 END AS pv,
           CASE WHEN pt > charttime - INTERVAL 6 HOUR THEN pm0 END AS pm
    FROM with_prev
), scored AS (
    SELECT icustay_id, charttime,
           CAST(ceil(date_diff('microsecond', intime, charttime) / 3600000000.0) AS INTEGER) AS hr,
           CASE WHEN vb = 0 THEN 15
                WHEN pv = 0 AND vb IS NULL THEN 15
                WHEN pv = 0 THEN coalesce(e, 4) + coalesce(vb, 5) + coalesce(m, 6)
                ELSE coalesce(e, pe, 4) + coalesce(vb, pv, 5) + coalesce(m, pm, 6) END AS gcs,
           coalesce(e, pe) AS gcseyes, coalesce(vb, pv) AS gcsverbal, coalesce(m, pm) AS gcsmotor,
           CASE WHEN vb = 0 THEN 1 ELSE 0 END AS endotrachflag
    FROM prev
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY icustay_id, hr
        ORDER BY (CASE WHEN gcseyes IS NULL THEN 0 ELSE 1 END + CASE WHEN gcsverbal IS NULL THEN 0 ELSE 1 END
                  + CASE WHEN gcsmotor IS NULL THEN 0 ELSE 1 END) DESC,
                 endotrachflag ASC, gcs ASC, charttime DESC) AS rn
    FROM scored
)
SELECT icustay_id, hr, CAST(gcs AS DOUBLE) AS gcs, CAST(gcseyes AS DOUBLE) AS gcseyes,
       CAST(gcsverbal AS DOUBLE) AS gcsverbal, CAST(gcsmotor AS DOUBLE) AS gcsmotor,
       CAST(endotrachflag AS INTEGER) AS endotrachflag
FROM ranked WHERE rn = 1
