-- Arterial-specimen probability of each candidate sample from the fixed logistic model.
WITH x AS (
    SELECT s.*, sp.spo2, fi.fio2_chartevents
    FROM gas_samples s
    JOIN latest_spo2 sp ON sp.hadm_id = s.hadm_id AND sp.charttime = s.charttime
    JOIN latest_fio2 fi ON fi.hadm_id = s.hadm_id AND fi.charttime = s.charttime
)
SELECT *,
       1 / (1 + exp(-(-0.02544 + 0.04598 * po2
            + coalesce(-0.15356 * spo2, -0.15356 * 97.49420 + 0.13429)
            + coalesce(0.00621 * fio2_chartevents, 0.00621 * 51.49550 - 0.24958)
            + coalesce(0.10559 * hemoglobin, 0.10559 * 10.32307 + 0.05954)
            + coalesce(0.13251 * so2, 0.13251 * 93.66539 - 0.23172)
            + coalesce(-0.01511 * pco2, -0.01511 * 42.08866 - 0.01630)
            + coalesce(0.01480 * fio2, 0.01480 * 63.97836 - 0.31142)
            + coalesce(-0.00200 * aado2, -0.00200 * 442.21186 - 0.01328)
            + coalesce(-0.03220 * bicarbonate, -0.03220 * 22.96894 - 0.06535)
            + coalesce(0.05384 * totalco2, 0.05384 * 24.72632 - 0.01405)
            + coalesce(0.08202 * lactate, 0.08202 * 3.06436 + 0.06038)
            + coalesce(0.10956 * ph, 0.10956 * 7.36233 - 0.00617)
            + coalesce(0.00848 * o2flow, 0.00848 * 7.59362 - 0.35803)))) AS specimen_prob
FROM x
