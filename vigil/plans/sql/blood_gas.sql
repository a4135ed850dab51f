-- One row per admission and blood-gas sample time; samples with two specimen labels are dropped.
SELECT hadm_id, charttime,
       max(CASE WHEN itemid = 50800 THEN value END) AS specimen,
       max(CASE WHEN itemid = 50812 THEN value END) AS intubated,
       avg(CASE WHEN itemid = 50801 AND valuenum > 0 THEN valuenum END) AS aado2,
       avg(CASE WHEN itemid = 50802 AND valuenum > 0 THEN valuenum END) AS baseexcess,
       avg(CASE WHEN itemid = 50803 AND valuenum > 0 THEN valuenum END) AS bicarbonate,
       avg(CASE WHEN itemid = 50804 AND valuenum > 0 THEN valuenum END) AS totalco2,
       avg(CASE WHEN itemid = 50805 AND valuenum > 0 THEN valuenum END) AS carboxyhemoglobin,
       avg(CASE WHEN itemid = 50806 AND valuenum > 0 THEN valuenum END) AS chloride,
       avg(CASE WHEN itemid = 50808 AND valuenum > 0 THEN valuenum END) AS calcium,
       avg(CASE WHEN itemid = 50809 AND valuenum > 0 THEN valuenum END) AS glucose,
       avg(CASE WHEN itemid = 50810 AND valuenum <= 100 THEN valuenum END) AS hematocrit,
       avg(CASE WHEN itemid = 50811 AND valuenum > 0 THEN valuenum END) AS hemoglobin,
       avg(CASE WHEN itemid = 50813 AND valuenum > 0 THEN valuenum END) AS lactate,
       avg(CASE WHEN itemid = 50814 AND valuenum > 0 THEN valuenum END) AS methemoglobin,
       avg(CASE WHEN itemid = 50815 AND valuenum > 0 AND valuenum <= 70 THEN valuenum END) AS o2flow,
       avg(CASE WHEN itemid = 50816 AND valuenum > 0 AND valuenum <= 100 THEN valuenum END) AS fio2,
       avg(CASE WHEN itemid = 50817 AND valuenum > 0 AND valuenum <= 100 THEN valuenum END) AS so2,
       avg(CASE WHEN itemid = 50818 AND valuenum > 0 THEN valuenum END) AS pco2,
       avg(CASE WHEN itemid = 50819 AND valuenum > 0 THEN valuenum END) AS peep,
       avg(CASE WHEN itemid = 50820 AND valuenum > 0 THEN valuenum END) AS ph,
       avg(CASE WHEN itemid = 50821 AND valuenum <= 800 THEN valuenum END) AS po2,
       avg(CASE WHEN itemid = 50822 AND valuenum > 0 THEN valuenum END) AS potassium,
       avg(CASE WHEN itemid = 50823 AND valuenum > 0 THEN valuenum END) AS requiredo2,
       avg(CASE WHEN itemid = 50824 AND valuenum > 0 THEN valuenum END) AS sodium,
       avg(CASE WHEN itemid = 50825 AND valuenum > 0 THEN valuenum END) AS temperature,
       avg(CASE WHEN itemid = 50826 AND valuenum > 0 THEN valuenum END) AS tidalvolume,
       avg(CASE WHEN itemid = 50827 AND valuenum > 0 THEN valuenum END) AS ventilationrate,
       avg(CASE WHEN itemid = 50828 AND valuenum > 0 THEN valuenum END) AS ventilator
FROM labevents
WHERE (itemid BETWEEN 50800 AND 50828) OR itemid = 51545
GROUP BY hadm_id, charttime
HAVING count(CASE WHEN itemid = 50800 THEN value END) < 2
