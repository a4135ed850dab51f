"""Descriptive reports over the study cohort and its in-hospital deaths.

Every report takes the cohort (or the death-time labels built from it) and
returns a small result table. ``REPORT_SQL`` holds the same reports in
DuckDB SQL over the ``cohort`` and ``death_time_labels`` stages, as a check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.profile import (SUMMARY_COLUMNS, box_stats, class_sizes, describe, distinct_counts,
                                     group_mode, histogram, top_k, value_shares, with_share)
from vigil.plans import specs
from vigil.plans.cohort import included


def cohort_counts(cohort: DataFrame) -> DataFrame:
    """Distinct stays and patients before and after exclusions, in one pass."""
    inc = F.col("excluded") == 0
    return distinct_counts(cohort, {"all_stays": "icustay_id", "all_patients": "subject_id",
                                    "stays": F.when(inc, F.col("icustay_id")),
                                    "patients": F.when(inc, F.col("subject_id"))})


def age_summary(cohort: DataFrame) -> DataFrame:
    """Summary of age in the study cohort, one value (the largest) per patient."""
    return describe(included(cohort), "age", per="subject_id").select(*SUMMARY_COLUMNS)


def stays_per_patient_summary(cohort: DataFrame) -> DataFrame:
    """Summary of ICU stays per study-cohort patient (the largest stay number)."""
    return describe(included(cohort), "icustay_num", per="subject_id").select(*SUMMARY_COLUMNS)


def _patient_value_shares(cohort: DataFrame, col: str) -> DataFrame:
    per_patient = included(cohort).groupBy("subject_id").agg(F.max(col).alias(col))
    return value_shares(per_patient, col, "patients")


def gender_shares(cohort: DataFrame) -> DataFrame:
    """Study-cohort patients per gender and each gender's share."""
    return _patient_value_shares(cohort, "gender").select("gender", "patients", "share")


def top_ethnicities(cohort: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common ethnicities among study-cohort patients (ties by name), ranked."""
    shares = _patient_value_shares(cohort, "ethnicity")
    top = top_k(shares, [F.col("patients").desc(), F.col("ethnicity").asc_nulls_first()], k)
    return top.select("rank", "ethnicity", "patients", "share")


def admission_type_shares(cohort: DataFrame) -> DataFrame:
    """Study-cohort stays per admission type and each type's share."""
    return value_shares(included(cohort), "admission_type", "stays").select("admission_type", "stays", "share")


def admission_type_mode(cohort: DataFrame) -> DataFrame:
    """Patients by their most frequent admission type (ties to the smallest), with shares."""
    modes = group_mode(included(cohort), "subject_id", "admission_type")
    return value_shares(modes, "admission_type", "patients").select("admission_type", "patients", "share")


def mortality_rate(cohort: DataFrame) -> DataFrame:
    """Study-cohort stays by in-hospital death flag, with shares rounded to 3 places."""
    counts = included(cohort).groupBy("hospital_expire_flag").agg(F.count(F.lit(1)).alias("stays"))
    return with_share(counts, "stays", digits=3).select("hospital_expire_flag", "stays", "share")


def death_time_summary(labels: DataFrame) -> DataFrame:
    """Summary of hours from ICU start to in-hospital death, in hours and in days."""
    hours = describe(labels, "hosp_deathtime_hours").withColumn("unit", F.lit("hours"))
    days_in = labels.select((F.col("hosp_deathtime_hours") / F.lit(24.0)).alias("days"))
    days = describe(days_in, "days").withColumn("unit", F.lit("days"))
    return hours.unionByName(days).select(*SUMMARY_COLUMNS, "unit")


def death_time_histogram(labels: DataFrame) -> DataFrame:
    """Deaths per whole day from ICU start."""
    h = histogram(labels, "hosp_deathtime_hours", 24, "day", "stays")
    return h.select("day", "stays")


def death_time_box(labels: DataFrame) -> DataFrame:
    """Box-plot figures of hours to in-hospital death."""
    return box_stats(labels, "hosp_deathtime_hours")


def death_class_sizes(labels: DataFrame) -> DataFrame:
    """Deaths per time class, every class present."""
    classes = range(len(specs.DEATH_CLASS_CUTOFFS) + 1)
    return class_sizes(labels, "death_class", classes, "stays")


_SUMMARY_SQL = """count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max"""

REPORT_SQL = {
    "cohort_counts": """
SELECT count(DISTINCT icustay_id) AS all_stays, count(DISTINCT subject_id) AS all_patients,
       count(DISTINCT CASE WHEN excluded = 0 THEN icustay_id END) AS stays,
       count(DISTINCT CASE WHEN excluded = 0 THEN subject_id END) AS patients
FROM cohort""",
    "age_summary": f"""
SELECT {_SUMMARY_SQL}
FROM (SELECT subject_id, max(age) AS v FROM cohort WHERE excluded = 0 GROUP BY subject_id)""",
    "stays_per_patient_summary": f"""
SELECT {_SUMMARY_SQL}
FROM (SELECT subject_id, CAST(max(icustay_num) AS DOUBLE) AS v FROM cohort WHERE excluded = 0 GROUP BY subject_id)""",
    "gender_shares": """
SELECT gender, count(*) AS patients, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT subject_id, max(gender) AS gender FROM cohort WHERE excluded = 0 GROUP BY subject_id)
GROUP BY gender""",
    "top_ethnicities": """
SELECT CAST(row_number() OVER (ORDER BY patients DESC, ethnicity ASC NULLS FIRST) AS INTEGER) AS rank,
       ethnicity, patients, share
FROM (SELECT ethnicity, count(*) AS patients, count(*) / sum(count(*)) OVER () AS share
      FROM (SELECT subject_id, max(ethnicity) AS ethnicity FROM cohort WHERE excluded = 0 GROUP BY subject_id)
      GROUP BY ethnicity)
ORDER BY patients DESC, ethnicity ASC NULLS FIRST
LIMIT 5""",
    "admission_type_shares": """
SELECT admission_type, count(*) AS stays, count(*) / sum(count(*)) OVER () AS share
FROM cohort WHERE excluded = 0 GROUP BY admission_type""",
    "admission_type_mode": """
WITH counts AS (
    SELECT subject_id, admission_type, count(*) AS n FROM cohort
    WHERE excluded = 0 AND admission_type IS NOT NULL GROUP BY subject_id, admission_type
), ranked AS (
    SELECT subject_id, admission_type,
           row_number() OVER (PARTITION BY subject_id ORDER BY n DESC, admission_type ASC) AS rn
    FROM counts
), modes AS (
    SELECT p.subject_id, r.admission_type
    FROM (SELECT DISTINCT subject_id FROM cohort WHERE excluded = 0) p
    LEFT JOIN ranked r ON r.subject_id = p.subject_id AND r.rn = 1
)
SELECT admission_type, count(*) AS patients, count(*) / sum(count(*)) OVER () AS share
FROM modes GROUP BY admission_type""",
    "mortality_rate": """
SELECT hospital_expire_flag, count(*) AS stays, round(count(*) / sum(count(*)) OVER (), 3) AS share
FROM cohort WHERE excluded = 0 GROUP BY hospital_expire_flag""",
    "death_time_summary": f"""
SELECT {_SUMMARY_SQL}, 'hours' AS unit
FROM (SELECT CAST(hosp_deathtime_hours AS DOUBLE) AS v FROM death_time_labels)
UNION ALL
SELECT {_SUMMARY_SQL}, 'days' AS unit
FROM (SELECT hosp_deathtime_hours / 24.0 AS v FROM death_time_labels)""",
    "death_time_histogram": """
SELECT CAST(floor(hosp_deathtime_hours / 24.0) AS BIGINT) AS day, count(*) AS stays
FROM death_time_labels GROUP BY 1""",
    "death_time_box": """
WITH q AS (
    SELECT quantile_cont(hosp_deathtime_hours, 0.25) AS q1, quantile_cont(hosp_deathtime_hours, 0.5) AS median,
           quantile_cont(hosp_deathtime_hours, 0.75) AS q3
    FROM death_time_labels
), f AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT count(*) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(iqr) AS iqr,
       CAST(min(CASE WHEN d.hosp_deathtime_hours >= f.lo THEN d.hosp_deathtime_hours END) AS DOUBLE) AS whisker_low,
       CAST(max(CASE WHEN d.hosp_deathtime_hours <= f.hi THEN d.hosp_deathtime_hours END) AS DOUBLE) AS whisker_high,
       CAST(sum(CASE WHEN d.hosp_deathtime_hours < f.lo OR d.hosp_deathtime_hours > f.hi THEN 1 ELSE 0 END)
            AS BIGINT) AS outliers
FROM death_time_labels d, f""",
    "death_class_sizes": """
SELECT c.death_class, CAST(coalesce(n.stays, 0) AS BIGINT) AS stays
FROM (SELECT CAST(unnest([0, 1, 2]) AS INTEGER) AS death_class) c
LEFT JOIN (SELECT death_class, count(*) AS stays FROM death_time_labels GROUP BY death_class) n
  ON n.death_class = c.death_class""",
}


EXCLUSIONS = ("exclusion_adult", "exclusion_valid_data", "exclusion_short_stay_1hr", "exclusion_organ_donor")


def cohort_exclusion_report(cohort: DataFrame) -> DataFrame:
    """For every set of the flags that exclude a stay: stays with exactly these and with at least these flags.

    A row with a single flag tells what that flag removes alone and in total.
    """
    flags = sum(F.coalesce(F.col(c), F.lit(0)) * 2**i for i, c in enumerate(EXCLUSIONS)).cast("int")
    sets = range(1, 2 ** len(EXCLUSIONS))
    counts = cohort.select(flags.alias("f")).agg(*[F.struct(
        *[F.lit(m >> i & 1).alias(c) for i, c in enumerate(EXCLUSIONS)],
        F.count(F.when(F.col("f") == m, 1)).alias("stays_exact"),
        F.count(F.when(F.col("f").bitwiseAND(m) == m, 1)).alias("stays_all")).alias(f"s{m}") for m in sets])
    return counts.select(F.explode(F.array(*counts.columns)).alias("s")).select("s.*")


REPORT_SQL["cohort_exclusion_report"] = """
WITH flag AS (SELECT unnest([0, 1]) AS on_), sets AS (
    SELECT a.on_ AS a, v.on_ AS v, h.on_ AS h, d.on_ AS d FROM flag a, flag v, flag h, flag d
    WHERE a.on_ + v.on_ + h.on_ + d.on_ > 0
)
SELECT s.a AS exclusion_adult, s.v AS exclusion_valid_data, s.h AS exclusion_short_stay_1hr, s.d AS exclusion_organ_donor,
       count(*) FILTER (exclusion_adult = s.a AND exclusion_valid_data = s.v AND exclusion_short_stay_1hr = s.h
                        AND exclusion_organ_donor = s.d) AS stays_exact,
       count(*) FILTER (exclusion_adult >= s.a AND exclusion_valid_data >= s.v AND exclusion_short_stay_1hr >= s.h
                        AND exclusion_organ_donor >= s.d) AS stays_all
FROM sets s LEFT JOIN cohort ON true
GROUP BY ALL
"""
