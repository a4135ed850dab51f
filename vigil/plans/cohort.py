"""Study cohort: one row per ICU stay with observed bounds, demographics, outcomes and exclusions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.clinical import discretize, text_flag
from vigil.functions.clock import (MICROS_PER_HOUR, age_years, elapsed_days, elapsed_micros,
                                   hours_between)
from vigil.operators.cleaning import exclusion_flags, select_items, valid_outcomes
from vigil.operators.temporal import episode_number, interval_join, join_entities, observed_span, time_grid
from vigil.plans import specs

COHORT_COLUMNS = [
    "subject_id", "hadm_id", "icustay_id", "dbsource", "intime", "outtime", "age", "gender",
    "ethnicity", "admission_type", "icustay_num", "hospital_expire_flag", "expire_flag",
    "thirtyday_expire_flag", "icu_los", "hosp_los", "hosp_deathtime_hours", "deathtime_hours",
    "deathtime_check", "exclusion_adult", "exclusion_valid_data", "exclusion_short_stay_4hr",
    "exclusion_short_stay_1hr", "exclusion_organ_donor", "excluded",
]


def stay_bounds(chartevents: DataFrame, icustays: DataFrame,
                slack_hours: float = specs.STAY_SLACK_HOURS) -> DataFrame:
    """Observed start and end of each stay from its heart-rate rows.

    Heart-rate rows (any value or error flag) strictly inside the
    administrative bounds widened by ``slack_hours`` count; the first and last
    are raised to the hour. Stays without such rows get no row.
    """
    hr_rows = select_items(chartevents.select("icustay_id", "itemid", "charttime"), specs.HEART_RATE_ITEMS)
    inside = interval_join(hr_rows, icustays, "icustay_id", "charttime", "intime", "outtime", slack_hours)
    return observed_span(inside, "icustay_id", "charttime", "intime_hr", "outtime_hr")


def outcome_times(anchor: str = "intime") -> dict:
    """Outcome columns of a stay joined to its admission and patient.

    30-day death flag (date of death within 30 days of admission), ICU and
    hospital length of stay in days, hours from ``anchor`` to in-hospital death
    and to any death (ceilings), and the in-hospital death time itself.
    """
    return {
        "thirtyday_expire_flag": F.when(F.col("dod") <= F.col("admittime") + F.expr("INTERVAL 30 DAYS"), 1)
        .otherwise(0),
        "icu_los": F.col("los"),
        "hosp_los": elapsed_days("admittime", "dischtime"),
        "hosp_deathtime_hours": hours_between(anchor, "deathtime"),
        "deathtime_hours": hours_between(anchor, "dod"),
        "deathtime_check": F.col("deathtime"),
    }


def build_cohort(patients: DataFrame, admissions: DataFrame, icustays: DataFrame, chartevents: DataFrame,
                 donor_patterns=specs.ORGAN_DONOR_PATTERNS,
                 slack_hours: float = specs.STAY_SLACK_HOURS) -> DataFrame:
    """One row per ICU stay with heart-rate bounds; excluded stays are kept and flagged.

    Stays without heart-rate rows, admission or patient do not appear. A
    patient's stays are numbered by observed start, ties by stay id. The
    combined ``excluded`` flag covers every exclusion except the 4-hour one,
    which is reported only.
    """
    bounds = stay_bounds(chartevents, icustays, slack_hours)
    stays = icustays.join(bounds, "icustay_id", "inner")
    stays = episode_number(stays, "subject_id", "intime_hr", "icustay_id", "icustay_num")
    adm = admissions.select("hadm_id", "admittime", "dischtime", "deathtime", "admission_type", "ethnicity",
                            "diagnosis", "hospital_expire_flag", "has_chartevents_data")
    pat = patients.select("subject_id", "gender", "dob", "dod", "expire_flag")
    rows = join_entities(stays, adm, pat)
    age = age_years("admittime", "dob")
    span = elapsed_micros("intime_hr", "outtime_hr")
    outcomes = outcome_times("intime_hr")
    rows = rows.select(
        "subject_id", "hadm_id", "icustay_id", "dbsource",
        F.col("intime_hr").alias("intime"), F.col("outtime_hr").alias("outtime"),
        age.alias("age"), "gender", "ethnicity", "admission_type",
        F.col("icustay_num").cast("int").alias("icustay_num"),
        "hospital_expire_flag", "expire_flag",
        *[expr.alias(name) for name, expr in outcomes.items()],
        # kept for the flags below
        F.col("has_chartevents_data").alias("_has_chart"),
        F.col("intime").alias("_adm_in"), F.col("outtime").alias("_adm_out"),
        span.alias("_span"), F.col("diagnosis").alias("_diagnosis"),
    )
    rows = exclusion_flags(rows, {
        "exclusion_adult": (F.col("age") <= 16) | (F.col("age") > 89),
        "exclusion_valid_data": (F.col("_has_chart") == 0) | F.col("_adm_in").isNull()
        | F.col("_adm_out").isNull() | F.col("intime").isNull() | F.col("outtime").isNull(),
        "exclusion_short_stay_4hr": F.col("_span") <= 4 * MICROS_PER_HOUR,
        "exclusion_short_stay_1hr": F.col("_span") <= MICROS_PER_HOUR,
        "exclusion_organ_donor": F.col("deathtime_check").isNotNull()
        & (text_flag("_diagnosis", donor_patterns) == 1),
    }, combined="excluded", combine=["exclusion_adult", "exclusion_valid_data",
                                     "exclusion_short_stay_1hr", "exclusion_organ_donor"])
    return rows.select(*COHORT_COLUMNS)


def included(cohort: DataFrame) -> DataFrame:
    """The study cohort: stays that no exclusion removed."""
    return cohort.filter(F.col("excluded") == 0)


def hourly_grid(cohort: DataFrame, lead_hours: int = specs.GRID_LEAD_HOURS) -> DataFrame:
    """Dense hourly grid of included stays from ``-lead_hours`` to the stay's last hour."""
    grid = time_grid(included(cohort), "intime", "outtime", lead_hours,
                     keep=("subject_id", "hadm_id", "icustay_id"))
    return grid.select("subject_id", "hadm_id", "icustay_id", F.col("hr").cast("int"))


def death_time_labels(cohort: DataFrame, cutoffs=specs.DEATH_CLASS_CUTOFFS) -> DataFrame:
    """Three-class time-to-death label of included stays that died with a non-negative death time."""
    rows = valid_outcomes(included(cohort))
    return rows.select("icustay_id", "subject_id", "hosp_deathtime_hours",
                       discretize("hosp_deathtime_hours", cutoffs).alias("death_class"))
