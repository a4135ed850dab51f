"""Hourly tables per included stay: vitals, coma scale, laboratory results and urine output.

Each table joins the event rows of included stays to the cohort, assigns the
relative hour ``hr`` (hour h holds events in (intime + h-1 h, intime + h h])
and aggregates per entity-hour in one ``groupBy`` with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.clinical import gcs_score
from vigil.functions.clock import relative_hour
from vigil.operators.cleaning import all_items, drop_errors, recode_sentinels, select_items, signed_values
from vigil.operators.reshape import bucket_aggregate, pivot_events
from vigil.operators.temporal import attach_cohort, best_per_group, carry_forward_once, previous_within
from vigil.plans import specs
from vigil.plans.cohort import included

VITAL_COLUMNS = ["icustay_id", "hr"] + [m.name for m in specs.VITALS]
LAB_COLUMNS = ["hadm_id", "hr"] + [m.name for m in specs.LABS]


def _attach(events: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    anchors = included(cohort).select(key, F.col("intime").alias("_intime"))
    return attach_cohort(events, anchors, key, ["_intime"])


def vital_rows(chartevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Chart rows of vital items for included stays, errors dropped, with ``hr``."""
    ev = select_items(chartevents.select("icustay_id", "itemid", "charttime", "valuenum", "error"),
                      all_items(specs.VITALS))
    ev = drop_errors(ev, "error")
    ev = _attach(ev, cohort, "icustay_id")
    return ev.withColumn("hr", relative_hour("charttime", "_intime"))


def aggregate_vitals(rows: DataFrame) -> DataFrame:
    """Hourly means of the cleaned vital values; a row with only invalid values still makes its hour."""
    return pivot_events(rows, ["icustay_id", "hr"], specs.VITALS).select(*VITAL_COLUMNS)


def hourly_vitals(chartevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Hourly means of eight vital signs per included stay after error, range and unit cleaning."""
    return aggregate_vitals(vital_rows(chartevents, cohort))


def hourly_gcs(chartevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Best coma-scale assessment per included stay and hour.

    Components are the max per (stay, time), with intubated verbal texts
    recoded to 0. Each assessment may borrow from the stay's immediately
    preceding one when it is under 6 hours older. Per hour the assessment with
    the most components wins, then not intubated, then the lowest score, then
    the latest time.
    """
    eyes, verbal, motor = specs.GCS_EYES_ITEMS, specs.GCS_VERBAL_ITEMS, specs.GCS_MOTOR_ITEMS
    ev = select_items(chartevents.select("icustay_id", "itemid", "charttime", "value", "valuenum", "error"),
                      eyes + verbal + motor)
    ev = drop_errors(ev, "error")
    ev = _attach(ev, cohort, "icustay_id")
    ev = recode_sentinels(ev, specs.GCS_INTUBATED_TEXT)
    item, v = F.col("itemid"), F.col("valuenum")
    base = ev.groupBy("icustay_id", "charttime", "_intime").agg(
        F.max(F.when(item.isin(list(eyes)), v)).alias("gcseyes"),
        F.max(F.when(item.isin(list(verbal)), v)).alias("gcsverbal"),
        F.max(F.when(item.isin(list(motor)), v)).alias("gcsmotor"),
    )
    comps = ["gcseyes", "gcsverbal", "gcsmotor"]
    base = previous_within(base, "icustay_id", "charttime", specs.GCS_PREVIOUS_HOURS * 3600, comps)
    scored = base.withColumn(
        "gcs", gcs_score("gcseyes", "gcsverbal", "gcsmotor", "prev_gcseyes", "prev_gcsverbal",
                         "prev_gcsmotor", specs.GCS_DEFAULTS))
    scored = scored.withColumn("endotrachflag", F.when(F.col("gcsverbal") == 0, 1).otherwise(0))
    scored = carry_forward_once(scored, comps, count_col="_components")
    scored = scored.withColumn("hr", relative_hour("charttime", "_intime"))
    best = best_per_group(scored, ["icustay_id", "hr"],
                          [F.col("_components").desc(), F.col("endotrachflag").asc(), F.col("gcs").asc(),
                           F.col("charttime").desc()])
    return best.select("icustay_id", "hr", "gcs", "gcseyes", "gcsverbal", "gcsmotor",
                       F.col("endotrachflag").cast("int"))


def hourly_labs(labevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Hourly means of nineteen laboratory measures per admission of an included stay.

    An admission with two included stays counts a row once per stay and pools
    both in one (admission, hr) group; :func:`hourly_labs_by_stay` keeps them apart.
    """
    lab = select_items(labevents.select("hadm_id", "itemid", "charttime", "valuenum"), all_items(specs.LABS))
    lab = _attach(lab.filter(F.col("hadm_id").isNotNull()), cohort, "hadm_id")
    lab = lab.withColumn("hr", relative_hour("charttime", "_intime"))
    return pivot_events(lab, ["hadm_id", "hr"], specs.LABS).select(*LAB_COLUMNS)


def hourly_labs_by_stay(labevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Hourly means of the laboratory measures per included stay, in hours from that stay's own start.

    Only positive values make a row. A stay's rows do not depend on other stays of its admission.
    """
    lab = select_items(labevents.select("hadm_id", "itemid", "charttime", "valuenum"), all_items(specs.LABS))
    stays = included(cohort).select("hadm_id", "icustay_id", F.col("intime").alias("_intime"))
    lab = attach_cohort(lab.where("hadm_id is not null and valuenum > 0"), stays, "hadm_id", ["icustay_id", "_intime"])
    lab = lab.withColumn("hr", relative_hour("charttime", "_intime"))
    return pivot_events(lab, ["icustay_id", "hr"], specs.LABS).select("icustay_id", *LAB_COLUMNS[1:])


def urine_rows(outputevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Urine item rows of included stays, errors dropped, inflows negated, with ``hr``."""
    out = select_items(outputevents.select("icustay_id", "itemid", "charttime", "value", "iserror"),
                       specs.URINE_ITEMS)
    out = drop_errors(out, "iserror")
    out = _attach(out, cohort, "icustay_id")
    out = signed_values(out, specs.URINE_NEGATED_ITEMS, "value")
    return out.withColumn("hr", relative_hour("charttime", "_intime"))


def hourly_urine(outputevents: DataFrame, cohort: DataFrame) -> DataFrame:
    """Net hourly urine volume per included stay (NULL when every value of the hour is NULL)."""
    rows = urine_rows(outputevents, cohort)
    return bucket_aggregate(rows, ["icustay_id", "hr"], {"urineoutput": ("sum", "value")})
