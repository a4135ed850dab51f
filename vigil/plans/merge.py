"""Merge late-arriving chart rows into a stored hourly vitals table.

The stored table keeps the cohort it was computed with. A batch of late rows
replaces exactly the stay-hours it touches, plus every hour of any stay whose
cohort row changed (a late heart rate can move a stay's observed start, which
shifts all of its hours). Those keys are recomputed from all chart rows; all
other rows are kept as they are. Merging the same batch again recomputes the
same keys from the same rows, so it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.plans import hourly
from vigil.plans.cohort import build_cohort
from vigil.session import cut_lineage
from vigil.sources.store import read_stored, replace_table
from vigil.sources.tables import Sources

KEYS = ["icustay_id", "hr"]


def build_vitals_store(sources: Sources, path: str) -> DataFrame:
    """Compute hourly vitals and their cohort from ``sources`` and store both under ``path``."""
    cohort = replace_table(build_cohort(sources.patients, sources.admissions, sources.icustays,
                                        sources.chartevents), f"{path}/cohort")
    return replace_table(hourly.hourly_vitals(sources.chartevents, cohort), f"{path}/vitals")


def merge_late_rows(sources: Sources, late: DataFrame, path: str) -> DataFrame:
    """Upsert the stay-hours affected by ``late`` (already part of ``sources.chartevents``) into the store."""
    spark: SparkSession = late.sparkSession
    old_cohort = read_stored(spark, f"{path}/cohort")
    stored = read_stored(spark, f"{path}/vitals")
    # stored once, as every branch below reads it
    cohort = cut_lineage(build_cohort(sources.patients, sources.admissions, sources.icustays, sources.chartevents))
    compare = ["intime", "outtime", "excluded"]
    changed = (cohort.select("icustay_id", *compare).alias("n")
               .join(old_cohort.select("icustay_id", *compare).alias("o"), "icustay_id", "full_outer")
               .filter(~(F.col("n.intime").eqNullSafe(F.col("o.intime")) & F.col("n.outtime").eqNullSafe(F.col("o.outtime"))
                         & F.col("n.excluded").eqNullSafe(F.col("o.excluded"))))
               .select("icustay_id").distinct())
    changed = cut_lineage(changed)
    touched = cut_lineage(hourly.vital_rows(late, cohort).select(*KEYS).distinct())
    rows = hourly.vital_rows(sources.chartevents, cohort)
    redo_stays = rows.join(changed, "icustay_id", "left_semi")
    redo_keys = rows.join(touched, KEYS, "left_semi")
    recomputed = hourly.aggregate_vitals(_dedupe(redo_stays, redo_keys, changed))
    kept = (stored.join(touched, KEYS, "left_anti").join(changed, "icustay_id", "left_anti"))
    merged = kept.unionByName(recomputed.select(*stored.columns))
    # the merged table is planned over the stored cohort, so it is written first
    out = replace_table(merged, f"{path}/vitals")
    replace_table(cohort, f"{path}/cohort")
    return out


def _dedupe(redo_stays: DataFrame, redo_keys: DataFrame, changed: DataFrame) -> DataFrame:
    # rows of changed stays come from the first part; the second adds touched hours of other stays
    others = redo_keys.join(changed, "icustay_id", "left_anti")
    return redo_stays.unionByName(others)
