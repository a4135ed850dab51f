"""Rebuild every derived table from the sources, in dependency order, resumably.

Later stages read the written tables, never the plans behind them. Markers
beside the tables record which of them a run has finished. A run that was
stopped is taken up by the next one over the same source files, which keeps
those tables; any other run replaces every table, so changed sources always
reach the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vigil.plans.pipeline import ClinicalPipeline
from vigil.sources.store import exists, fingerprint, read_stored, replace_table, write_once
from vigil.sources.tables import Sources, read_query

# derived table -> pipeline stage, in dependency order
DERIVED = (
    ("cohort", "cohort"), ("grid", "grid"), ("vitals", "vitals"), ("gcs", "gcs"), ("labs", "labs"),
    ("urine", "urine"), ("blood_gas", "blood_gas"), ("arterial_gas", "arterial_gas"), ("panel", "panel"),
    ("features_6h", "features_6h"), ("features_12h", "features_12h"), ("features_24h", "features_24h"),
)


def _open_run(spark: SparkSession, sources: Sources, out_root: str) -> str:
    """The last run over the same source files if it did not end, else a new one."""
    files = [f for table in vars(sources).values() for f in table.inputFiles()]
    over = fingerprint(spark, files)[:16] if files else uuid.uuid4().hex
    number = 0
    while exists(spark, f"{out_root}/_runs/{over}-{number}/ended"):
        number += 1
    return f"{over}-{number}"


def refresh_derived_tables(spark: SparkSession, sources: Sources, out_root: str,
                           only: tuple[str, ...] | None = None) -> DataFrame:
    """Store the twelve derived tables under ``out_root``; returns (table_name, row_count).

    ``only`` names the tables to build; such a partial run does not end the run it belongs to.
    """
    out_root = out_root.rstrip("/")
    run = f"{out_root}/_runs/{_open_run(spark, sources, out_root)}"
    written: dict[str, DataFrame] = {}
    counts = []
    for name, stage in DERIVED:
        path = f"{out_root}/{name}"
        if only is not None and name not in only:
            continue
        if exists(spark, f"{run}/{name}"):
            table = read_stored(spark, path)
        else:
            pipe = ClinicalPipeline(sources, overrides=written, materialize=False)
            df = pipe.features(int(stage.split("_")[1][:-1])) if stage.startswith("features_") \
                else getattr(pipe, stage)
            table = replace_table(df, path)
            write_once(spark.range(0), f"{run}/{name}")
        written[stage] = table
        counts.append((name, table.count()))
    if only is None:
        write_once(spark.range(0), f"{run}/ended")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


FIRST_DAY_VITALS_SQL = """
SELECT p.hr, c.hospital_expire_flag, count(DISTINCT p.icustay_id) AS stays, avg(p.heartrate) AS heartrate,
       avg(p.sysbp) AS sysbp, avg(p.diabp) AS diabp, avg(p.meanbp) AS meanbp, avg(p.resprate) AS resprate,
       avg(p.spo2) AS spo2
FROM panel p JOIN cohort c ON p.icustay_id = c.icustay_id
WHERE p.hr BETWEEN 0 AND 24
GROUP BY p.hr, c.hospital_expire_flag
"""


def ask(spark: SparkSession, out_root: str, question: str = FIRST_DAY_VITALS_SQL) -> DataFrame:
    """Answer a question in SQL over the derived tables stored under ``out_root``, by their names.

    The default compares the first day's vitals of survivors and in-hospital deaths. Other names are errors, and
    only queries are accepted, so asking changes nothing.
    """
    return read_query(spark, question, {name: f"{out_root.rstrip('/')}/{name}" for name, _ in DERIVED})


def refresh_counts_sql() -> str:
    """Reference SQL (DuckDB) of the twelve row counts."""
    from vigil.plans.oracle import stage_sql

    stage_of = {"features_6h": ("features", 6), "features_12h": ("features", 12), "features_24h": ("features", 24)}
    parts = []
    for name, _ in DERIVED:
        stage, horizon = stage_of.get(name, (name, 6))
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({stage_sql(stage, horizon)})")
    return "\nUNION ALL\n".join(parts)
