"""Load the raw extracts: typed read, quarantine of invalid rows, collapse of exact repeats.

Each source is read under its declared schema; :func:`load_csv_extracts` makes
typed tables of comma-separated text first. Rows missing a required column go to
``<out>/_quarantine/<table>`` with the source name; valid rows are written
once per distinct row to ``<out>/<table>``. Both writes replace earlier
versions atomically, so a rerun or a restart after a stop leaves exactly one
whole table per source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.store import replace_table
from vigil.sources.tables import REQUIRED_COLUMNS, SOURCE_SCHEMAS, load_csv, read_source

SOURCES = ("patients", "admissions", "icustays", "chartevents", "labevents", "outputevents", "d_items")


def load_csv_extracts(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write one typed table per extract ``<root>/<table>.csv`` and quarantine every record that does not fit.

    Fitting records are stored unchanged, repeats included, as ``<out_root>/<table>``; the others with their original
    text as ``<out_root>/_quarantine/<table>``. Returns a row for each quarantined record: ``table_name``,
    ``record_id`` (its first field, NULL if that is no number) and ``bad_column`` (NULL where fields are missing).
    """
    rejected = []
    for name in SOURCES:
        good, bad = load_csv(spark, f"{root.rstrip('/')}/{name}.csv", SOURCE_SCHEMAS[name])
        replace_table(good, f"{out_root.rstrip('/')}/{name}")
        rejected.append(replace_table(bad, f"{out_root.rstrip('/')}/_quarantine/{name}").select(
            F.lit(name).alias("table_name"), F.expr("try_cast(first_field AS bigint)").alias("record_id"), "bad_column"))
    return reduce(DataFrame.unionByName, rejected)


def load_source_tables(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Ingest every source; returns one row of counts per table."""
    rows = []
    for name in SOURCES:
        df = read_source(spark, root, name)
        valid = F.lit(True)
        for c in REQUIRED_COLUMNS[name]:
            valid = valid & F.col(c).isNotNull()
        flagged = df.withColumn("_valid", valid)
        counts = flagged.agg(F.count(F.lit(1)).alias("n"),
                             F.sum(F.when(F.col("_valid"), 0).otherwise(1)).alias("bad")).first()
        bad = flagged.filter(~F.col("_valid")).drop("_valid").withColumn("source_table", F.lit(name))
        replace_table(bad, f"{out_root.rstrip('/')}/_quarantine/{name}")
        good = flagged.filter(F.col("_valid")).drop("_valid").distinct()
        written = replace_table(good, f"{out_root.rstrip('/')}/{name}").count()
        n, q = int(counts["n"]), int(counts["bad"] or 0)
        rows.append((name, n, written, q, n - q - written))
    schema = "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint, rows_repeated bigint"
    return spark.createDataFrame(rows, schema)


def load_counts_sql() -> str:
    """Reference SQL (DuckDB) of the ingest counts over the raw tables."""
    parts = []
    for name in SOURCES:
        ok = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS[name])
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE {ok})) AS rows_written, "
            f"(SELECT count(*) FROM {name} WHERE NOT ({ok})) AS rows_quarantined, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM {name} WHERE NOT ({ok})) "
            f"- (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE {ok})) AS rows_repeated")
    return "\nUNION ALL\n".join(parts)
