"""Checks on the raw extracts: keys and references between tables, and the use of item codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.cleaning import all_items
from vigil.plans import specs

KEYS = {"patients": "subject_id", "admissions": "hadm_id", "icustays": "icustay_id", "d_items": "itemid",
        "chartevents": "row_id", "labevents": "row_id", "outputevents": "row_id"}
# child table -> parents, whose key column it carries under the same name
REFERENCES = {
    "admissions": ("patients",),
    "icustays": ("patients", "admissions"),
    "chartevents": ("patients", "admissions", "icustays", "d_items"),
    "labevents": ("patients", "admissions", "d_items"),
    "outputevents": ("patients", "admissions", "icustays", "d_items"),
}
# event table -> the items that some measure reads, and the column of their numbers
USED_ITEMS = {
    "chartevents": ({*all_items(specs.VITALS), *specs.GCS_EYES_ITEMS, *specs.GCS_VERBAL_ITEMS, *specs.GCS_MOTOR_ITEMS,
                     *specs.CHART_FIO2_ITEMS}, "valuenum"),
    "labevents": ({*all_items(specs.LABS), *specs.BLOOD_GAS_ITEMS}, "valuenum"),
    "outputevents": (set(specs.URINE_ITEMS), "value"),
}


def _row(table: str, column: str, kind: str, parent: str | None, checked, violations) -> list:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("kind"),
            F.lit(parent).cast("string").alias("parent_table"), F.coalesce(checked, F.lit(0)).cast("bigint").alias("rows_checked"),
            F.coalesce(violations, F.lit(0)).cast("bigint").alias("violations")]


def check_source_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key and reference between the seven tables with the number of rows that break it.

    A key is broken by rows without a value and by all rows of a value beyond its first; a reference by rows whose
    value the parent lacks. Values are counted before they meet the parent, so a frequent one stays one row.
    """
    checks = []
    for table, column in KEYS.items():
        n = F.count(F.lit(1))
        checks.append(tables[table].agg(*_row(table, column, "key", None, n, n - F.count_distinct(column))))
    for table, parents in REFERENCES.items():
        for parent in parents:
            column = KEYS[parent]
            values = tables[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            known = tables[parent].select(column).distinct().withColumn("known", F.lit(True))
            checks.append(values.join(known, column, "left").agg(*_row(
                table, column, "reference", parent, F.sum("n"), F.sum(F.when(F.col("known").isNull(), F.col("n"))))))
    return reduce(DataFrame.unionByName, checks)


def item_use_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per event table, every item that a measure reads, that has rows, or that the dictionary assigns to the table.

    Shows codes that carry data but feed no measure, and codes that measures expect but the data lack.
    """
    items = tables["d_items"].groupBy("itemid").agg(F.min("label").alias("label"), F.collect_set("linksto").alias("linksto"))
    reports = []
    for table, (used, number) in USED_ITEMS.items():
        events = tables[table].groupBy("itemid").agg(
            F.count(F.lit(1)).alias("rows"), F.count(number).alias("numeric_rows"), F.count_distinct("hadm_id").alias("admissions"))
        listed = events.sparkSession.createDataFrame([(i,) for i in sorted(used)], "itemid int").withColumn("used", F.lit(1))
        wide = events.join(listed, "itemid", "full").join(items, "itemid", "full").where(
            F.col("rows").isNotNull() | F.col("used").isNotNull() | F.array_contains("linksto", table))
        reports.append(wide.select(F.lit(table).alias("table_name"), "itemid", "label", F.coalesce("used", F.lit(0)).alias("used"),
                                   *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "numeric_rows", "admissions")]))
    return reduce(DataFrame.unionByName, reports)


def source_constraints_sql() -> str:
    """Reference SQL (DuckDB) of the constraint checks."""
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'key' AS kind, NULL AS parent_table, count(*) AS rows_checked, "
             f"count(*) - count(DISTINCT {c}) AS violations FROM {t}" for t, c in KEYS.items()]
    parts += [f"SELECT '{t}', '{KEYS[p]}', 'reference', '{p}', count({KEYS[p]}), count({KEYS[p]}) FILTER ("
              f"{KEYS[p]} NOT IN (SELECT {KEYS[p]} FROM {p} WHERE {KEYS[p]} IS NOT NULL)) FROM {t}"
              for t, parents in REFERENCES.items() for p in parents]
    return "\nUNION ALL\n".join(parts)


def item_use_sql() -> str:
    """Reference SQL (DuckDB) of the item report."""
    return "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, i.itemid, (SELECT min(label) FROM d_items d WHERE d.itemid = i.itemid) AS label,
       CASE WHEN i.itemid IN {tuple(sorted(used))} THEN 1 ELSE 0 END AS used, count(e.itemid) AS rows,
       count(e.{number}) AS numeric_rows, count(DISTINCT e.hadm_id) AS admissions
FROM (SELECT unnest({sorted(used)}) AS itemid UNION SELECT itemid FROM {t}
      UNION SELECT itemid FROM d_items WHERE linksto = '{t}') i
LEFT JOIN {t} e ON e.itemid = i.itemid GROUP BY i.itemid""" for t, (used, number) in USED_ITEMS.items())
