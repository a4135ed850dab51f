"""Data-quality reports over the raw chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.sketches import approx_distinct, approx_quantiles
from vigil.plans import specs


def vital_range_report(chartevents: DataFrame, measures=specs.VITALS) -> DataFrame:
    """Per vital measure and item: rows, error rows, unreadable rows and valid/below/above counts.

    Validity is judged in the item's own unit against its rule's bounds; a
    value on an open bound is out of range.
    """
    item, v = F.col("itemid"), F.col("valuenum")
    is_err = F.col("error").eqNullSafe(1)
    measure_expr = None
    status = None
    for m in measures:
        for rule in m.rules:
            cond = rule.in_items(item)
            measure_expr = F.when(cond, F.lit(m.name)) if measure_expr is None else measure_expr.when(cond, F.lit(m.name))
            st = (F.when(is_err, "error").when(v.isNull(), "null").when(rule.below(v), "below")
                  .when(rule.above(v), "above").otherwise("valid"))
            status = F.when(cond, st) if status is None else status.when(cond, st)
    codes = sorted({i for m in measures for i in m.items})
    rows = chartevents.filter(item.isin(codes)).select(measure_expr.alias("measure"), "itemid",
                                                      status.alias("_status"))

    def n(label):
        return F.sum(F.when(F.col("_status") == label, 1).otherwise(0)).cast("bigint")

    return rows.groupBy("measure", "itemid").agg(
        F.count(F.lit(1)).alias("rows"), n("error").alias("error_rows"), n("null").alias("null_rows"),
        n("valid").alias("valid_rows"), n("below").alias("below_rows"), n("above").alias("above_rows"))


def approx_item_quantiles(chartevents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of numeric chart values per item."""
    return approx_quantiles(chartevents, ["itemid"], "valuenum", [0.05, 0.5, 0.95], ["p05", "p50", "p95"],
                            accuracy)


def approx_distinct_entities(chartevents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients, admissions and stays with chart rows, per item."""
    out = approx_distinct(chartevents, ["itemid"],
                          {"patients": "subject_id", "admissions": "hadm_id", "stays": "icustay_id"}, rsd)
    return out.select("itemid", "rows", "patients", "admissions", "stays")


VITAL_RANGE_REPORT_SQL = """
WITH rules(measure, itemid, lo, hi, lo_closed, hi_closed) AS (
    VALUES
    ('heartrate', 211, 0, 300, false, false), ('heartrate', 220045, 0, 300, false, false),
    ('sysbp', 51, 0, 400, false, false), ('sysbp', 442, 0, 400, false, false), ('sysbp', 455, 0, 400, false, false),
    ('sysbp', 6701, 0, 400, false, false), ('sysbp', 220179, 0, 400, false, false),
    ('sysbp', 220050, 0, 400, false, false),
    ('diabp', 8368, 0, 300, false, false), ('diabp', 8440, 0, 300, false, false),
    ('diabp', 8441, 0, 300, false, false), ('diabp', 8555, 0, 300, false, false),
    ('diabp', 220180, 0, 300, false, false), ('diabp', 220051, 0, 300, false, false),
    ('meanbp', 52, 0, 300, false, false), ('meanbp', 6702, 0, 300, false, false),
    ('meanbp', 443, 0, 300, false, false), ('meanbp', 456, 0, 300, false, false),
    ('meanbp', 220052, 0, 300, false, false), ('meanbp', 220181, 0, 300, false, false),
    ('meanbp', 225312, 0, 300, false, false),
    ('resprate', 618, 0, 70, false, false), ('resprate', 615, 0, 70, false, false),
    ('resprate', 220210, 0, 70, false, false), ('resprate', 224690, 0, 70, false, false),
    ('spo2', 646, 0, 100, false, true), ('spo2', 220277, 0, 100, false, true),
    ('glucose', 807, 0, NULL, false, false), ('glucose', 811, 0, NULL, false, false),
    ('glucose', 1529, 0, NULL, false, false), ('glucose', 3745, 0, NULL, false, false),
    ('glucose', 3744, 0, NULL, false, false), ('glucose', 225664, 0, NULL, false, false),
    ('glucose', 220621, 0, NULL, false, false), ('glucose', 226537, 0, NULL, false, false),
    ('tempc', 223761, 70, 120, false, false), ('tempc', 678, 70, 120, false, false),
    ('tempc', 223762, 10, 50, false, false), ('tempc', 676, 10, 50, false, false)
), classified AS (
    SELECT r.measure, ce.itemid,
           CASE WHEN ce.error = 1 THEN 'error'
                WHEN ce.valuenum IS NULL THEN 'null'
                WHEN r.lo IS NOT NULL AND (ce.valuenum < r.lo OR (NOT r.lo_closed AND ce.valuenum = r.lo)) THEN 'below'
                WHEN r.hi IS NOT NULL AND (ce.valuenum > r.hi OR (NOT r.hi_closed AND ce.valuenum = r.hi)) THEN 'above'
                ELSE 'valid' END AS status
    FROM chartevents ce JOIN rules r ON r.itemid = ce.itemid
)
SELECT measure, itemid, count(*) AS rows,
       count(*) FILTER (WHERE status = 'error') AS error_rows,
       count(*) FILTER (WHERE status = 'null') AS null_rows,
       count(*) FILTER (WHERE status = 'valid') AS valid_rows,
       count(*) FILTER (WHERE status = 'below') AS below_rows,
       count(*) FILTER (WHERE status = 'above') AS above_rows
FROM classified GROUP BY measure, itemid
"""
