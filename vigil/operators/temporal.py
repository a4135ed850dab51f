"""Time-aware joins, windows and row generation for entity/event data.

Operators that look back in time (as-of join, previous row) split each entity
into fixed time buckets as wide as the look-back, copying each row into the
next bucket as a candidate. Every window then sorts one entity-bucket, never a
whole entity, so a single very long stay cannot pile its rows onto one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.clock import ceil_hour, hours_between

def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), col)


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def interval_join(events: DataFrame, spans: DataFrame, key: str | Sequence[str], ts: str, start: str, end: str,
                  slack_hours: float = 0.0, span_cols: Sequence[str] = (), bucket_hours: int = 72) -> DataFrame:
    """Events strictly inside each span widened by ``slack_hours`` on both sides.

    Spans are cut into time buckets of ``bucket_hours`` and joined on (``key``, bucket), so the events of a very long
    span spread over many tasks. A NULL bound matches nothing. ``span_cols`` are carried from the span side.
    """
    keys = _as_list(key)
    slack = F.expr(f"INTERVAL {int(round(slack_hours * 3600))} SECONDS")
    bucket = lambda at: F.floor(epoch_micros(at) / F.lit(bucket_hours * 3_600_000_000))
    s = spans.select(*[F.col(k).alias(f"_span_{k}") for k in keys], (F.col(start) - slack).alias("_span_start"),
                     (F.col(end) + slack).alias("_span_end"), *span_cols).where("_span_start < _span_end")
    s = s.withColumn("_span_bucket", F.explode(F.sequence(bucket("_span_start"), bucket("_span_end"))))
    on = [F.col(k) == F.col(f"_span_{k}") for k in keys] + [F.col("_bucket") == F.col("_span_bucket")]
    inside = (F.col(ts) > F.col("_span_start")) & (F.col(ts) < F.col("_span_end"))
    return events.withColumn("_bucket", bucket(ts)).join(s, on).where(inside).drop(
        *[f"_span_{k}" for k in keys], "_span_start", "_span_end", "_span_bucket", "_bucket")


def asof_join(left: DataFrame, right: DataFrame, by: str | Sequence[str], left_ts: str, right_ts: str,
              values: Sequence[str], tolerance_seconds: int, right_ts_alias: str | None = None) -> DataFrame:
    """Attach the latest right row at or before each left row, at most ``tolerance_seconds`` older.

    The window is inclusive at both ends (``left - tolerance <= right <= left``).
    Every left row is kept; its value columns are NULL when nothing matches.
    Right rows must be unique on (``by``, ``right_ts``). Implemented as a union
    and a ``last(..., ignorenulls)`` window over (entity, time bucket), so it
    needs one shuffle and never materializes candidate pairs.
    """
    keys = _as_list(by)
    tol = int(tolerance_seconds) * 1_000_000
    left_cols = left.columns
    lt = epoch_micros(left_ts)
    l_rows = left.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
                         lt.alias("_t"), F.lit(1).alias("_side"),
                         F.struct(*[F.col(c) for c in left_cols]).alias("_l"))
    l_rows = l_rows.withColumn("_b", F.floor(F.col("_t") / F.lit(tol)))
    r_valid = right.filter(F.col(right_ts).isNotNull())
    for k in keys:
        r_valid = r_valid.filter(F.col(k).isNotNull())
    rt = epoch_micros(right_ts)
    r_rows = r_valid.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)],
                            rt.alias("_t"), F.lit(0).alias("_side"),
                            F.struct(rt.alias("_rt"), F.col(right_ts).alias("_rts"),
                                     *[F.col(v) for v in values]).alias("_r"))
    r_rows = r_rows.withColumn("_b0", F.floor(F.col("_t") / F.lit(tol)))
    # each right row is a candidate in its own bucket and in the next one
    r_rows = (r_rows.withColumn("_b", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)))
              .drop("_b0"))
    both = l_rows.unionByName(r_rows, allowMissingColumns=True)
    part = [f"_k_{i}" for i in range(len(keys))] + ["_b"]
    w = (Window.partitionBy(*part).orderBy(F.col("_t"), F.col("_side"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (both.withColumn("_m", F.last("_r", ignorenulls=True).over(w))
               .filter(F.col("_side") == 1))
    ok = F.col("_m._rt") >= F.col("_t") - F.lit(tol)
    out_cols = [F.col(f"_l.{c}").alias(c) for c in left_cols]
    out_cols += [F.when(ok, F.col(f"_m.{v}")).alias(v) for v in values]
    if right_ts_alias:
        out_cols.append(F.when(ok, F.col("_m._rts")).alias(right_ts_alias))
    return matched.select(*out_cols)


def previous_within(df: DataFrame, by: str | Sequence[str], ts: str, gap_seconds: int,
                    cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``cols`` when that row is strictly less than ``gap_seconds`` older.

    "Previous" is the entity's immediately preceding time; times must be unique
    per entity. Rows whose predecessor is older get NULLs.
    """
    keys = _as_list(by)
    gap = int(gap_seconds) * 1_000_000
    base = df.withColumn("_t", epoch_micros(ts)).withColumn("_b0", F.floor(F.col("_t") / F.lit(gap)))
    payload = F.struct(F.col("_t").alias("_pt"), *[F.col(c) for c in cols])
    own = base.withColumn("_own", F.lit(1)).withColumn("_b", F.col("_b0"))
    cand = (base.select(*keys, "_t", (F.col("_b0") + 1).alias("_b"), payload.alias("_p"))
            .withColumn("_own", F.lit(0)))
    own = own.withColumn("_p", payload)
    both = own.unionByName(cand, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_b").orderBy("_t", "_own")
    with_prev = both.withColumn("_prev", F.lag("_p").over(w)).filter(F.col("_own") == 1)
    ok = (F.col("_t") - F.col("_prev._pt")) < F.lit(gap)
    out = with_prev.select(*df.columns, *[F.when(ok, F.col(f"_prev.{c}")).alias(prefix + c) for c in cols])
    return out


def carry_forward_once(df: DataFrame, cols: Sequence[str], prefix: str = "prev_",
                       count_col: str | None = None) -> DataFrame:
    """Fill each column from its previous-row value (``prefix + col``) once, and count filled components."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(prefix + c)))
    if count_col:
        out = out.withColumn(count_col, sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in cols))
    return out


def time_grid(spans: DataFrame, start: str, end: str, lead_hours: int = 24,
              keep: Sequence[str] = (), hour_col: str = "hr") -> DataFrame:
    """One row per entity and integer hour from ``-lead_hours`` to the span's length in hours.

    Both ends are included. Spans ending more than ``lead_hours`` before they
    start give no rows (``sequence`` would otherwise count downwards).
    """
    last = hours_between(start, end).cast("int")
    base = spans.select(*keep, last.alias("_last")).filter(F.col("_last") >= -lead_hours)
    return base.select(*keep, F.explode(F.sequence(F.lit(-lead_hours), F.col("_last"))).alias(hour_col))


def observed_span(events: DataFrame, key: str | Sequence[str], ts: str,
                  start_col: str = "start_hr", end_col: str = "end_hr") -> DataFrame:
    """First and last event time per entity, each raised to the hour by :func:`ceil_hour`."""
    keys = _as_list(key)
    agg = events.groupBy(*keys).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    return agg.select(*keys, ceil_hour("_first").alias(start_col), ceil_hour("_last").alias(end_col))


def episode_number(df: DataFrame, partition: str | Sequence[str], order: str, tiebreak: str,
                   out_col: str = "episode") -> DataFrame:
    """Number an entity's rows in time order, NULL times last, ties by ``tiebreak``."""
    w = Window.partitionBy(*_as_list(partition)).orderBy(F.col(order).asc_nulls_last(), F.col(tiebreak).asc())
    return df.withColumn(out_col, F.row_number().over(w))


def best_per_group(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group: the first by the given priority (give a total order)."""
    w = Window.partitionBy(*_as_list(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_in_bucket(df: DataFrame, keys: str | Sequence[str], ts: str) -> DataFrame:
    """Rows at the latest time of their group; ties are all kept."""
    w = Window.partitionBy(*_as_list(keys))
    return df.withColumn("_latest", F.max(ts).over(w)).filter(F.col(ts) == F.col("_latest")).drop("_latest")


def join_panel(grid: DataFrame, parts: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Left-join each part to the grid on its key columns (one output row per match)."""
    out = grid
    for part, keys in parts:
        out = out.join(part, on=list(keys), how="left")
    return out


def join_entities(stays: DataFrame, admissions: DataFrame, patients: DataFrame,
                  admission_key: str = "hadm_id", patient_key: str = "subject_id") -> DataFrame:
    """Inner equi-joins up the hierarchy: stay -> admission -> patient (rows without a parent drop)."""
    return stays.join(admissions, admission_key, "inner").join(patients, patient_key, "inner")


def attach_cohort(events: DataFrame, cohort: DataFrame, key: str, cohort_cols: Sequence[str], spread: int = 8) -> DataFrame:
    """Events of the cohort's entities with the listed cohort columns (an inner equi-join on ``key``).

    A hash of the event deals each entity's events to ``spread`` parts, and every cohort row meets all of them, so
    one entity with very many events does not fill a single task. Spark broadcasts the cohort when its size is
    under the broadcast threshold.
    """
    parts = cohort.select(key, *cohort_cols, F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_part"))
    dealt = events.withColumn("_part", F.pmod(F.xxhash64(*events.columns), F.lit(spread)).cast("int"))
    return dealt.join(parts, [key, "_part"]).drop("_part")
