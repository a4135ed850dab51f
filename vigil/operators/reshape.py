"""Long-to-wide reshaping and grouped aggregation.

Pivots are generated from specs as conditional aggregates in one ``groupBy``,
so Spark runs a partial aggregation on each input partition before the
shuffle and never runs a separate job to discover pivot values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.cleaning import Measure

_AGGS = {"avg": F.avg, "mean": F.avg, "max": F.max, "min": F.min, "sum": F.sum, "count": F.count}


def pivot_events(events: DataFrame, keys: Sequence[str], measures: Iterable[Measure],
                 item_col: str = "itemid", value_col: str = "valuenum",
                 extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key group with one column per measure (its aggregate of cleaned values)."""
    item, value = F.col(item_col), F.col(value_col)
    aggs = [_AGGS[m.agg](m.value(item, value)).alias(m.name) for m in measures]
    return events.groupBy(*keys).agg(*aggs, *extra)


def bucket_aggregate(events: DataFrame, keys: Sequence[str], aggs: dict[str, tuple[str, Column | str]]) -> DataFrame:
    """Aggregate per entity-bucket: ``aggs`` maps output name to (function, column)."""
    exprs = []
    for name, (fn, col) in aggs.items():
        c = F.col(col) if isinstance(col, str) else col
        exprs.append(_AGGS[fn](c).alias(name))
    return events.groupBy(*keys).agg(*exprs)


def ambiguity_count(item_col: str, item: int, text_col: str = "value") -> Column:
    """Aggregate counting non-NULL texts of one item in a group (repeats included)."""
    return F.count(F.when(F.col(item_col) == item, F.col(text_col)))


def drop_ambiguous(grouped: DataFrame, count_col: str, limit: int = 2) -> DataFrame:
    """Drop groups whose label count reached ``limit`` (two specimen labels at one time)."""
    return grouped.filter(F.col(count_col) < limit).drop(count_col)


def horizon_aggregate(panel: DataFrame, keys: Sequence[str], hour_col: str, first_hour: int,
                      last_hour: int, summaries: Sequence[tuple[str, str, str]],
                      static: Sequence[str] = ()) -> DataFrame:
    """Summaries over ``first_hour <= hr <= last_hour`` per entity.

    ``summaries`` holds (output name, function, input column); ``static``
    columns are constant per entity and taken by ``max``. The hour filter sits
    below the aggregate, so Catalyst pushes it into the joins that build the panel.
    """
    rows = panel.filter((F.col(hour_col) >= first_hour) & (F.col(hour_col) <= last_hour))
    exprs = [F.max(c).alias(c) for c in static]
    exprs += [_AGGS[fn](F.col(col)).alias(name) for name, fn, col in summaries]
    return rows.groupBy(*keys).agg(*exprs)
