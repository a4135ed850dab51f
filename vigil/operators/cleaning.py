"""Row-level cleaning operators for long event tables.

Measures are described by :class:`ItemRule` and :class:`Measure` specs that
compile to plain ``when`` chains, so every rule runs inside whole-stage codegen
and the item filters stay simple ``isin`` predicates that reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ItemRule:
    """Validity bounds and unit conversion for a group of item codes.

    ``low``/``high`` are bounds on the charted value; ``None`` means unbounded.
    ``low_closed``/``high_closed`` say whether a bound itself is valid. A valid
    value becomes ``(value - subtract) / divide * multiply``.
    """

    items: tuple[int, ...]
    low: float | None = None
    high: float | None = None
    low_closed: bool = False
    high_closed: bool = False
    subtract: float = 0.0
    divide: float = 1.0
    multiply: float = 1.0

    def in_items(self, item: Column) -> Column:
        return item.isin(list(self.items))

    def below(self, value: Column) -> Column:
        if self.low is None:
            return F.lit(False)
        return value < F.lit(self.low) if self.low_closed else value <= F.lit(self.low)

    def above(self, value: Column) -> Column:
        if self.high is None:
            return F.lit(False)
        return value > F.lit(self.high) if self.high_closed else value >= F.lit(self.high)

    def valid(self, value: Column) -> Column:
        return value.isNotNull() & ~self.below(value) & ~self.above(value)

    def convert(self, value: Column) -> Column:
        out = value
        if self.subtract != 0.0:
            out = out - F.lit(self.subtract)
        if self.divide != 1.0:
            out = out / F.lit(self.divide)
        if self.multiply != 1.0:
            out = out * F.lit(self.multiply)
        return out


@dataclass(frozen=True)
class Measure:
    """A named measure assembled from one or more item rules."""

    name: str
    rules: tuple[ItemRule, ...]
    agg: str = "avg"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def items(self) -> tuple[int, ...]:
        return tuple(i for rule in self.rules for i in rule.items)

    def value(self, item: Column, value: Column) -> Column:
        """Cleaned value of this measure on a row, NULL when the row is not a valid reading."""
        expr = None
        for rule in self.rules:
            cond = rule.in_items(item) & rule.valid(value)
            expr = F.when(cond, rule.convert(value)) if expr is None else expr.when(cond, rule.convert(value))
        return expr


def all_items(measures: Iterable[Measure]) -> list[int]:
    out: list[int] = []
    for m in measures:
        out.extend(m.items)
    return sorted(set(out))


def select_items(events: DataFrame, codes: Iterable[int], item_col: str = "itemid") -> DataFrame:
    """Keep rows whose item code is listed (a pushed-down ``IN`` filter)."""
    return events.filter(F.col(item_col).isin(sorted(set(codes))))


def drop_errors(events: DataFrame, flag_col: str = "error") -> DataFrame:
    """Drop rows flagged 1; NULL flags are kept."""
    return events.filter(~F.col(flag_col).eqNullSafe(1))


def harmonize_codes(events: DataFrame, mapping: Mapping[int, int], item_col: str = "itemid",
                    out_col: str | None = None) -> DataFrame:
    """Map many item codes to one concept code; unmapped codes are kept as they are."""
    col = F.col(item_col)
    expr = None
    for src, dst in sorted(mapping.items()):
        expr = F.when(col == src, F.lit(dst)) if expr is None else expr.when(col == src, F.lit(dst))
    expr = col if expr is None else expr.otherwise(col)
    return events.withColumn(out_col or item_col, expr.cast("int"))


def null_implausible(events: DataFrame, rules: Sequence[ItemRule], value_col: str = "valuenum",
                     item_col: str = "itemid", out_col: str | None = None) -> DataFrame:
    """NULL the values outside each rule's bounds (converted when valid); rows are kept.

    Rows of items no rule covers keep their value.
    """
    item, value = F.col(item_col), F.col(value_col)
    expr = None
    covered = None
    for rule in rules:
        cond = rule.in_items(item)
        covered = cond if covered is None else covered | cond
        branch = F.when(rule.valid(value), rule.convert(value))
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    if expr is None:
        return events
    return events.withColumn(out_col or value_col, expr.otherwise(value))


def recode_sentinels(events: DataFrame, rules: Sequence[tuple[int, str, float]],
                     item_col: str = "itemid", text_col: str = "value", value_col: str = "valuenum",
                     out_col: str | None = None) -> DataFrame:
    """Turn item-specific text into a number: each rule is ``(itemid, exact text, number)``."""
    expr = None
    for item, text, number in rules:
        cond = (F.col(item_col) == item) & (F.col(text_col) == F.lit(text))
        expr = F.when(cond, F.lit(float(number))) if expr is None else expr.when(cond, F.lit(float(number)))
    if expr is None:
        return events
    return events.withColumn(out_col or value_col, expr.otherwise(F.col(value_col)))


def signed_values(events: DataFrame, codes: Iterable[int], value_col: str = "value",
                  item_col: str = "itemid") -> DataFrame:
    """Negate positive values of the listed codes (inflows counted against outputs)."""
    cond = F.col(item_col).isin(sorted(set(codes))) & (F.col(value_col) > 0)
    return events.withColumn(value_col, F.when(cond, -F.col(value_col)).otherwise(F.col(value_col)))


def exclusion_flags(df: DataFrame, rules: Mapping[str, Column], combined: str | None = "excluded",
                    combine: Sequence[str] | None = None) -> DataFrame:
    """Add one 0/1 flag per rule (a NULL condition counts as 0) and a combined flag.

    ``combine`` names the flags that make up the combined flag (all by default).
    """
    out = df
    for name, cond in rules.items():
        out = out.withColumn(name, F.when(cond, 1).otherwise(0))
    if combined:
        names = list(combine) if combine is not None else list(rules)
        out = out.withColumn(combined, F.greatest(*[F.col(n) for n in names]) if len(names) > 1
                             else F.col(names[0]))
    return out


def valid_outcomes(df: DataFrame, flag_col: str = "hospital_expire_flag",
                   time_col: str = "hosp_deathtime_hours") -> DataFrame:
    """Keep deaths with a non-negative time to death (NULL times drop)."""
    return df.filter((F.col(flag_col) == 1) & (F.col(time_col) >= 0))
