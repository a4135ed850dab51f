"""Clinical scalar formulas as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_flag(col, patterns: Iterable[str]) -> Column:
    """1 when the lower-cased text contains any pattern, else 0 (NULL text gives 0)."""
    text = F.lower(_col(col))
    hit = None
    for pattern in patterns:
        cond = text.contains(pattern.lower())
        hit = cond if hit is None else (hit | cond)
    return F.when(hit, 1).otherwise(0)


def logistic_score(intercept: float, terms: Sequence[tuple[str, float, float | None, float | None]]) -> Column:
    """Probability from a fixed logistic model.

    Each term is ``(column, coefficient, fallback_mean, fallback_offset)``: the
    term is ``coef * x``, or ``coef * mean + offset`` when ``x`` is NULL. A term
    without a fallback makes the score NULL when its input is NULL.
    """
    z = F.lit(intercept)
    for name, coef, mean, offset in terms:
        term = F.lit(coef) * F.col(name)
        if mean is not None:
            term = F.coalesce(term, F.lit(coef * mean + offset))
        z = z + term
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def oxygenation(po2, pco2, fio2_percent) -> tuple[Column, Column]:
    """Alveolar-arterial gradient and P/F ratio from pO2, pCO2 and FiO2 in percent.

    gradient = FiO2/100 * (760 - 47) - pCO2/0.8 - pO2; ratio = pO2 / (FiO2 * 0.01).
    Either is NULL when an input it needs is NULL.
    """
    f = _col(fio2_percent)
    gradient = (f / F.lit(100.0)) * F.lit(713.0) - _col(pco2) / F.lit(0.8) - _col(po2)
    ratio = F.try_divide(_col(po2), f * F.lit(0.01))
    return gradient, ratio


def discretize(col, cutoffs: Sequence[float]) -> Column:
    """Class index of a value against ascending cutoffs: below the first is 0, and so on."""
    c = _col(col)
    expr = None
    for i, cut in enumerate(cutoffs):
        expr = F.when(c < F.lit(cut), i) if expr is None else expr.when(c < F.lit(cut), i)
    return expr.when(c.isNotNull(), len(cutoffs)).cast("int")


def gcs_score(eyes, verbal, motor, prev_eyes, prev_verbal, prev_motor,
              defaults: tuple[float, float, float] = (4.0, 5.0, 6.0)) -> Column:
    """Glasgow coma score with intubation rules; first matching rule wins.

    1. Current verbal is 0 (intubated): 15.
    2. Previous verbal is 0 and current verbal missing: 15.
    3. Previous verbal is 0: current components, missing ones at their defaults.
    4. Otherwise: each component current, else previous, else default, summed.
    """
    e, v, m = _col(eyes), _col(verbal), _col(motor)
    pe, pv, pm = _col(prev_eyes), _col(prev_verbal), _col(prev_motor)
    de, dv, dm = (F.lit(float(d)) for d in defaults)
    return (F.when(v == 0, F.lit(15.0))
            .when((pv == 0) & v.isNull(), F.lit(15.0))
            .when(pv == 0, F.coalesce(e, de) + F.coalesce(v, dv) + F.coalesce(m, dm))
            .otherwise(F.coalesce(e, pe, de) + F.coalesce(v, pv, dv) + F.coalesce(m, pm, dm)))
