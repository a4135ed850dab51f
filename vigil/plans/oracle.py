"""Reference SQL (DuckDB dialect) for the clinical stages, used to check the Spark plans.

Each stage is a ``.sql`` file in ``vigil/plans/sql`` that reads the raw
tables and earlier stages by name. :func:`stage_sql` assembles a
self-contained query for one stage by placing every stage it depends on in
front of it as a common table expression.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from vigil.plans import specs

# stage -> stages it reads
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "cohort": (),
    "grid": ("cohort",),
    "vitals": ("cohort",),
    "gcs": ("cohort",),
    "labs": ("cohort",),
    "urine": ("cohort",),
    "blood_gas": (),
    "gas_samples": ("cohort", "blood_gas"),
    "latest_spo2": ("gas_samples",),
    "latest_fio2": ("gas_samples",),
    "arterial_score": ("gas_samples", "latest_spo2", "latest_fio2"),
    "arterial_gas": ("arterial_score",),
    "labs_by_stay": ("cohort",),
    "gas_by_stay": ("cohort", "arterial_score"),
    "panel": ("grid", "vitals", "gcs", "urine", "labs", "arterial_gas"),
    "features": ("panel", "cohort"),
    "sequence_input": ("panel", "cohort"),
    "death_time_labels": ("cohort",),
}


@lru_cache(maxsize=None)
def _text(stage: str) -> str:
    body = resources.files("vigil.plans").joinpath("sql", f"{stage}.sql").read_text()
    return body.strip().rstrip(";")


def _filled(stage: str, horizon: int) -> str:
    summaries = ",\n       ".join(f"CAST({fn}(p.{column}) AS DOUBLE) AS {name}"
                                 for name, fn, column in specs.feature_summaries())
    return _text(stage).format(horizon=horizon, summaries=summaries)


def _order(stage: str, seen: list[str]) -> list[str]:
    for dep in DEPENDENCIES[stage]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)
    return seen


def stage_sql(stage: str, horizon: int = 6, tail: str | None = None) -> str:
    """A self-contained DuckDB query for ``stage`` (optionally wrapped by a ``tail`` select)."""
    deps = _order(stage, [])
    parts = [f"{d} AS (\n{_filled(d, horizon)}\n)" for d in deps]
    body = _filled(stage, horizon)
    if tail is not None:
        parts.append(f"{stage} AS (\n{body}\n)")
        body = tail
    if not parts:
        return body
    return "WITH " + ",\n".join(parts) + "\nSELECT * FROM (\n" + body + "\n) AS result"


def profile_sql(name: str) -> str:
    """Reference SQL of a cohort profile report, with the cohort stages in front."""
    from vigil.plans.reports import REPORT_SQL

    deps = ("cohort", "death_time_labels")
    parts = [f"{d} AS (\n{_text(d)}\n)" for d in deps]
    return "WITH " + ",\n".join(parts) + "\nSELECT * FROM (\n" + REPORT_SQL[name] + "\n) AS result"
