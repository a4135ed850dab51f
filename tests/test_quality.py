import math

import numpy as np

from vigil.plans import quality
from vigil.sources.tables import read_source


def test_vital_range_report_parts_add_up(spark, sf001):
    chart = read_source(spark, sf001, "chartevents")
    rep = quality.vital_range_report(chart).toPandas()
    parts = rep[["error_rows", "null_rows", "valid_rows", "below_rows", "above_rows"]].sum(axis=1)
    assert (rep["rows"] == parts).all() and rep[["measure", "itemid"]].duplicated().sum() == 0


def test_approx_quantiles_and_distincts_meet_their_bounds(spark, sf001):
    chart = read_source(spark, sf001, "chartevents")
    pdf = chart.select("itemid", "valuenum", "subject_id", "hadm_id", "icustay_id").toPandas()
    q = quality.approx_item_quantiles(chart).toPandas().set_index("itemid")
    for item, grp in pdf.dropna(subset=["valuenum"]).groupby("itemid"):
        vals = np.sort(grp["valuenum"].to_numpy())
        n = len(vals)
        assert q.loc[item, "n"] == n
        for p, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = max(1, math.ceil(p * n))
            ranks = np.nonzero(vals == q.loc[item, name])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9
    d = quality.approx_distinct_entities(chart).toPandas().set_index("itemid")
    for item, grp in pdf.groupby("itemid"):
        assert d.loc[item, "rows"] == len(grp)
        for name, col in (("patients", "subject_id"), ("admissions", "hadm_id"), ("stays", "icustay_id")):
            exact = grp[col].dropna().nunique()
            est = d.loc[item, name]
            assert est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact
