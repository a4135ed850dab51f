import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from vigil.operators.cleaning import ItemRule, drop_errors, harmonize_codes, null_implausible, signed_values
from vigil.operators.profile import box_stats, class_sizes, describe, group_mode, histogram
from vigil.operators.reshape import ambiguity_count, drop_ambiguous
from vigil.operators.sketches import approx_distinct, approx_quantiles
from vigil.operators.temporal import (asof_join, best_per_group, interval_join, latest_in_bucket, observed_span,
                                      previous_within, time_grid)

T0 = dt.datetime(2130, 1, 1, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_asof_join_tolerance_is_inclusive(spark):
    left = spark.createDataFrame([(1, at(600)), (2, at(600)), (3, at(600))], "k long, t timestamp_ntz")
    right = spark.createDataFrame([(1, at(480), 97.0), (2, at(479), 95.0), (2, at(300), 90.0)],
                                  "k long, t timestamp_ntz, v double")
    got = {r["k"]: r["v"] for r in asof_join(left, right, "k", "t", "t", ["v"], 7200).collect()}
    assert got == {1: 97.0, 2: None, 3: None}


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(7)
    left = [(rnd.randint(1, 4), at(rnd.randint(0, 3000))) for _ in range(300)]
    right = {}
    for _ in range(400):
        right[(rnd.randint(1, 4), at(rnd.randint(0, 3000)))] = float(rnd.randint(0, 100))
    right_rows = [(k, t, v) for (k, t), v in right.items()] + [(None, at(10), 1.0)]
    ldf = spark.createDataFrame(left, "k long, t timestamp_ntz")
    rdf = spark.createDataFrame(right_rows, "k long, t timestamp_ntz, v double")
    got = sorted((r["k"], r["t"], r["v"]) for r in asof_join(ldf, rdf, "k", "t", "t", ["v"], 7200).collect())
    want = []
    for k, t in left:
        cands = [(rt, v) for (rk, rt), v in right.items() if rk == k and t - dt.timedelta(hours=2) <= rt <= t]
        want.append((k, t, max(cands)[1] if cands else None))
    assert got == sorted(want)


def test_previous_within_gap_is_strict(spark):
    rows = [(1, at(0), 9.0), (1, at(300), 10.0), (2, at(0), 9.0), (2, at(360), 14.0)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, x double")
    out = {(r["k"], r["t"]): r["prev_x"] for r in previous_within(df, "k", "t", 6 * 3600, ["x"]).collect()}
    assert out[(1, at(300))] == 9.0 and out[(2, at(360))] is None and out[(1, at(0))] is None


def test_previous_within_matches_brute_force(spark):
    rnd = random.Random(3)
    seen = set()
    rows = []
    for _ in range(500):
        key = (rnd.randint(1, 3), at(rnd.randint(0, 5000)))
        if key not in seen:
            seen.add(key)
            rows.append((key[0], key[1], float(rnd.randint(1, 5))))
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, x double")
    got = sorted((r["k"], r["t"], r["prev_x"]) for r in previous_within(df, "k", "t", 3600, ["x"]).collect())
    pdf = pd.DataFrame(rows, columns=["k", "t", "x"]).sort_values(["k", "t"])
    pdf["pt"] = pdf.groupby("k")["t"].shift()
    pdf["px"] = pdf.groupby("k")["x"].shift()
    want = []
    for r in pdf.itertuples():
        ok = r.pt is not pd.NaT and not pd.isna(r.pt) and (r.t - r.pt) < pd.Timedelta(hours=1)
        want.append((r.k, r.t.to_pydatetime(), r.px if ok else None))
    assert got == sorted(want)


def test_time_grid_two_hour_stay_and_negative_span(spark):
    spans = spark.createDataFrame([(1, at(0), at(120)), (2, at(0), at(-26 * 60))],
                                  "id long, s timestamp_ntz, e timestamp_ntz")
    rows = time_grid(spans, "s", "e", 24, keep=("id",)).collect()
    assert sorted(r["hr"] for r in rows if r["id"] == 1) == list(range(-24, 3))
    assert not [r for r in rows if r["id"] == 2]


def test_interval_join_excludes_the_slack_boundary(spark):
    spans = spark.createDataFrame([(1, at(720), at(1440))], "id long, s timestamp_ntz, e timestamp_ntz")
    ev = spark.createDataFrame([(1, at(0)), (1, at(1)), (1, at(2160)), (1, at(2159))], "id long, t timestamp_ntz")
    got = sorted(r["t"] for r in interval_join(ev, spans, "id", "t", "s", "e", 12).collect())
    assert got == [at(1), at(2159)]


def test_observed_span_ceils_both_ends(spark):
    ev = spark.createDataFrame([(1, at(0) + dt.timedelta(seconds=30)), (1, at(61))], "id long, t timestamp_ntz")
    r = observed_span(ev, "id", "t").first()
    assert r["start_hr"] == at(0) and r["end_hr"] == at(120)


def test_cleaning_operators(spark):
    # made-up chart values: a heart rate on its open bound, an error row and a Fahrenheit temperature
    df = spark.createDataFrame([(211, 300.0, None), (211, 80.0, 0), (211, 90.0, 1), (678, 98.6, None)],
                               "itemid int, valuenum double, error int")
    kept = drop_errors(df, "error")
    assert kept.count() == 3
    rules = [ItemRule((211,), 0, 300), ItemRule((678,), 70, 120, subtract=32.0, divide=1.8)]
    vals = [r["valuenum"] for r in null_implausible(kept, rules).orderBy("itemid", "valuenum").collect()]
    assert vals[0] is None or vals[1] is None
    assert abs([v for v in vals if v is not None and v < 50][0] - 37.0) < 1e-9
    mapped = harmonize_codes(df, {220045: 211, 678: 223761})
    assert {r["itemid"] for r in mapped.collect()} == {211, 223761}
    urine = spark.createDataFrame([(227488, 100.0), (227489, 250.0), (227488, -5.0)], "itemid int, value double")
    assert sum(r["value"] for r in signed_values(urine, [227488]).collect()) == 150.0 - 5.0


def test_drop_ambiguous_counts_repeats(spark):
    rows = [(1, 50800, "ART"), (1, 50800, "ART"), (2, 50800, "ART"), (2, 50821, None), (3, 50821, None)]
    df = spark.createDataFrame(rows, "g int, itemid int, value string")
    grouped = df.groupBy("g").agg(ambiguity_count("itemid", 50800).alias("n"))
    assert sorted(r["g"] for r in drop_ambiguous(grouped, "n").collect()) == [2, 3]


def test_best_and_latest_per_group(spark):
    df = spark.createDataFrame([(1, 3, 1), (1, 2, 2), (1, 2, 3), (2, 5, 1)], "g int, score int, t int")
    best = {r["g"]: r["t"] for r in best_per_group(df, "g", [F.col("score").asc(), F.col("t").desc()]).collect()}
    assert best == {1: 3, 2: 1}
    ties = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "c")], "g int, t int, x string")
    assert sorted(r["x"] for r in latest_in_bucket(ties, "g", "t").collect()) == ["a", "b"]


def test_describe_and_box(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10, 100]], "v double")
    d = describe(df, "v").first()
    assert d["count"] == 5 and d["p50"] == 3.0 and d["p25"] == 2.0 and d["p75"] == 10.0
    b = box_stats(df, "v").first()
    assert b["iqr"] == 8.0 and b["whisker_high"] == 10.0 and b["whisker_low"] == 1.0 and b["outliers"] == 1
    one = describe(spark.createDataFrame([(1.0,)], "v double"), "v").first()
    assert one["std"] is None


def test_mode_histogram_classes(spark):
    df = spark.createDataFrame([(1, "B"), (1, "A"), (1, None), (2, None), (3, "C"), (3, "C"), (3, "A")],
                               "k int, x string")
    assert {r["k"]: r["x"] for r in group_mode(df, "k", "x").collect()} == {1: "A", 2: None, 3: "C"}
    h = spark.createDataFrame([(0,), (23,), (24,), (2000,)], "h bigint")
    assert {r["bin"]: r["count"] for r in histogram(h, "h", 24).collect()} == {0: 2, 1: 1, 83: 1}
    c = spark.createDataFrame([(0,), (0,), (2,)], "c int")
    assert {r["c"]: r["count"] for r in class_sizes(c, "c", [0, 1, 2]).collect()} == {0: 2, 1: 0, 2: 1}


def test_sketches_hold_their_bounds(spark):
    rnd = random.Random(11)
    rows = [(i % 3, float(rnd.randint(0, 1000)), rnd.randint(0, 40 if i % 3 == 0 else 5000)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g int, v double, e long")
    q = {r["g"]: r for r in approx_quantiles(df, ["g"], "v", [0.05, 0.5, 0.95], ["p05", "p50", "p95"]).collect()}
    for g in range(3):
        vals = sorted(v for gg, v, _ in rows if gg == g)
        n = len(vals)
        assert q[g]["n"] == n
        for p, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = max(1, -(-int(p * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(vals) if v == q[g][name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
    d = {r["g"]: r["d"] for r in approx_distinct(df, ["g"], {"d": "e"}).collect()}
    exact = {g: len({e for gg, _, e in rows if gg == g}) for g in range(3)}
    assert d[0] == exact[0]
    for g in (1, 2):
        assert abs(d[g] - exact[g]) <= 0.05 * exact[g]
