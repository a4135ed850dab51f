import numpy as np
from pyspark.sql import functions as F

from vigil.models import prep, sequence


def test_splits_depend_only_on_key_and_seed(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "icustay_id")
    a = {r[0]: r[1] for r in prep.train_test_split(df, seed=7).collect()}
    b = {r[0]: r[1] for r in prep.train_test_split(df.repartition(17).orderBy(F.rand(3)), seed=7).collect()}
    assert a == b
    n_test = sum(v == "test" for v in a.values())
    assert abs(n_test - 400) <= 3 * 2000 ** 0.5 + 1
    three = prep.entity_split(df, seed=1).groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in three}
    for name, share in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        assert abs(sizes[name] - share * 2000) <= 3 * 2000 ** 0.5 + 1


def test_folds_are_balanced_per_class_and_stable(spark):
    df = spark.range(0, 503).select(F.col("id").alias("icustay_id"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    folds = prep.cv_folds(df, "icustay_id", "y", 5, seed=3)
    counts = folds.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in counts if r["y"] == y]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    again = prep.cv_folds(df.repartition(7), "icustay_id", "y", 5, seed=3)
    assert sorted(folds.collect()) == sorted(again.collect())


def test_medians_use_the_middle_pair(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (10.0, None)], "a double, b double")
    med = {r["feature"]: (r["n"], r["median"]) for r in prep.column_medians(df, ["a", "b"]).collect()}
    assert med == {"a": (4, 2.5), "b": (0, None)}
    long = prep.impute_long(df.withColumn("k", F.monotonically_increasing_id()), "k", ["a", "b"],
                            prep.column_medians(df, ["a", "b"]))
    assert long.filter("feature = 'b'").agg(F.max("imputed")).first()[0] == 0


def test_encoders_handle_unseen_and_null(spark):
    # made-up category values, including a case variant and an unseen one
    train = spark.createDataFrame([(1, "WHITE"), (2, "ASIAN"), (3, "white")], "k long, e string")
    rows = spark.createDataFrame([(1, "WHITE"), (4, "OTHER"), (5, None)], "k long, e string")
    codes = {r["k"]: r["e_code"] for r in prep.ordinal_codes(train, rows, "k", ["e"]).collect()}
    assert codes == {1: 1.0, 4: -1.0, 5: -1.0}
    ind = prep.one_hot_long(train, rows, "k", ["e"]).collect()
    assert sorted(r["category"] for r in ind if r["k"] == 1) == ["ASIAN", "WHITE", "white"]
    assert sum(r["indicator"] for r in ind if r["k"] in (4, 5)) == 0


def test_hour_pivot_fills_medians_and_zero_for_missing_hours(spark):
    rows = [(1, 0, 80.0, 1), (1, 1, None, 1), (2, 0, 100.0, 0)]
    seq = spark.createDataFrame(rows, "icustay_id long, hr int, heartrate double, hospital_expire_flag int")
    out = {r["icustay_id"]: r for r in prep.pivot_hours(seq, ["heartrate"], range(3)).collect()}
    assert [out[1]["h0"], out[1]["h1"], out[1]["h2"]] == [80.0, 90.0, 0.0]
    t = {r["icustay_id"]: r["values"] for r in prep.sequence_tensor(seq, ["heartrate"], range(3)).collect()}
    assert t[2] == [[100.0], [0.0], [0.0]]


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = sequence.init_params(3, 4, 1)
    X = rng.normal(size=(5, 4, 3))
    y = np.array([0, 1, 1, 0, 1.0])
    _, g = sequence.loss_and_grads(p, X, y)
    for k in p:
        flat = p[k].reshape(-1)
        for i in range(0, flat.size, max(1, flat.size // 7)):
            old = flat[i]
            flat[i] = old + 1e-6
            lp, _ = sequence.loss_and_grads(p, X, y)
            flat[i] = old - 1e-6
            lm, _ = sequence.loss_and_grads(p, X, y)
            flat[i] = old
            assert abs((lp - lm) / 2e-6 - g[k].reshape(-1)[i]) < 1e-6


def test_lstm_training_loss_falls_on_a_planted_signal(spark):
    # made-up sequences: label 1 rows drift upward
    rng = np.random.default_rng(4)
    rows = []
    for i in range(120):
        y = i % 2
        x = rng.normal(size=(7, 2)) * 0.3 + (np.linspace(0, 1, 7)[:, None] * (2 if y else -2))
        rows.append((i, x.reshape(-1).tolist(), y))
    df = spark.createDataFrame(rows, "k long, x array<double>, y int")
    params, hist = sequence.train(df, "k", "x", "y", 7, 2, epochs=12, batch=3, seed=1)
    losses = [h["model"] for h in hist]
    assert losses[-1] < losses[0]
    probs = sequence.predict(df, params, "k", "x", 7, 2).join(df.withColumnRenamed("k", "_key"), "_key")
    acc = probs.select(((F.col("probability") >= 0.5).cast("int") == F.col("y")).cast("double").alias("ok"))
    assert acc.agg(F.avg("ok")).first()[0] > 0.8


def test_exact_medians_of_odd_even_tied_and_empty_columns(spark):
    import random
    import statistics

    rnd = random.Random(6)
    columns = {"odd": [rnd.gauss(0, 1) for _ in range(2001)], "even": [rnd.gauss(5, 9) for _ in range(2000)],
               "tied": [float(rnd.randrange(3)) for _ in range(1800)], "pair": [1.0, 4.0], "one": [7.0], "none": []}
    rows = [tuple(v[i] if i < len(v) else None for v in columns.values()) for i in range(2001)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(4)
    for accuracy in (10_000, 100):  # the second leaves many values outside the bracket
        got = prep.exact_medians(df, list(columns), accuracy)
        for c, v in columns.items():
            assert got[c] == (len(v), statistics.median(v) if v else None)


def test_models_train_side_by_side_in_several_tasks_whatever_the_partitioning(spark):
    rows = [(i, s, [float(i % 2), float(i % 3)], i % 2) for i in range(90) for s in ("a", "b", "c")]
    df = spark.createDataFrame(rows, "k long, signal string, x array<double>, y int")
    dealt = sequence.deal(df, "k", "x", "y", "signal", 4).withColumn("task", F.spark_partition_id())
    assert dealt.select("task").distinct().count() > 4
    assert all(r.n > 1 for r in dealt.groupBy("_model").agg(F.countDistinct("task").alias("n")).collect())
    once, again = [sequence.train(d, "k", "x", "y", 1, 2, model_col="signal", epochs=2, seed=3)[0]
                   for d in (df.coalesce(1), df.repartition(7))]
    assert set(once) == {"a", "b", "c"}
    for m in once:
        for name in sequence.NAMES:
            np.testing.assert_allclose(once[m][name], again[m][name], atol=1e-12)
    assert sequence.train(df.limit(0), "k", "x", "y", 1, 2)[0] == {}


def test_recurrent_jobs_cover_every_stay_once_and_add_up(spark, sf001):
    from vigil.models import recurrent

    out = recurrent.mortality_ensemble(spark, sf001, grid={"numTrees": [20], "maxDepth": [4]}).toPandas()
    assert out.icustay_id.is_unique and set(out.split) == {"train", "validation", "test"}
    shares = out[[c for c in out.columns if c.startswith("lstm_")] + ["probability"]]
    assert shares.shape[1] == 7 and shares.notna().all().all() and ((shares >= 0) & (shares <= 1)).all().all()
    acc = recurrent.accuracy_by_split(spark, sf001).toPandas()
    assert len(acc) == 21 and acc.accuracy.between(0, 1).all()
    assert set(acc.groupby("signal").n.sum()) == {len(out)}
