import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import assert_same
from vigil.plans import hourly
from vigil.plans.cohort import build_cohort
from vigil.plans.merge import build_vitals_store, merge_late_rows
from vigil.plans.refresh import DERIVED, refresh_derived_tables
from vigil.sources.ingest import load_source_tables
from vigil.sources import store
from vigil.sources.store import read_stored, replace_table
from vigil.sources.tables import Sources


def test_ingest_quarantines_and_collapses_repeats(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    counts = {r["table_name"]: r for r in load_source_tables(spark, sf001, out).collect()}
    for name, r in counts.items():
        assert r["rows_read"] == r["rows_written"] + r["rows_quarantined"] + r["rows_repeated"]
        assert read_stored(spark, f"{out}/{name}").count() == r["rows_written"]
    again = {r["table_name"]: r["rows_written"] for r in load_source_tables(spark, sf001, out).collect()}
    assert again == {k: v["rows_written"] for k, v in counts.items()}
    assert counts["chartevents"]["rows_repeated"] > 0


def test_replace_table_keeps_one_whole_version(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(5), path)
    replace_table(spark.range(7), path)
    assert read_stored(spark, path).count() == 7


def test_a_stop_between_any_two_steps_leaves_a_whole_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "t")
    replace_table(spark.range(5), path)
    files = store._fs

    class Stop(Exception):
        pass

    def count_down(steps):
        def fs(session, p):
            nonlocal steps
            steps -= 1
            if steps < 0:
                raise Stop
            return files(session, p)
        return fs

    for steps in range(20):
        monkeypatch.setattr(store, "_fs", count_down(steps))
        try:
            replace_table(spark.range(7), path)
            ended = True
        except Stop:
            ended = False
        monkeypatch.setattr(store, "_fs", files)
        assert read_stored(spark, path).count() == (7 if ended else 5)
        if ended:
            break
    assert ended and steps > 2


def test_refresh_resumes_after_a_stop_and_answers_questions(spark, sf001, tmp_path):
    from vigil.plans import refresh

    src = Sources.from_parquet(spark, sf001)
    out = str(tmp_path / "derived")
    refresh_derived_tables(spark, src, out, only=("cohort", "grid", "vitals"))
    before = read_stored(spark, f"{out}/vitals").inputFiles()
    counts = {r["table_name"]: r["row_count"] for r in refresh_derived_tables(spark, src, out).collect()}
    assert [n for n, _ in DERIVED] == list(counts)
    assert read_stored(spark, f"{out}/vitals").inputFiles() == before
    fresh = {r["table_name"]: r["row_count"]
             for r in refresh_derived_tables(spark, src, str(tmp_path / "fresh")).collect()}
    assert counts == fresh
    refresh_derived_tables(spark, src, out, only=("vitals",))  # the first run has ended, so this is a new one
    assert read_stored(spark, f"{out}/vitals").inputFiles() != before

    assert refresh.ask(spark, out, "SELECT count(*) AS n FROM panel;").first().n == counts["panel"]
    for wrong in ("SELECT * FROM no_such_table", "DROP TABLE panel", "CREATE TABLE x AS SELECT 1"):
        with pytest.raises(AnalysisException):
            refresh.ask(spark, out, wrong)
    assert not spark.catalog.tableExists("panel")


def test_merge_equals_full_recompute_and_is_idempotent(spark, sf001, tmp_path):
    src = Sources.from_parquet(spark, sf001)
    chart = src.chartevents
    cut = chart.select(F.percentile_approx("storetime", 0.5)).first()[0]
    early = chart.filter(F.col("storetime").isNull() | (F.col("storetime") < F.lit(cut)))
    late = chart.filter(F.col("storetime") >= F.lit(cut))
    path = str(tmp_path / "store")
    build_vitals_store(Sources(src.patients, src.admissions, src.icustays, early, src.labevents,
                               src.outputevents), path)
    merged = merge_late_rows(src, late, path).toPandas()
    cohort = build_cohort(src.patients, src.admissions, src.icustays, chart)
    full = hourly.hourly_vitals(chart, cohort).toPandas()
    assert_same(merged, full)
    assert_same(merge_late_rows(src, late, path).toPandas(), full)


def test_new_run_replaces_tables_of_changed_sources(spark, sf001, odd, tmp_path):
    out = str(tmp_path / "derived")
    for root in (sf001, odd):
        src = Sources.from_parquet(spark, root)
        got = refresh_derived_tables(spark, src, out, only=("cohort",)).collect()
        assert got[0].row_count == build_cohort(src.patients, src.admissions, src.icustays, src.chartevents).count()
