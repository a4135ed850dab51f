import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from vigil.plans import ClinicalPipeline
from vigil.plans import reports
from vigil.plans.cohort import build_cohort
from vigil.plans.hourly import hourly_gcs, hourly_urine
from vigil.plans.oracle import profile_sql, stage_sql
from vigil.plans.reports import REPORT_SQL
from vigil.sources.tables import SOURCE_SCHEMAS

STAGES = ["cohort", "grid", "vitals", "gcs", "labs", "urine", "blood_gas", "arterial_gas", "panel",
          "sequence_input", "death_time_labels"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    return ClinicalPipeline.from_parquet(spark, root), duck(root)


def _stage(p, name):
    return {"cohort": p.cohort, "grid": p.grid, "vitals": p.vitals, "gcs": p.gcs, "labs": p.labs,
            "urine": p.urine, "blood_gas": p.blood_gas, "arterial_gas": p.arterial_gas, "panel": p.panel,
            "sequence_input": p.sequence_input, "death_time_labels": p.death_labels}[name]


@pytest.mark.parametrize("stage", STAGES)
def test_stage_matches_reference_sql(built, stage):
    p, con = built
    assert_same(_stage(p, stage).toPandas(), con.execute(stage_sql(stage)).df())


def test_features_match_reference_sql(built):
    p, con = built
    assert_same(p.features(6).toPandas(), con.execute(stage_sql("features", horizon=6)).df())


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_reports_match_reference_sql(built, name):
    p, con = built
    fn = getattr(reports, name)
    src = p.death_labels if name.startswith("death_") else p.cohort
    assert_same(fn(src).toPandas(), con.execute(profile_sql(name)).df())


def test_panel_has_one_row_per_grid_row_and_unique_keys(built):
    p, _ = built
    assert p.panel.count() == p.grid.count()
    assert p.panel.select("icustay_id", "hr").distinct().count() == p.grid.count()
    assert p.cohort.select("icustay_id").distinct().count() == p.cohort.count()
    f = p.features(6)
    assert f.select("icustay_id").distinct().count() == f.count()
    assert len(f.columns) == 131


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = ClinicalPipeline.from_parquet(spark, sf001)
    b = ClinicalPipeline.from_parquet(spark, sf001)
    b.sources.chartevents = b.sources.chartevents.repartition(13)
    b.sources.labevents = b.sources.labevents.repartition(5)
    assert_same(a.panel.toPandas(), b.panel.toPandas())


T0 = dt.datetime(2130, 3, 1, 8, 0)


def _t(hours=0.0, minutes=0.0):
    return T0 + dt.timedelta(hours=hours, minutes=minutes)


def _tables(spark, stays, chart=(), output=(), admissions=None, patients=None):
    """Tiny made-up extracts: ``stays`` is a list of (icustay_id, intime, outtime)."""
    icu = [(sid, 1, 10, "metavision", "MICU", a, b, 1.0) for sid, a, b in stays]
    adm = admissions or [(10, 1, T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=9), None, "EMERGENCY",
                          "WHITE", "SEPSIS", 0, 1)]
    pat = patients or [(1, "F", dt.datetime(2080, 1, 1), None, 0)]
    mk = lambda name, rows: spark.createDataFrame(list(rows), SOURCE_SCHEMAS[name])
    return (mk("patients", pat), mk("admissions", adm), mk("icustays", icu), mk("chartevents", chart),
            mk("outputevents", output))


def _hr_row(sid, t, row_id):
    return (row_id, 1, 10, sid, 220045, t, t, "80", 80.0, "bpm", 0)


def test_cohort_bounds_and_short_stay_flags(spark):
    stays = [(100, _t(0), _t(1)), (101, _t(24), _t(28)), (102, _t(48), _t(60)), (103, _t(80), _t(90))]
    chart = [_hr_row(100, _t(0), 1), _hr_row(100, _t(1), 2),
             _hr_row(101, _t(24), 3), _hr_row(101, _t(28), 4),
             _hr_row(102, _t(36), 5), _hr_row(102, _t(36, 1), 6), _hr_row(102, _t(50), 7),
             _hr_row(103, _t(90, 0.5), 8)]
    pat, adm, icu, ce, _ = _tables(spark, stays, chart)
    c = {r["icustay_id"]: r for r in build_cohort(pat, adm, icu, ce).collect()}
    assert c[100]["exclusion_short_stay_1hr"] == 1 and c[100]["excluded"] == 1
    assert c[101]["exclusion_short_stay_4hr"] == 1 and c[101]["excluded"] == 0
    # a heart rate exactly 12 h before intime does not count; one a minute later does
    assert c[102]["intime"] == _t(37)
    assert c[103]["intime"] == _t(90)
    assert [c[s]["icustay_num"] for s in (100, 101, 102, 103)] == [1, 2, 3, 4]


def test_stay_without_heart_rate_vanishes(spark):
    pat, adm, icu, ce, _ = _tables(spark, [(100, _t(0), _t(5)), (101, _t(10), _t(20))],
                                   [_hr_row(100, _t(1), 1), _hr_row(100, _t(4), 2)])
    assert [r["icustay_id"] for r in build_cohort(pat, adm, icu, ce).collect()] == [100]


def _gcs_rows(sid, t, eyes, verbal, motor, start_id, verbal_text=None):
    rows = []
    if eyes is not None:
        rows.append((start_id, 1, 10, sid, 220739, t, t, str(eyes), float(eyes), None, 0))
    if verbal is not None or verbal_text:
        rows.append((start_id + 1, 1, 10, sid, 223900, t, t, verbal_text or str(verbal),
                     None if verbal_text else float(verbal), None, 0))
    if motor is not None:
        rows.append((start_id + 2, 1, 10, sid, 223901, t, t, str(motor), float(motor), None, 0))
    return rows


@pytest.mark.parametrize("later_hours, expected", [(5, [9.0, 10.0]), (6, [9.0, 14.0])])
def test_gcs_borrows_only_from_a_recent_assessment(spark, later_hours, expected):
    chart = [_hr_row(100, _t(0), 1), _hr_row(100, _t(20), 2)]
    chart += _gcs_rows(100, _t(1), 2, 3, 4, 10) + _gcs_rows(100, _t(1 + later_hours), 3, None, None, 20)
    pat, adm, icu, ce, _ = _tables(spark, [(100, _t(0), _t(20))], chart)
    cohort = build_cohort(pat, adm, icu, ce)
    got = [r["gcs"] for r in hourly_gcs(ce, cohort).orderBy("hr").collect()]
    assert got == expected


def test_gcs_intubated_verbal_scores_fifteen(spark):
    chart = [_hr_row(100, _t(0), 1), _hr_row(100, _t(20), 2)]
    chart += _gcs_rows(100, _t(2), 3, None, 5, 10, verbal_text="No Response-ETT")
    pat, adm, icu, ce, _ = _tables(spark, [(100, _t(0), _t(20))], chart)
    r = hourly_gcs(ce, build_cohort(pat, adm, icu, ce)).first()
    assert r["gcs"] == 15.0 and r["endotrachflag"] == 1 and r["gcsverbal"] == 0.0


def test_urine_irrigation_is_netted(spark):
    chart = [_hr_row(100, _t(0), 1), _hr_row(100, _t(20), 2)]
    out = [(1, 1, 10, 100, _t(3), 227488, 100.0, "mL", _t(3), None),
           (2, 1, 10, 100, _t(3), 227489, 250.0, "mL", _t(3), None),
           (3, 1, 10, 100, _t(3), 40055, 30.0, "mL", _t(3), 1)]
    pat, adm, icu, ce, oe = _tables(spark, [(100, _t(0), _t(20))], chart, out)
    r = hourly_urine(oe, build_cohort(pat, adm, icu, ce)).first()
    assert r["hr"] == 3 and r["urineoutput"] == 150.0
