import datetime as dt
from vigil import jobs
from vigil.plans import constraints, hourly, reports
from vigil.sources.tables import SOURCE_SCHEMAS

T0 = dt.datetime(2130, 1, 1, 8)


def two_stays(spark):
    """A made-up admission with two stays, the second a day later, and an excluded stay elsewhere."""
    return spark.createDataFrame([(10, 1, T0, 0), (10, 2, T0 + dt.timedelta(days=1), 0), (11, 3, T0, 1)],
                                 "hadm_id long, icustay_id long, intime timestamp_ntz, excluded int")


def test_labs_of_two_stays_do_not_pool(spark):
    rows = [(10, 50971, 90, 4.0), (10, 50971, 100, 6.0), (10, 50971, 110, 31.0), (10, 50971, 130, -1.0), (11, 50971, 90, 4.0),
            (None, 50971, 90, 4.0), (10, 50912, 24 * 60 + 1, 151.0)]
    labs = spark.createDataFrame([(None, None, h, i, T0 + dt.timedelta(minutes=m), None, v, None, None) for h, i, m, v in rows],
                                 SOURCE_SCHEMAS["labevents"])
    got = {(r.icustay_id, r.hr): (r.potassium, r.creatinine) for r in hourly.hourly_labs_by_stay(labs, two_stays(spark)).collect()}
    assert got == {(1, 2): (5.0, None), (2, -22): (5.0, None), (1, 25): (None, None), (2, 1): (None, None)}


def test_exclusion_sets(spark):
    rows = [(1, 0, 0, 0), (1, 0, 1, 0), (1, 0, 1, 0), (0, 0, 0, 0)]
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reports.cohort_exclusion_report(
        spark.createDataFrame(rows, ", ".join(f"{c} int" for c in reports.EXCLUSIONS))).collect()}
    assert len(got) == 15 and got[1, 0, 0, 0] == (1, 3) and got[1, 0, 1, 0] == (2, 2) and got[0, 0, 1, 0] == (0, 2)


def test_broken_keys_and_references_are_counted(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
    tables["patients"] = spark.createDataFrame([(i, None, None, None, None) for i in (1, 1, 2, None)], SOURCE_SCHEMAS["patients"])
    tables["icustays"] = spark.createDataFrame([(i, p, None, None, None, None, None, None) for i, p in
                                                ((1, 1), (2, 3), (3, 3), (4, None))], SOURCE_SCHEMAS["icustays"])
    found = {(r.table_name, r.column_name, r.kind): (r.rows_checked, r.violations)
             for r in constraints.check_source_constraints(tables).collect()}
    assert len(found) == 21
    assert found["patients", "subject_id", "key"] == (4, 2)
    assert found["icustays", "subject_id", "reference"] == (3, 2)
    assert found["labevents", "itemid", "reference"] == (0, 0)


def test_gas_look_backs_read_the_laboratory_rows_no_more(spark, sf001):
    files = jobs._pipeline(spark, sf001).scored_gas.inputFiles()
    assert not [f for f in files if "labevents" in f]
