import pytest

from vigil import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_item_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.hourly_vitals(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "chartevents" in line]
    assert scans and all("PushedFilters: [In(itemid" in s or "IsNotNull(itemid)" in s for s in scans)
    assert all("storetime" not in s.split("]")[0] for s in scans)


@pytest.mark.parametrize("job", ["hourly_panel", "stay_features_6h", "arterial_blood_gas", "hourly_gcs"])
def test_no_cartesian_products_or_python_in_clinical_plans(spark, sf001, job):
    plan = _plan(getattr(jobs, job)(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan
