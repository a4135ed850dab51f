import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.operators.temporal import attach_cohort, interval_join


@pytest.fixture
def plain(spark):
    """A session that neither broadcasts nor mends skew or small partitions by itself."""
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.skewJoin.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in off}
    for k, v in off.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def tables(spark):
    t0 = dt.datetime(2130, 1, 1)
    events = spark.range(3000).select(F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id") % 7).alias("stay"),
                                      (F.lit(t0).cast("timestamp_ntz") + F.expr("make_dt_interval(0, int(id))")).alias("at"))
    stays = spark.createDataFrame([(i, t0 + dt.timedelta(hours=2), t0 + dt.timedelta(hours=2900) if i else None) for i in range(7)],
                                  "stay long, since timestamp_ntz, until timestamp_ntz")
    return events, stays


def spread_of(joined):
    return joined.where("stay = 1").select(F.spark_partition_id()).distinct().count()


def test_a_long_stay_is_attached_in_several_tasks(plain):
    events, stays = tables(plain)
    joined = attach_cohort(events, stays, "stay", ["since"])
    assert spread_of(joined) > 2
    assert joined.exceptAll(events.join(stays.drop("until"), "stay")).count() == 0 and joined.count() == events.count()


def test_a_long_span_is_joined_in_several_tasks(plain):
    events, stays = tables(plain)
    joined = interval_join(events, stays, "stay", "at", "since", "until", 1.0, ["since"])
    assert spread_of(joined) > 2
    hour = F.expr("INTERVAL 1 HOUR")
    want = events.join(stays, "stay").where((F.col("at") > F.col("since") - hour) & (F.col("at") < F.col("until") + hour))
    assert joined.count() == want.count() > 2500 and joined.exceptAll(want.select(*joined.columns)).count() == 0
