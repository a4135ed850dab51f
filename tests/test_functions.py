import datetime as dt


from vigil.functions import age_years, ceil_hour, discretize, gcs_score, oxygenation, relative_hour, text_flag


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_ceil_hour_keeps_seconds_below_a_minute(spark):
    df = spark.createDataFrame([(ts("2130-01-01 10:00:00"),), (ts("2130-01-01 10:00:30"),),
                                (ts("2130-01-01 10:01:00"),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(ceil_hour("t")).collect()]
    assert got == [ts("2130-01-01 10:00"), ts("2130-01-01 10:00"), ts("2130-01-01 11:00")]


def test_relative_hour_is_a_ceiling_of_either_sign(spark):
    base = ts("2130-01-01 10:00")
    minutes = [-60, -30, 0, 1, 60, 61]
    rows = [(base, base + dt.timedelta(minutes=m)) for m in minutes]
    df = spark.createDataFrame(rows, "a timestamp_ntz, t timestamp_ntz")
    assert [r[0] for r in df.select(relative_hour("t", "a")).collect()] == [-1, 0, 0, 1, 1, 2]


def test_age_rounds_to_four_places(spark):
    df = spark.createDataFrame([(ts("2130-06-01 13:00"), ts("2100-01-01 00:00"))], "at timestamp_ntz, dob timestamp_ntz")
    days = (dt.date(2130, 6, 1) - dt.date(2100, 1, 1)).days
    assert df.select(age_years("at", "dob")).first()[0] == round(days / 365.242, 4)


def test_discretize_death_classes(spark):
    df = spark.createDataFrame([(23,), (24,), (167,), (168,), (None,)], "h bigint")
    assert [r[0] for r in df.select(discretize("h", (24, 168))).collect()] == [0, 1, 1, 2, None]


def test_oxygenation_example(spark):
    df = spark.createDataFrame([(100.0, 40.0, 50.0), (100.0, None, 50.0), (100.0, 40.0, None)],
                               "po2 double, pco2 double, f double")
    g, r = oxygenation("po2", "pco2", "f")
    rows = df.select(g.alias("g"), r.alias("r")).collect()
    assert abs(rows[0]["g"] - 206.5) < 1e-9 and abs(rows[0]["r"] - 200.0) < 1e-9
    assert rows[1]["g"] is None and abs(rows[1]["r"] - 200.0) < 1e-9
    assert rows[2]["g"] is None and rows[2]["r"] is None


def test_gcs_rules(spark):
    schema = "e double, v double, m double, pe double, pv double, pm double"
    rows = [(4.0, 0.0, 6.0, None, None, None),      # intubated now
            (None, None, 5.0, 4.0, 0.0, 6.0),       # intubated before, verbal missing now
            (3.0, 4.0, None, 4.0, 0.0, 6.0),        # intubated before: defaults, not previous
            (3.0, None, None, 2.0, 3.0, 4.0)]       # carry the previous components
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(gcs_score("e", "v", "m", "pe", "pv", "pm")).collect()]
    assert got == [15.0, 15.0, 13.0, 10.0]


def test_text_flag_is_case_insensitive_and_null_safe(spark):
    df = spark.createDataFrame([("ORGAN DONER ACCOUNT",), ("Organ Donor",), (None,)], "d string")
    assert [r[0] for r in df.select(text_flag("d", ["organ doner", "doner account"])).collect()] == [1, 0, 0]


def test_ceil_hour_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-14 01:30:00' AS a, TIMESTAMP_NTZ'2021-03-14 10:00:59.5' AS b")
        row = times.select(ceil_hour("a").cast("string").alias("a"), ceil_hour("b").cast("string").alias("b")).first()
        assert (row.a, row.b) == ("2021-03-14 02:00:00", "2021-03-14 10:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
