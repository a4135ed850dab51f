import datetime as dt

from pyspark.sql import types as T

from vigil.sources.tables import load_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampNTZType()),
                       T.StructField("size", T.DoubleType()), T.StructField("note", T.StringType())])


def test_csv_records_load_unchanged_or_are_rejected_whole(spark, tmp_path):
    # made-up records: odd text, an impossible date, an unreadable number, too few fields
    (tmp_path / "t.csv").write_bytes('''id,at,size,note
1,2130-01-02 03:04:05,1.5," Two ""quoted"", words\r
and a second line "
2,2130-01-02 03:04:05.25,\\N,""
3,\\N,1e3,\\N
4,2130-02-30 10:00:00,1.0,x
5,2130-01-02 03:04:05,n/a,"a, b"
6,2130-01-02 03:04:05
x7,2130-01-02 03:04:05,n/a,é
3,\\N,1e3,\\N
'''.encode())
    good, bad = load_csv(spark, str(tmp_path / "t.csv"), SCHEMA)
    at = dt.datetime(2130, 1, 2, 3, 4, 5)
    assert sorted(map(tuple, good.collect()), key=lambda r: r[0]) == [
        (1, at, 1.5, ' Two "quoted", words\r\nand a second line '), (2, at.replace(microsecond=250000), None, ""),
        (3, None, 1000.0, None), (3, None, 1000.0, None)]
    assert {(r.first_field, r.bad_column) for r in bad.collect()} == {
        ("4", "at"), ("5", "size"), ("6", None), ("x7", "id")}
    assert '5,2130-01-02 03:04:05,n/a,"a, b"' in {r.text for r in bad.collect()}
    assert good.select("id").count() == 4  # reading one column hides no fault
