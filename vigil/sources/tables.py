"""Declared schemas of the raw extracts and the basic readers and writers.

Every reader takes a path from its caller; nothing here names a data folder.
Parquet is the default format: it keeps column pruning and predicate pushdown
at the scan, which is what keeps the event tables cheap to read at scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import cut_lineage
from vigil.sources.store import exists, read_stored

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("subject_id", _L), ("gender", _S), ("dob", _TS), ("dod", _TS),
                        ("expire_flag", _I)),
    "admissions": _schema(("hadm_id", _L), ("subject_id", _L), ("admittime", _TS),
                          ("dischtime", _TS), ("deathtime", _TS), ("admission_type", _S),
                          ("ethnicity", _S), ("diagnosis", _S), ("hospital_expire_flag", _I),
                          ("has_chartevents_data", _I)),
    "icustays": _schema(("icustay_id", _L), ("subject_id", _L), ("hadm_id", _L), ("dbsource", _S),
                        ("first_careunit", _S), ("intime", _TS), ("outtime", _TS), ("los", _D)),
    "chartevents": _schema(("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L),
                           ("itemid", _I), ("charttime", _TS), ("storetime", _TS), ("value", _S),
                           ("valuenum", _D), ("valueuom", _S), ("error", _I)),
    "labevents": _schema(("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("itemid", _I),
                         ("charttime", _TS), ("value", _S), ("valuenum", _D), ("valueuom", _S),
                         ("flag", _S)),
    "outputevents": _schema(("row_id", _L), ("subject_id", _L), ("hadm_id", _L), ("icustay_id", _L),
                            ("charttime", _TS), ("itemid", _I), ("value", _D), ("valueuom", _S),
                            ("storetime", _TS), ("iserror", _I)),
    "d_items": _schema(("itemid", _I), ("label", _S), ("dbsource", _S), ("linksto", _S),
                       ("category", _S), ("unitname", _S)),
}

# Columns a row must carry to be usable; rows missing one are quarantined on load.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": ("subject_id", "dob"),
    "admissions": ("hadm_id", "subject_id", "admittime"),
    "icustays": ("icustay_id", "hadm_id", "intime"),
    "chartevents": ("row_id", "itemid", "charttime"),
    "labevents": ("row_id", "itemid", "charttime"),
    "outputevents": ("row_id", "itemid", "charttime"),
    "d_items": ("itemid",),
}


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw extract stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(_join(root, name))


def read_table(spark: SparkSession, name: str, root: str | None = None,
               jdbc_url: str | None = None, jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table, from Parquet under ``root`` or from a database over JDBC.

    For JDBC reads pass ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` in ``jdbc_options`` so the read is split across tasks.
    """
    if jdbc_url:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", name)
        for key, value in (jdbc_options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    if root is None:
        raise ValueError("read_table needs a root folder or a JDBC url")
    if name in SOURCE_SCHEMAS:
        return read_source(spark, root, name)
    return spark.read.parquet(_join(root, name))


def read_query(spark: SparkSession, sql: str, tables: dict[str, str] | None = None, jdbc_url: str | None = None,
               jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """The answer to a query over stored tables, given as name and path, or over a database by JDBC.

    The names are known to this query alone: they live in a session of its own and hide no other table. As
    the text runs inside a SELECT, statements that change something are errors.
    """
    if jdbc_url:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("query", sql)
        for key, value in (jdbc_options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    session = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(key, spark.conf.get(key))
    for name, path in (tables or {}).items():
        if exists(session, path):
            read_stored(session, path).createOrReplaceTempView(name)
    return session.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")


CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def load_csv(spark: SparkSession, path: str, schema: T.StructType,
             options: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Records of comma-separated text under a declared schema, and those that do not fit it.

    A record with a missing or extra field or an unreadable value is rejected whole. Rejected rows hold the record's
    original ``text``, its ``first_field`` and the first unreadable ``bad_column`` (NULL where fields are missing).
    NULL is written ``\\N``, so empty text stays text; quotes are doubled inside quoted text. Text may hold line
    breaks, so Spark reads each file in one task: keep large extracts in many files. ``options`` override
    :data:`CSV_OPTIONS`.
    """
    how = CSV_OPTIONS | (options or {})
    text = "_record"
    # stored whole: a later query of a few columns would parse only those and miss faults in others
    parsed = cut_lineage(spark.read.schema(T.StructType([*schema, T.StructField(text, T.StringType())]))
              .options(**how, mode="PERMISSIVE", columnNameOfCorruptRecord=text).csv(path))
    good = parsed.where(F.col(text).isNull()).drop(text)
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in [*schema.names, text]])
    # a record that also fails as plain text lacks fields
    fields = F.from_csv(text, F.lit(as_text.simpleString()[len("struct<"):-1].replace(":", " ").replace(",", ", ")),
                        how | {"header": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": text})
    unreadable = F.coalesce(*[F.when(F.col(f"_f.{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c in schema.names])
    bad = parsed.where(F.col(text).isNotNull()).withColumn("_f", fields).select(
        F.col(text).alias("text"), F.col(f"_f.{schema.names[0]}").alias("first_field"),
        F.when(F.col(f"_f.{text}").isNull(), unreadable).alias("bad_column"))
    return good, bad


@dataclass
class Sources:
    """The six raw clinical extracts used by the pipelines."""

    patients: DataFrame
    admissions: DataFrame
    icustays: DataFrame
    chartevents: DataFrame
    labevents: DataFrame
    outputevents: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(**{name: read_source(spark, root, name) for name in
                      ("patients", "admissions", "icustays", "chartevents", "labevents",
                       "outputevents")})
