"""Allow and block rules for web addresses, matched by one sorted sweep.

A rule names a host, which stands for all its subdomains, and the start of a path. Hosts are written
with their labels reversed, so that addresses and rules of one domain lie side by side in sort order
and a rule covers an interval of keys. The sweep walks the sorted keys and keeps the stack of rules
that are open; the innermost open rule decides. Everything is range-partitioned by key, with what is
open at a partition's start carried in, so neither a large rule list nor a hot host lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.session import cut_lineage

#: Ends the host part of a key; sorts before every character of an address.
SEP = "\x01"
#: Sorts after every character of an address, so prefix + LAST closes the prefix's interval.
LAST = "\U0010ffff"

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    low = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(low, F.lit("")), F.coalesce(path, F.lit(""))


def _host_key(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _open_rules(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Give every point (``key``, ``at``) the innermost rule whose ``prefix`` starts its key, as ``hit``.

    ``rules`` has unique prefixes and a ``rule`` struct. Points that no rule covers are left out.
    """
    spark = points.sparkSession
    none = F.lit(None).cast(rules.schema["rule"].dataType)
    nowhere = F.lit(None).cast(points.schema["at"].dataType)
    first = F.lit(-(2**63))
    events = (
        rules.select(F.col("prefix").alias("key"), first.alias("tie"), F.lit(1).alias("step"), "rule",
                     nowhere.alias("at"))
        .unionByName(rules.select(F.concat("prefix", F.lit(LAST)).alias("key"), first.alias("tie"),
                                  F.lit(-1).alias("step"), none.alias("rule"), nowhere.alias("at")))
        .unionByName(points.select("key", F.xxhash64("at").alias("tie"), F.lit(0).alias("step"), none.alias("rule"),
                                   "at")))
    # ties are spread by hash, so addresses that share one key may fill several partitions
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = cut_lineage(events.repartitionByRange(n, "key", "tie").withColumn("slice", F.spark_partition_id()))

    along = Window.partitionBy("slice").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    edges = events.where("step <> 0")
    opened = edges.groupBy("slice").agg(F.sum("step").alias("net")).select(
        F.col("slice"), F.coalesce(F.sum("net").over(before), F.lit(0)).alias("open"))
    starts = cut_lineage(
        edges.withColumn("inner", F.sum("step").over(along)).join(opened, "slice").where("step = 1")
        .select("slice", "key", "tie", "rule", (F.col("inner") + F.col("open")).alias("depth")))
    deepest = starts.agg(F.max("depth")).first()[0] or 0
    if not deepest:
        return points.limit(0).withColumn("hit", none)

    levels = range(1, deepest + 1)
    entry = F.struct(F.col("key").alias("prefix"), F.col("rule"))
    # in sorted order the rule opened last at a level is the one with the greatest key
    tops = [F.max(F.when(F.col("depth") == d, entry)) for d in levels]
    carried = (events.select("slice").distinct().join(
        starts.groupBy("slice").agg(*[t.alias(f"top{d}") for d, t in zip(levels, tops)]), "slice", "left")
        .select("slice", *[F.max(f"top{d}").over(before).alias(f"in{d}") for d in levels]))
    swept = (starts.select("slice", "key", "tie", "rule", "depth", nowhere.alias("at"))
             .unionByName(events.where("step = 0").select(
                 "slice", "key", "tie", "rule", F.lit(0).cast("long").alias("depth"), "at"))
             .select("*", *[t.over(along).alias(f"top{d}") for d, t in zip(levels, tops)])
             .where("at IS NOT NULL").join(F.broadcast(carried), "slice"))  # a row per partition
    stack = F.array(*[F.greatest(f"top{d}", f"in{d}") for d in levels])
    swept = swept.select("key", "at", stack.alias("stack"))
    live = F.filter("stack", lambda r: F.coalesce(F.startswith(F.col("key"), r.prefix), F.lit(False)))
    return (swept.withColumn("hit", F.get(F.reverse(live), F.lit(0)).rule).where("hit IS NOT NULL"))


def apply_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). Of the rules that fit a
    page, the one with the longest host wins, then the one with the longest path; of equal rules,
    ``block``. ``rule`` is the winner's host and path written together, null if none fits, and the
    verdict is then ``default``. Null addresses have an empty host and path, which no rule fits.
    Rules with a null or empty host or a null path are ignored. Columns of ``pages`` with one of the
    four names are replaced.
    """
    host, path = address_parts(F.col(f"`{url}`"))
    own = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    packed = pages.select(F.struct(*own).alias("row"), F.struct(host.alias("host"), path.alias("path")).alias("address"))
    at = packed.select(F.col("address").alias("at")).distinct()
    labels = F.reverse(F.split("at.host", r"\."))
    # a path rule of a parent host is no interval over its subdomains: post the address under each parent
    points = at.where("at.host <> ''").select("at", F.explode(F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, 1, i + 1), "."))).alias("parent")).select(
        "at", F.concat("parent", F.lit(SEP), "at.path").alias("key"))
    known = (rules.where("host <> '' AND path IS NOT NULL").groupBy("host", "path")
             .agg(F.max("verdict").alias("verdict"))
             .select(F.concat(_host_key(F.col("host")), F.lit(SEP), "path").alias("prefix"),
                     F.struct(F.length("host").alias("host_length"), F.length("path").alias("path_length"),
                              F.concat("host", "path").alias("name"), "verdict").alias("rule")))
    hits = _open_rules(points, known).groupBy("at").agg(F.max("hit").alias("hit"))
    return packed.join(hits, F.col("address") == F.col("at"), "left").select(
        "row.*", "address.host", "address.path", F.col("hit.name").alias("rule"),
        F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the standing rules on every page address."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in RULES])))
    return apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")
