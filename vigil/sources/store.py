"""Stored tables that are replaced in one step.

Each version of a table is a folder of its own, hidden inside the table's path. A small numbered pointer
names the folder to read, and appears by a single rename once the folder is complete. A stop between any
two steps leaves the version before it in place, and readers that have begun keep their files. Versions
stay for rollback until the store's retention policy removes them. Paths are handled by the session's
Hadoop FileSystem, so they work on any shared store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the names, sizes and modification times of all files under ``paths``."""
    files = []
    for path in paths:
        fs, p = _fs(spark, path)
        found = fs.listFiles(p, True)
        while found.hasNext():
            f = found.next()
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a path that does not exist yet and appears whole or not at all."""
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.write.parquet(staging)
    fs, source = _fs(spark, staging)
    if not fs.rename(source, _fs(spark, path)[1]):
        raise OSError(f"could not put {path} in place")


def _current(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the newest version."""
    fs, pointers = _fs(spark, f"{path.rstrip('/')}/_versions")
    if not fs.exists(pointers):
        return None
    names = [f.getPath().getName().split("-") for f in fs.listStatus(pointers)]
    found = max(((int(n[0]), n[1]) for n in names if len(n) == 2 and n[0].isdigit()), default=None)
    return found and (found[0], f"{path.rstrip('/')}/_data-{found[1]}")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The newest whole version of the table stored at ``path``."""
    found = _current(spark, path)
    if not found:
        raise FileNotFoundError(f"no table is stored at {path}")
    return spark.read.parquet(found[1])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and return a reader of it."""
    spark = df.sparkSession
    version = uuid.uuid4().hex
    folder = f"{path.rstrip('/')}/_data-{version}"
    df.write.parquet(folder)
    fs, pointers = _fs(spark, f"{path.rstrip('/')}/_versions")
    number = (_current(spark, path) or (0,))[0] + 1
    waiting = _fs(spark, f"{path.rstrip('/')}/_waiting-{version}")[1]
    fs.mkdirs(pointers)
    fs.create(waiting).close()
    # the pointer's name says all, so it is never seen half-written
    if not fs.rename(waiting, _fs(spark, f"{path.rstrip('/')}/_versions/{number:012d}-{version}")[1]):
        raise OSError(f"could not switch {path} to its new version; the earlier one stays")
    return spark.read.parquet(folder)
