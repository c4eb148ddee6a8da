"""Stored tables that are replaced atomically.

A stored table is a folder of committed versions. Each publish writes a new
version folder; Spark's job commit writes its ``_SUCCESS`` marker only when
every task has committed, so a failed or interrupted write leaves an
uncommitted folder that readers ignore and the previous version stays
current. Readers take the newest committed version. Old versions are kept
for readers still using them; retention is left to the operator.

A stored table can have names in the session's catalog. Each publish moves
them to the new version, and with them all views that use the name.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v-"
MARKER = "_SUCCESS"
#: Property of a catalog table that names the folder of its versions.
ROOT_PROPERTY = "storeledger.root"
OPEN_PARTITIONS = "spark.sql.maxConcurrentOutputFileWriters"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under ``path``, in order of their names."""
    fs, hpath = _fs(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return sorted(f"{path}/{s.getPath().getName()}" for s in found if s.isDirectory())


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of the table at ``root``, oldest first."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if _exists(spark, f"{root}/{name}/{MARKER}"):
                names.append(name)
    return sorted(names)


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/{versions[-1]}" if versions else None


def new_version_path(root: str) -> str:
    stamp = f"{time.time_ns():020d}"
    return f"{root}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def unsorted_partitions(spark: SparkSession, most: int = 100):
    """Writes with ``partitionBy`` keep up to ``most`` partitions of a task open
    side by side. Without this Spark sorts each task's rows by partition first,
    which spills them to disk where they outgrow the memory. If a task has more
    partitions, only the rows of the others are sorted."""
    before = spark.conf.get(OPEN_PARTITIONS)
    spark.conf.set(OPEN_PARTITIONS, most)
    try:
        yield
    finally:
        spark.conf.set(OPEN_PARTITIONS, before)


def publish(df: DataFrame, root: str, partition_by=None) -> str:
    """Write ``df`` as a new committed version of the table at ``root`` and
    move the table's catalog names to it.

    Returns the version folder. Any failure raises before the version is
    committed, so the previous version stays current."""
    path = new_version_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        with unsorted_partitions(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    for name in catalog_names(df.sparkSession, root):
        _point(df.sparkSession, name, path)
    return path


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest committed version of the table at ``root``.

    An empty DataFrame of ``schema`` when nothing was published yet."""
    path = current_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def catalog_names(spark: SparkSession, root: str) -> list[str]:
    """Names in the current database of the stored table at ``root``. They end
    in the folder's own name."""
    found = spark.sql(f"SHOW TABLES LIKE '*{root.rsplit('/', 1)[-1].lower()}'").where("NOT isTemporary").collect()
    return [r.tableName for r in found if _property(spark, r.tableName) == root]


def _property(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES `{name}`").collect()
    return next((r.value for r in rows if r.key == ROOT_PROPERTY), None)


def _point(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
    spark.catalog.refreshTable(f"`{name}`")


def name_table(spark: SparkSession, name: str, root: str, schema: StructType) -> None:
    """Give the stored table at ``root`` a name in the current database, which
    must end in the name of its folder. A table of that name that another
    folder stands behind gives it up; its rows stay where they are."""
    if not name.lower().endswith(root.rsplit("/", 1)[-1].lower()):
        raise ValueError(f"{name} must end in the name of the folder {root}")
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    if name not in catalog_names(spark, root):
        if spark.catalog.tableExists(name) and _property(spark, name) is None:
            raise ValueError(f"{name} is the name of another table, which is left alone")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet LOCATION '{path}' "
                  f"TBLPROPERTIES ('{ROOT_PROPERTY}' = '{root}')")
    _point(spark, name, path)
