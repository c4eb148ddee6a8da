"""Tables that an operator keeps while it runs, and checks on its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.session import new_run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Parquet tables of one run under the session's shared work folder.

    A stored table cuts the lineage: executors that are lost later can't take
    it with them, and the shuffle files behind it are given back as soon as it
    is written. Tables that the returned result still reads stay in place."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._made: set[str] = set()

    def store(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            writer = df.write.mode("errorifexists")
            (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        finally:
            self.spark.conf.set(CLEANUP, before)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run stored and needs no longer."""
        path = f"{self.root}/{name}"
        if path in self._made:
            self._made.remove(path)
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def one_row_per_id(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, text_col)`` with every id once.

    Rows without an id are left out. Rows that share an id count as one
    document, whose text is the greatest of theirs. The check reads only the
    id column, so texts are shuffled only where ids do repeat."""
    rows = documents.select(F.col(id_col), F.col(text_col)).where(F.col(id_col).isNotNull())
    repeated = rows.groupBy(id_col).count().where("count > 1")
    return rows.groupBy(id_col).agg(F.max(text_col).alias(text_col)) if repeated.head(1) else rows


def text_bytes(documents: DataFrame, text_col: str = "text") -> int:
    """UTF-8 bytes of all texts, by which operators size their partitions."""
    return documents.agg(F.sum(F.octet_length(text_col))).head()[0] or 0
