"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from all fitting, by its id alone."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds == 0


def training_sample(documents: DataFrame, labels: DataFrame, columns: dict[str, Column], limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(key, text, *columns)`` of at most ``limit`` labelled documents.

    The sample is drawn by a hash of the id from all documents that are not
    held out, so it is the same in every run. Labels that are null are left
    out. The chosen ids are few enough, by ``limit``, to be broadcast."""
    usable = labels.where(F.col(id_col).isNotNull() & ~held_out(id_col)).select(F.col(id_col).alias("key"), *[c.cast("double").alias(n) for n, c in columns.items()]).dropna()
    chosen = usable.orderBy(F.xxhash64("key"), *columns).limit(limit)
    texts = documents.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "key")
