"""Export of analytics tables to an external SQL warehouse over JDBC.

Rows are replaced with Spark's JDBC writer in overwrite mode with
``truncate``: the target table is emptied and refilled, so its definition
(types, grants, indexes) stays as the warehouse owner made it. Spark writes
each partition over its own connection; ``num_partitions`` bounds the
number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_options(url: str, table: str, properties: dict[str, str] | None = None,
                 num_partitions: int = 8, batch_size: int = 10000) -> dict[str, str]:
    options = {
        "url": url,
        "dbtable": table,
        "truncate": "true",
        "numPartitions": str(num_partitions),
        "batchsize": str(batch_size),
    }
    options.update(properties or {})
    return options


def export_table(df: DataFrame, url: str, table: str,
                 properties: dict[str, str] | None = None, num_partitions: int = 8) -> None:
    """Replace the rows of ``table`` with ``df``, keeping its definition."""
    df.write.format("jdbc").options(
        **jdbc_options(url, table, properties, num_partitions)
    ).mode("overwrite").save()


def export_tables(datasets: dict[str, DataFrame], url: str, schema: str = "analytics",
                  properties: dict[str, str] | None = None) -> list[str]:
    """Export each dataset to ``<schema>.<name>``; returns the tables written."""
    written = []
    for name, df in datasets.items():
        target = f"{schema}.{name}" if schema else name
        export_table(df, url, target, properties)
        written.append(target)
    return written
