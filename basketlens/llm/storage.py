"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import remove_folder, shared_folder, stored

__all__ = ["discard", "parallelism", "shared_folder", "stored"]


def discard(table: DataFrame) -> None:
    """Delete a table of :func:`stored` that nothing needs any more."""
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        remove_folder(table.sparkSession, folder)


def parallelism(spark: SparkSession) -> int:
    """The session's shuffle partitions, which follow the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
