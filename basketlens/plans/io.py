"""Writing job outputs: Parquet tables, CSV folders and partitioned folders.

Each writer first computes the whole result in the shared checkpoint folder and
then replaces earlier output at its path, so a failed run leaves that as it was.
It returns the table read back from storage, so callers get exactly the rows that were written and the
result no longer depends on the lineage that produced it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketlens.session import materialize, output_path, stored


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output."""
    return write_stored(stored(df, "output"), path)


def write_stored(df: DataFrame, path: str) -> DataFrame:
    """The same for rows of a table that is stored already, which are read from
    there and not computed a second time."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_job_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's result to its folder under the output root."""
    return write_table(df, output_path(spark, name))


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a CSV folder with one header line per file, replacing earlier
    output; read it back with the frame's own schema.

    Doubles are written in Java's shortest round-trip form, integers without
    a decimal point, and null as an empty field.
    """
    schema: T.StructType = df.schema
    (
        materialize(df).write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return (
        df.sparkSession.read.schema(schema)
        .option("header", True)
        .option("nullValue", "")
        .csv(path)
    )


def write_partitioned(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write one Parquet folder per value of ``by``, replacing earlier
    output; read back, the folders give the column back."""
    materialize(df).write.mode("overwrite").partitionBy(by).parquet(path)
    return df.sparkSession.read.parquet(path)
