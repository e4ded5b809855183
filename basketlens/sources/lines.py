"""Typed readers for invoice lines and the customer-level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RFM_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)

CUSTOMER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("total_transaction", T.LongType()),
        T.StructField("total_unit", T.LongType()),
        T.StructField("total_price", T.DoubleType()),
    ]
)

LIFETIME_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("recency", T.DoubleType()),
        T.StructField("T", T.DoubleType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)

MODEL_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("param_set_id", T.LongType()),
        T.StructField("name", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in ("r", "alpha", "a", "b", "p", "q", "v")],
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types.

    Extra columns are dropped; a missing column is an error, so a wrong input
    fails at plan time rather than giving nulls.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            raise ValueError(f"input lacks column {field.name!r}; has {df.columns}")
        cols.append(F.col(name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines with the typed nine-column schema."""
    return _read(spark, path, LINE_SCHEMA)


def read_rfm_metrics(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, RFM_METRICS_SCHEMA)


def read_customer_totals(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CUSTOMER_TOTALS_SCHEMA)


def read_lifetime_summary(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, LIFETIME_SCHEMA)


def read_model_params(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, MODEL_PARAMS_SCHEMA)
