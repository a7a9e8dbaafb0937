"""Reading the input tables.

Each table is one Parquet dataset under a source folder. Columns are
selected by name and cast to the declared types, so a file written with a
wider or narrower type still yields the schema the jobs expect; Spark prunes
unread columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.schema import CUSTOMERS, LANDING_LINES, RAW_LINES

INVOICE_LINES = "invoice_lines"
CUSTOMER_SCORES = "customer_scores"
LANDING_CSV = "landing_csv"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    current = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if current.get(field.name) != field.dataType.simpleString():
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(source_dir, name)), schema)


def read_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice lines as they landed."""
    return read_table(spark, source_dir, INVOICE_LINES, RAW_LINES)


def read_customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A published customer table."""
    return read_table(spark, source_dir, CUSTOMER_SCORES, CUSTOMERS)


def read_landing_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text lines of landed CSV export files."""
    return read_table(spark, source_dir, LANDING_CSV, LANDING_LINES)
