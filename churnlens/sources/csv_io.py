"""Headed CSV files: export and read back with declared types.

Writing keeps values exact: leading and trailing spaces are kept, a field
holding a comma, quote or line break is quoted with ``""`` for a quote, null
is an empty field and an empty string is ``""``. Reading binds columns by the
declared schema and reads multi-line quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLEAN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CUSTOMER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_EMPTY_MARKER = "\u0000empty\u0000"


def _options(time_format: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": time_format,
        "timestampFormat": time_format,
    }


def write_csv(df: DataFrame, path: str, time_format: str = CLEAN_TIME_FORMAT) -> None:
    """Replace the folder ``path`` with headed CSV parts, in the frame's order."""
    df.write.mode("overwrite").options(**_options(time_format)).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, time_format: str = CLEAN_TIME_FORMAT
) -> DataFrame:
    """Read a headed CSV folder with a declared schema (fails on a malformed value)."""
    opts = _options(time_format)
    # An unquoted empty field is null and a quoted one ("") the empty string.
    # The reader reports a quoted empty field as ``emptyValue``, so a marker
    # that cannot occur in the data keeps the two apart until it is mapped back.
    opts["emptyValue"] = _EMPTY_MARKER
    df = (
        spark.read.schema(schema)
        .options(**opts)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            col = F.when(col == _EMPTY_MARKER, F.lit("")).otherwise(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)

