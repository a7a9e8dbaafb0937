"""Streaming ingest of landed CSV export files.

Files arrive whole; a micro-batch may hold any number of them. Each batch is
parsed exactly as the batch ingest does (its header applies only to its own
file) and its typed lines and quarantined lines are written to partitions
named by the batch id. Replaying a batch after a restart replaces its
partitions, and the checkpointed source offsets make sure no file is skipped
or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.schema import LANDING_LINES
from churnlens.sources.landing import file_lines, ingest
from churnlens.streaming.invoices import BATCH, run_to_end, stream_path


def read_landing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed CSV lines (FileName, LineNo, Line) from Parquet files that hold whole exports."""
    reader = spark.readStream.schema(LANDING_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(stream_path(path))


def read_landing_text_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed CSV files read as text, one row per file line, numbered from 1.

    Each file is read whole, so its lines arrive together; a file that ends
    with a line break yields an empty last line, which the parser skips.
    """
    reader = spark.readStream.format("text").option("wholetext", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    files = reader.load(folder).select(F.col("_metadata.file_path").alias("path"), "value")
    return file_lines(files)


def stream_ingest(stream: DataFrame, state_dir: str, *, spanning: bool = False) -> StreamingQuery:
    """Parse every arriving file into ``state_dir/lines`` and ``state_dir/quarantine``.

    With ``spanning``, a record may span text lines inside quotes; a file's
    lines must then arrive together, as they do from whole files.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = ingest(batch, spanning=spanning)
        result.lines.write.mode("overwrite").parquet(f"{state_dir}/lines/{BATCH}={batch_id}")
        result.quarantine.write.mode("overwrite").parquet(f"{state_dir}/quarantine/{BATCH}={batch_id}")

    return run_to_end(stream, handle, f"{state_dir}/checkpoint")
