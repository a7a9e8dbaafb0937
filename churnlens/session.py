"""Session-level helpers: where durable intermediate data goes.

Lineage is cut by writing intermediate tables to the shared folder the
cluster names in ``spark.checkpoint.dir``; the library reads that setting
from the session and never picks a machine-local folder itself.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class MissingCheckpointDir(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get(CHECKPOINT_SETTING, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise MissingCheckpointDir(
            f"set {CHECKPOINT_SETTING} to a folder every executor can reach"
        )
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and continue from the written copy.

    The frame is written once as Parquet into a fresh folder under the shared
    checkpoint folder and read back, which cuts its lineage: a lost executor
    rereads the files instead of recomputing the plan above them. (An RDD
    checkpoint would compute an uncached plan twice, once for the action and
    once more to write the files.)
    """
    spark = df.sparkSession
    path = run_dir(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Default output folder of a job for one input, inside the shared folder.

    Runs of a job over different inputs never replace each other's results.
    """
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/churnlens/{job}/{key}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's scratch data inside the shared folder."""
    return f"{shared_dir(spark)}/churnlens/{job}/run-{uuid.uuid4().hex}"
