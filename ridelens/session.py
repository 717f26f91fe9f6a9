"""Session helpers: where jobs keep the intermediate tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder, so every
    executor of a cluster can reach it. A local session without the setting
    gets a fresh temporary folder, which is also registered as the checkpoint
    folder of the session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder that all executors share"
            )
        base = tempfile.mkdtemp(prefix="ridelens-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ridelens/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by registering the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written as Parquet to a new shared folder and read back.

    Later steps then read only the columns they need, plan with the true size, and
    survive lost executors without computing the rows again.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(rows: int, df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it was counted to have at most ``rows`` rows; joins shuffle it otherwise."""
    return F.broadcast(df) if df.count() <= rows else df
