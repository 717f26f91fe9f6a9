"""Incremental loading of booking export files: each file exactly once, safe to stop and rerun.

A table folder holds three parts:

* ``rows/run=<id>/``: typed booking rows staged by one run;
* ``quarantine/run=<id>/``: malformed lines staged by the same run;
* ``ledger/run=<id>/``: the files a run loaded, written last as its commit.

A run loads only files absent from the ledger, stages their rows, and then
commits by writing its ledger entry. Readers keep a staged row only when its
(run, file) pair is in the ledger, so a run stopped before its commit leaves
nothing visible and the next run loads those files again; a repeated run
finds its files in the ledger and loads nothing. One writer at a time is
assumed. Every step is a Spark job over the line table, so runs scale with
the cluster.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelens.sources.exports import load_csv_exports, quarantine_csv_lines
from ridelens.sources.fs import path_exists

LEDGER_SCHEMA = StructType([StructField("file_name", StringType(), False)])


def _parts(table_dir: str) -> tuple[str, str, str]:
    base = table_dir.rstrip("/")
    return f"{base}/rows", f"{base}/quarantine", f"{base}/ledger"


def new_run_id() -> str:
    """A run id that sorts by start time and never repeats."""
    return f"r{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"


def loaded_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files committed so far, with the run that loaded them: (file_name, run)."""
    _, _, ledger = _parts(table_dir)
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], "file_name string, run string")
    return spark.read.parquet(ledger).select("file_name", F.col("run").cast("string"))


def pending_lines(spark: SparkSession, lines: DataFrame, table_dir: str) -> DataFrame:
    """The lines of offered files that no committed run has loaded yet."""
    return lines.join(loaded_files(spark, table_dir).select("file_name"), on="file_name", how="left_anti")


def stage_run(spark: SparkSession, lines: DataFrame, table_dir: str, run_id: str) -> DataFrame:
    """Parse and write the pending files' rows and quarantined lines under ``run_id``.

    Returns the names of the staged files; nothing is visible until :func:`commit_run`.
    """
    rows_dir, quarantine_dir, _ = _parts(table_dir)
    pending = pending_lines(spark, lines, table_dir).checkpoint()
    load_csv_exports(pending).write.mode("overwrite").parquet(f"{rows_dir}/run={run_id}")
    quarantine_csv_lines(pending).write.mode("overwrite").parquet(f"{quarantine_dir}/run={run_id}")
    return pending.select("file_name").distinct()


def commit_run(files: DataFrame, table_dir: str, run_id: str) -> None:
    """Record the staged files as loaded by ``run_id``; this makes the run's rows visible."""
    _, _, ledger = _parts(table_dir)
    files.write.mode("overwrite").parquet(f"{ledger}/run={run_id}")


def load_new_exports(spark: SparkSession, lines: DataFrame, table_dir: str, run_id: str | None = None) -> str:
    """Load every offered file not loaded before into the table folder; returns the run id."""
    rid = run_id or new_run_id()
    files = stage_run(spark, lines, table_dir, rid)
    commit_run(files, table_dir, rid)
    return rid


LINES_SCHEMA = "file_name string, line_no int, line string"


def _committed(spark: SparkSession, part_dir: str, table_dir: str, empty: DataFrame) -> DataFrame:
    if not path_exists(spark, part_dir):
        return empty
    staged = spark.read.parquet(part_dir).withColumn("run", F.col("run").cast("string"))
    return staged.join(loaded_files(spark, table_dir), on=["run", "file_name"], how="left_semi").drop("run")


def read_loaded_exports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed booking table of all committed runs (empty before the first run)."""
    rows_dir, _, _ = _parts(table_dir)
    empty = load_csv_exports(spark.createDataFrame([], LINES_SCHEMA))
    return _committed(spark, rows_dir, table_dir, empty)


def read_quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined lines of all committed runs (empty before the first run)."""
    _, quarantine_dir, _ = _parts(table_dir)
    empty = quarantine_csv_lines(spark.createDataFrame([], LINES_SCHEMA))
    return _committed(spark, quarantine_dir, table_dir, empty)
