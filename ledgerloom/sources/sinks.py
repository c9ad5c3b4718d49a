"""Writing plans: rejected rows ready to fix and load again, one audit record
per row, and master snapshots written as a new folder per run.

A folder is complete once its ``_SUCCESS`` marker exists (Spark writes it
last). A complete folder is never written again, so running a job a second time
into the same place changes nothing. Nothing is overwritten or removed either:
a folder that a failed run left half written is an error, and the next run takes
a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir


def is_complete(spark: SparkSession, path: str) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_once(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Writes ``df`` to ``path`` unless a complete output is there already."""
    if not is_complete(df.sparkSession, path):
        df.write.options(**options).format(fmt).save(path)


def write_rejects(rejects: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Rejected rows with their original cells and reason.  CSV output keeps
    every cell as text with a header row, so the file can be corrected in a
    spreadsheet and read back by the delimited reader."""
    if fmt == "csv":
        text = rejects.select(*[F.col(c).cast("string").alias(c) for c in rejects.columns])
        write_once(text, path, "csv", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    elif fmt == "parquet":
        write_once(rejects, path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_audit(records: DataFrame, path: str) -> None:
    """One JSON record per row."""
    write_once(records.select(F.to_json(F.struct(*records.columns)).alias("value")), path, "text")


class RunFolder:
    """The outputs of one run of a job, each a folder under ``path``.

    Without a path, a new folder in the shared folder for intermediate files.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or f"{checkpoint_dir(spark)}/run-{uuid.uuid4().hex}").rstrip("/")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` as written, so that what is derived from it is not computed anew."""
        write_once(df, f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def audit(self, records: DataFrame) -> None:
        write_audit(records, f"{self.path}/audit")


def write_plan(plan: DataFrame, out_dir: str | None = None, **parts: Column) -> DataFrame:
    """Writes a change plan, and apart from it the rows that each condition in ``parts``
    picks (say, those rejected). Returns the plan as written."""
    run = RunFolder(plan.sparkSession, out_dir)
    written = run.write("plan", plan)
    for name, rows in parts.items():
        run.write(name, written.where(rows))
    return written


def snapshot_path(base: str, run_id: str) -> str:
    return f"{base.rstrip('/')}/run_id={run_id}"


def write_snapshot(snapshot: DataFrame, base: str, run_id: str, dry_run: bool = False) -> str | None:
    """Writes ``snapshot`` as the folder of ``run_id`` under ``base`` and
    returns its path; a dry run writes nothing and returns None.  Earlier
    runs stay readable."""
    if dry_run:
        return None
    path = snapshot_path(base, run_id)
    write_once(snapshot, path)
    return path


def folders(spark: SparkSession, base: str) -> list[str]:
    """Names of what lies in ``base``, sorted; none when it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def complete_runs(spark: SparkSession, base: str) -> list[str]:
    """Run ids under ``base`` whose snapshot is complete, oldest first (by name)."""
    return [name[len("run_id="):] for name in folders(spark, base)
            if name.startswith("run_id=") and is_complete(spark, f"{base}/{name}")]


def read_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot of the latest complete run under ``base``."""
    runs = complete_runs(spark, base)
    if not runs:
        raise FileNotFoundError(f"no complete snapshot under {base}")
    return spark.read.parquet(snapshot_path(base, runs[-1]))
