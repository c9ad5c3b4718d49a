"""Session helpers: a tuned local session for tests and tools, and the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerloom") -> SparkSession:
    """A session with adaptive execution on, the web UI off, and checkpoint
    files removed once the frames that wrote them are no longer referenced.

    On a cluster, pass the cluster's own master and a shuffle partition count
    sized so that each partition stays well inside executor memory.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate files.

    ``spark.checkpoint.dir`` names it, or an earlier ``setCheckpointDir``. Only
    a local session, whose tasks share one disk, gets a temporary folder when
    neither is given; on a cluster that is an error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if current is None:
        if not configured and not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="ledgerloom-ckpt-"))
        current = context.getCheckpointDir()
    return configured or current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that later stages
    (and lost executors) restart from it instead of recomputing the plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Rounds:
    """What each round of a loop hands on to the next, as a table in the shared checkpoint folder.

    A written table has the size it has. A checkpoint keeps the estimate of the plan behind it,
    which joins multiply, so that after a few dozen rounds planning alone takes minutes. Each
    table is removed once the next one is complete; the last one stays for whoever reads the result.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.base = f"{checkpoint_dir(spark).rstrip('/')}/rounds-{uuid.uuid4().hex}"
        self.written = 0

    def hand_on(self, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.base}/{self.written + 1}")
        if self.written:
            last = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{self.written}")
            last.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(last, True)
        self.written += 1
        return self.spark.read.schema(df.schema).parquet(f"{self.base}/{self.written}")
