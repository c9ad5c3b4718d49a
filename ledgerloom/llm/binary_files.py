"""Binary files of any format, written and read through Spark's own file sources.

So they reach every store that Spark does, and a task that is run again replaces its
file. Spark's text writer ends each row with a line feed; formats written this way
let each chunk end with one.

A file has a bounded number of chunks, since each is read back whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir


#: Chunks of a file. Writers end a chunk at a few megabytes, so that a file has less than a hundred unless one text is longer.
FILE_CHUNKS = 8


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing has yet, in the folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_chunks(chunks: DataFrame, folder: str, file_chunks: int = FILE_CHUNKS) -> None:
    """Writes ``chunks`` (chunk binary), a line feed after each, and starts a new file after every ``file_chunks`` of a partition.
    File names sort as partitions do, and as the chunks in them."""
    (chunks.select(F.col("chunk").cast("string").alias("value")).write
     .option("lineSep", "\n").option("maxRecordsPerFile", file_chunks).option("compression", "none").text(folder))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of each file."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
