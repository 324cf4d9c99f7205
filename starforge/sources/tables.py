"""Writing warehouse tables.

Parquet files are immutable, so a table is never rewritten in place while a
plan reads it. A run writes every table into a fresh run folder and marks it
published last; readers take the newest published run. Appends add files,
and a one-season refresh overwrites only that season's partition.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.session import scratch_folder

PUBLISHED_MARKER = "_PUBLISHED"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (through Hadoop, so any file system works)."""
    fs, p = _jvm_fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, or an empty list if it does not exist."""
    fs, p = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file."""
    fs, p = _jvm_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in the same run."""
    fs, p = _jvm_fs(spark, path)
    fs.delete(p, True)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Write a table partitioned by ``by``, which should have few values.

    Each task writes a file for each value it holds; moving all rows once more
    to have fewer files would cost more than it saves.
    """
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)


def gather(df: DataFrame, by: list[str]) -> DataFrame:
    """Bring rows with equal ``by`` together, in several tasks where there are many."""
    return df.hint("rebalance", *by)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows as new files; stored files are never rewritten."""
    df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace only the partitions present in ``df``; all others keep their files."""
    (gather(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def stored_once(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from a scratch table.

    Parquet takes a fraction of the disk that a checkpoint of the rows does.
    """
    folder = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_run_id(now: dt.datetime | None = None) -> str:
    """A unique run folder name that sorts by time, to the microsecond."""
    t = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{t}-{uuid.uuid4().hex[:8]}"


def publish_run(spark: SparkSession, run_folder: str) -> None:
    """Mark a fully written run folder as published."""
    write_text_file(spark, f"{run_folder}/{PUBLISHED_MARKER}", "ok")


def latest_published_run(spark: SparkSession, warehouse_root: str) -> str | None:
    """The newest run folder of a warehouse that carries the published marker."""
    runs = sorted(n for n in list_children(spark, f"{warehouse_root}/runs") if n.startswith("run-"))
    for name in reversed(runs):
        folder = f"{warehouse_root}/runs/{name}"
        if path_exists(spark, f"{folder}/{PUBLISHED_MARKER}"):
            return folder
    return None
