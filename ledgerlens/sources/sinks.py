"""Writers: partitioned tables, atomic run appends, delimited exports.

Parquet has no transactions, so an append is made atomic by writing the run
into its own partition folder first and a commit marker last; readers only
see runs that have a marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in a folder, none if it doesn't exist."""
    fs, p = _hadoop_fs(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def write_marker(spark: SparkSession, folder: str) -> None:
    fs, p = _hadoop_fs(spark, folder.rstrip("/") + "/" + MARKER)
    fs.create(p, True).close()


def committed_runs(spark: SparkSession, table: str) -> list[str]:
    """run_id values of the runs whose marker exists."""
    if not path_exists(spark, table):
        return []
    fs, p = _hadoop_fs(spark, table)
    runs = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("run_id="):
            if fs.exists(st.getPath().suffix("/" + MARKER)):
                runs.append(name.split("=", 1)[1])
    return sorted(runs)


def time_ordered_id() -> str:
    """Run id that sorts by creation time."""
    import time
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_run(df: DataFrame, table: str, run_id: str | None = None) -> str:
    """Append ``df`` as one run of ``table``; visible only once the marker exists.

    Rerunning with the same run_id rewrites that run (dynamic overwrite of its
    own partition), so a retried job never duplicates rows.
    """
    spark = df.sparkSession
    run_id = run_id or time_ordered_id()
    folder = f"{table.rstrip('/')}/run_id={run_id}"
    df.write.mode("overwrite").parquet(folder)
    write_marker(spark, folder)
    return run_id


def read_committed(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    runs = committed_runs(spark, table)
    if not runs:
        return None
    paths = [f"{table.rstrip('/')}/run_id={r}" for r in runs]
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def append_table(df: DataFrame, table: str, run_column: str | None = None) -> DataFrame:
    """Append rows to a Parquet table and return the appended run read back."""
    run_id = append_run(df, table)
    spark = df.sparkSession
    back = spark.read.parquet(f"{table.rstrip('/')}/run_id={run_id}")
    return back


def write_by_segment(df: DataFrame, folder: str, segment: str = "segment",
                     key: str = "account_id") -> None:
    """Store rows partitioned by segment so one segment can be read alone.

    Tasks take ranges of (segment, hash of key) of about equal size, so a large
    segment is written by many tasks and small ones share a task.
    """
    (df.repartitionByRange(F.col(segment), F.xxhash64(key)).write.mode("overwrite")
       .partitionBy(segment).parquet(folder))


def export_delimited(df: DataFrame, folder: str, sep: str = "\t") -> str:
    """One delimited text file with a header line (the frame is a small report)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep).csv(folder)
    return folder
