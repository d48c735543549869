"""Spark session settings for these jobs and the shared work folder.

Cluster settings that matter at scale:
  * adaptive execution on, with skew-join splitting forced even when the
    split adds a shuffle (one account can hold a tenth of all events);
  * shuffle partitions sized to the data (AQE coalesces small ones);
  * a shared checkpoint folder (``spark.checkpoint.dir``) for lineage cuts
    and for every table the jobs write.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "ledgerlens",
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the jobs need a shared folder "
            "for checkpoints and written tables")
    return d


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    base = shared_dir(spark).rstrip("/")
    return "/".join([base, "ledgerlens", *parts, uuid.uuid4().hex])


def lasting_dir(spark: SparkSession) -> str:
    """Folder of models, histories and logs, the same in every session.

    ``spark.ledgerlens.dir`` names it; where that is unset, ``spark.checkpoint.dir``
    does, without the folder that Spark adds below it for each session.
    """
    named = spark.conf.get("spark.ledgerlens.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (named or shared_dir(spark).rstrip("/").rsplit("/", 1)[0]).rstrip("/")


def lasting_table(spark: SparkSession, name: str, data_dir: str, *key) -> str:
    """Path of a lasting table on one source folder (and further values, such as a cut)."""
    text = "|".join([data_dir.rstrip("/"), *map(str, key)])
    return f"{lasting_dir(spark)}/ledgerlens/{name}/{hashlib.sha1(text.encode()).hexdigest()[:16]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Set a checkpoint folder only where the session has none (tests)."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
            "spark.checkpoint.dir", None):
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
