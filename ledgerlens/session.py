"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# The consumer aggregate carries about 300 aggregation-buffer fields; Spark's
# default limit of 100 fields per code-generated stage would run it
# interpreted, about twice as slow. Spark falls back by itself if a
# generated method grows too large.
WIDE_CODEGEN_FIELDS = "1000"

# By default Spark leaves a skewed join whole when an aggregate on the same key
# follows, so one task would join and reduce all rows of a hot consumer. With
# this setting the join is split, and its parts are reduced before they meet.
SPLIT_HOT_KEYS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Settings every job relies on: ANSI arithmetic stays on (ratios use
# try_divide), adaptive execution re-plans joins and splits skewed partitions,
# and timestamps carry no zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SPLIT_HOT_KEYS: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.codegen.maxFields": WIDE_CODEGEN_FIELDS,
}


def prepare(spark: SparkSession) -> None:
    """Settings for wide aggregates and hot keys, unless the session has set them."""
    for name in ("spark.sql.codegen.maxFields", SPLIT_HOT_KEYS):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, DEFAULT_CONF[name])


def get_session(app_name: str = "ledgerlens", master: str | None = None,
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library expects.

    On a cluster leave `master` unset so that spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf.setdefault("spark.ui.enabled", "false")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the cluster in `spark.checkpoint.dir`.

    Jobs write intermediate tables and model files below it. Only when the
    setting is absent and Spark runs in local mode (tests, a laptop) is a
    fresh local folder taken and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of `job`, unique per call, below the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/ledgerlens-out/{job}/{uuid.uuid4().hex}"
