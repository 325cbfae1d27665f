"""Session settings and the shared folder that jobs write their working tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# runtime sizes, merges small shuffle partitions and splits skewed ones (a hot
# customer or solicitor); the UTC zone makes month labels and timestamp
# literals independent of the machine.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per task: large enough to amortise task start-up, small enough
# that a sort or hash aggregate of one partition stays in executor memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 200_000


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of Parquet on ``cores``
    executor cores.

    Scans split files into ~256 MB tasks. Shuffles start with one partition per
    256 MB of input (at least three waves of tasks, at most
    :data:`MAX_SHUFFLE_PARTITIONS`, beyond which shuffle bookkeeping costs more
    than it saves); adaptive execution then merges partitions that turn out
    small and splits skewed ones, so the initial number only has to be large
    enough.
    """
    wanted = -(-input_bytes // TARGET_PARTITION_BYTES)
    partitions = max(3 * cores, min(wanted, MAX_SHUFFLE_PARTITIONS))
    size = str(TARGET_PARTITION_BYTES)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TARGET_PARTITION_BYTES),
    }


def build_session(
    master: str | None = None,
    app_name: str = "estate-analytics",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`. ``master`` is left to
    ``spark-submit`` when not given."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is missing, a local session gets a fresh folder of its own
    (as in tests); a cluster session must name a shared one, since a folder on one
    machine is invisible to the executors of another.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_KEY, None
    )
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a folder every executor can reach"
        )
    own = tempfile.mkdtemp(prefix="estate-checkpoints-")
    spark.conf.set(CHECKPOINT_KEY, own)
    spark.sparkContext.setCheckpointDir(own)
    return own


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, empty folder for one run of a job, under the shared folder."""
    root = checkpoint_root(spark)
    path = f"{root}/estate-runs/{purpose}-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
