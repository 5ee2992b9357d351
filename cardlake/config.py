"""Session settings and shared work folders.

Jobs that must store intermediate or final tables (merges, quarantines,
streaming checkpoints) write under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  The setting is read from the running session; a
private folder is only created when the session has none (local runs, tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a production session should carry; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, file_split_mb: int = 256) -> dict[str, str]:
    """Settings for a large cluster, sized from its total executor cores.

    Shuffles start with about three partitions per core and adaptive
    execution coalesces them to the advisory size, so small stages do not
    pay for thousands of empty tasks while 100 TB stages still get tasks
    that fit in executor memory.  Skewed partitions over the threshold are
    split; broadcasts stay small.
    """
    conf = dict(RECOMMENDED_CONF)
    conf.pop("spark.ui.enabled", None)
    conf.update({
        "spark.sql.shuffle.partitions": str(max(200, 3 * int(total_cores))),
        "spark.sql.files.maxPartitionBytes": f"{file_split_mb}m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{file_split_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * file_split_mb}m",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    })
    return conf


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cardlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application sub-folder; jobs use its parent.
        return current.rsplit("/", 1)[0]
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only if unset."""
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="cardlake-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A fresh folder path under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    name = "/".join(p.strip("/") for p in parts if p)
    if unique:
        name = f"{name}-{uuid.uuid4().hex[:12]}"
    return f"{root}/cardlake/{name}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use a path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the files survive the loss of the executor
    that wrote them, so later stages never need the discarded lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage as a checkpoint does, computes ``df`` once, and gives
    later joins a plain scan of known size, so that adaptive execution can
    broadcast a small side or split a key that holds many rows.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
