"""Session settings the jobs are designed for.

On a cluster, pass :data:`CLUSTER_CONF` through ``spark-submit --conf`` or the
session builder; :func:`local_session` applies the same settings to a
single-machine session for development and tests.
"""

from pyspark.sql import SparkSession

CLUSTER_CONF = {
    # Adaptive execution: size shuffle partitions from real data, switch to a
    # broadcast when a join side turns out small, split skewed join partitions
    # (hot songs, the very active user) and skewed rebalance partitions on write.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Event times are zone-less UTC; text renderings must not depend on the host.
    "spark.sql.session.timeZone": "UTC",
    # Replace only the folder partitions a load writes (late-data reloads).
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Bucketed tables join without a shuffle.
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def sized_conf(input_bytes: int, total_cores: int, shuffle_bytes: int = None) -> dict:
    """Settings sized for one job's input on a cluster, on top of :data:`CLUSTER_CONF`.

    * files are split so that every core scans about a dozen parts, of 128 MB to 2 GB;
    * shuffles start with three partitions a core, or more where these would exceed
      1 GB each; ``shuffle_bytes`` is what the largest shuffle moves, a tenth of the
      input if not given. Adaptive execution merges small ones to 256 MB;
    * a shuffle partition five times the median and above 256 MB is split by the skew join.

    A shuffle has (scan parts x partitions) blocks. For 100 TB on 4,000 cores that is
    51,200 x 12,000, or 600 million.
    """
    split = min(max(input_bytes // (12 * total_cores), 128 << 20), 2 << 30)
    moved = input_bytes // 10 if shuffle_bytes is None else shuffle_bytes
    partitions = max(3 * total_cores, -(-moved // (1 << 30)))
    target = str(256 << 20)
    return {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": target,
    }


def local_session(cores: int = 8, checkpoint_dir: str = None, app: str = "encore",
                  shuffle_partitions: int = None, driver_memory: str = "8g") -> SparkSession:
    """A local session with the cluster settings, no web UI, and a checkpoint folder.

    ``checkpoint_dir`` is only applied when neither the running context nor
    ``spark.checkpoint.dir`` names one.
    """
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", driver_memory)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for k, v in CLUSTER_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    return spark
