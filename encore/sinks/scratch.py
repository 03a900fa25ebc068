"""Shared scratch locations.

Intermediate tables and lineage cuts go to the folder the cluster names in
``spark.checkpoint.dir``: it is reachable from every executor and survives the
loss of any one of them, unlike a machine-local temporary folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from the running context, else from ``spark.checkpoint.dir``. Only
    when neither is set does it fall back to a folder under
    ``spark.sql.warehouse.dir``, the shared table storage the cluster names.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            d = f"{warehouse.rstrip('/')}/_encore_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run's tables."""
    return f"{shared_dir(spark)}/encore-{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df``: its rows and their partition order are fixed from here on.

    The frame is persisted first so the checkpoint job does not compute it twice.
    """
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
