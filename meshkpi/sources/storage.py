"""Table locations and the shared work folder.

Jobs that materialise intermediate tables write them under the folder that
the cluster names in ``spark.checkpoint.dir``: a shared location that every
executor can reach and that survives the loss of an executor.  When the
session has no such folder, a local session uses the SQL warehouse folder; on a
cluster, where that may be one machine's own disk, a folder has to be set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table of a tables folder.

    Also makes sure the session has a checkpoint folder, since jobs cut
    lineage with DataFrame.checkpoint().
    """
    checkpoint_root(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of this session for checkpoints and work tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a fresh work folder and return the table read back."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
