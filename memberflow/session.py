"""Where jobs keep their files.

Jobs that write tables, checkpoints or streaming state use a folder under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  When a
local session has none, as in tests, one is set under its warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets one under the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return str(root).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; never shared with another run."""
    return f"{shared_root(spark)}/memberflow/{name}-{uuid.uuid4().hex[:12]}"


def unique_suffix() -> str:
    return uuid.uuid4().hex[:10]


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Iterative jobs use this between rounds: the next round starts from
    stored files, so its plan stays short (no lineage, no inherited
    constraints) and a lost executor recomputes one round, not all of them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
