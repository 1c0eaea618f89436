"""Where jobs keep durable intermediate state.

Iterative jobs cut their lineage every round.  On a cluster that state must
live on shared storage so that a lost executor costs a recomputation of one
round, not of the whole job; the cluster names that storage in
``spark.checkpoint.dir``.  When that is unset, state goes to a
``_checkpoints`` folder inside the session's table warehouse
(``spark.sql.warehouse.dir``), the other location a cluster points at shared
storage; a cluster whose warehouse is a folder of one machine is refused.
Nothing here picks a temporary folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when durable state is needed but the session names no folder."""


def warehouse_checkpoints(master: str, warehouse: str | None) -> str:
    """The checkpoint folder in the warehouse, if every executor can reach it."""
    one_machine = master == "local" or master.startswith("local[")
    if not warehouse or (warehouse.startswith("file:") and not one_machine):
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder on shared storage; iterative "
            "jobs keep each round's state there"
        )
    return f"{warehouse.rstrip('/')}/_checkpoints"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as the cluster configured it."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        spark.sparkContext.setCheckpointDir(warehouse_checkpoints(spark.sparkContext.master, warehouse))
        found = spark.sparkContext.getCheckpointDir()
    return found


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` on shared storage and cut its lineage.

    A reliable checkpoint keeps the hash partitioning of the plan it wrote, so
    a checkpointed input that is joined again on the same key is not shuffled
    again.  Unlike a local checkpoint it survives the loss of an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
