"""Where durable state goes when the session names no checkpoint folder."""

from __future__ import annotations

import pytest

from linkrank.storage import MissingCheckpointDir, warehouse_checkpoints


@pytest.mark.parametrize("master,warehouse", [
    ("local[8]", "file:/home/me/spark-warehouse"),
    ("yarn", "hdfs://names/warehouse/"),
])
def test_reachable_warehouse_holds_checkpoints(master, warehouse):
    assert warehouse_checkpoints(master, warehouse) == warehouse.rstrip("/") + "/_checkpoints"


@pytest.mark.parametrize("master,warehouse", [
    ("yarn", "file:/home/me/spark-warehouse"),
    ("local-cluster[3,2,1024]", "file:/home/me/spark-warehouse"),
    ("local[8]", None),
])
def test_warehouse_of_one_machine_is_refused(master, warehouse):
    with pytest.raises(MissingCheckpointDir, match="spark.checkpoint.dir"):
        warehouse_checkpoints(master, warehouse)
