"""Tests that versions of the books are committed atomically and rewrite only affected data."""

from types import SimpleNamespace

import pytest
from tillbook.schemas import LEDGER, Table, schema_ddl
from tillbook.storage.files import SharedPath
from tillbook.storage.scratch import ScratchSpace, get_checkpoint_dir

PRICES = Table("prices", {"sku": "string", "price": "int"}, key=("sku",))
NOTES = Table("notes", {"sku": "string", "note": "string"}, key=("sku",))
ENTRIES = Table(
    "entries",
    {"id": "bigint", "owner": "int", "month": "string"},
    key=("id",),
    partition_by="month",
    id_columns={"id": "entries"},
)


def test_discard_deletes_only_scratch_directories(spark, tmp_path):
    SharedPath(spark, str(tmp_path)).discard()
    assert tmp_path.exists()

    scratch = ScratchSpace(spark)
    assert scratch.path.startswith(get_checkpoint_dir(spark))
    assert scratch.materialize(spark.range(3)).count() == 3
    scratch.discard()
    assert not SharedPath(spark, scratch.path).exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
