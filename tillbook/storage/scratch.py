"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table to Parquet truncates lineage, survives executor loss, enables column pruning, and
gives the optimizer accurate size statistics.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """A temporary directory for intermediate tables, deleted on `discard` or application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = f"{get_checkpoint_dir(spark).rstrip('/')}/tillbook-{uuid4().hex}"
        self._folder = SharedPath(spark, self.path)
        self._folder.create_for_this_run()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Eagerly write `df` to Parquet and read it back using this scratch space's session."""
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        self._folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` to avoid recomputing it in a plan that reads it several times."""
    return ScratchSpace(df.sparkSession).materialize(df)
