"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a chain of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillbook.operators.joins import estimate_size_bytes, lookup_join
from tillbook.storage.scratch import ScratchSpace

# Target file size for each step's output, to avoid writing many small files.
EDGE_FILE_BYTES = 8 << 20


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with its smallest neighbour, if that is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left", spread_by=["high"])
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _get_min_neighbours(edges), ["high"], spread_by=["low"])
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return degrees.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the smallest node in its `component`.

    The smallest node of each component is omitted. Every step is checkpointed to shared storage,
    so losing an executor requires recomputing at most one step.
    """
    scratch = None

    def checkpoint(df: DataFrame) -> DataFrame:
        """Materialize this step's edges and discard the previous checkpoint."""
        nonlocal scratch
        previous_scratch, scratch = scratch, ScratchSpace(edge_list.sparkSession)
        df = scratch.materialize(df)
        if previous_scratch:
            previous_scratch.discard()
        return df

    endpoint_columns = edge_list.columns
    edges = checkpoint(
        edge_list.select(
            greatest(*endpoint_columns).alias("high"),
            least(*endpoint_columns).alias("low"),
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        num_files = estimate_size_bytes(edges) // EDGE_FILE_BYTES + 1
        edges = checkpoint(_small_star(edges).coalesce(num_files))
        edges = checkpoint(_large_star(edges).coalesce(num_files))
    return edges.toDF("node", "component")
