"""Cluster similar texts from their blocking keys, without shuffling candidate pairs.

Texts that share a key, directly or transitively, form a *cell*, and links exist only within
cells. Each task processes a *tile* of bounded size: either a bucket of small cells, or one or two
*blocks* of a large cell. It generates candidate pairs within the tile, verifies them exactly, and
returns one row per linked text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillbook.functions.columns import fill_null
from tillbook.llm.similarity import Similarity, count_exact_overlaps
from tillbook.llm.words import ShingleSets, WordBatch
from tillbook.llm.workspace import get_shuffle_partitions, stored
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup_join
from tillbook.operators.unions import union_by_name

# Takes shingle sets and their cell indices; returns the distinct candidate pairs within each cell.
CandidateSearchFn = Callable[[ShingleSets, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Approximate limits on the number of texts and bytes per block.
BLOCK_ROWS = 1024
BLOCK_BYTES = 1 << 22

# Blocks shrink by up to this factor when there are too few to keep all tasks busy.
MAX_BLOCK_SPLIT = 4

TILE_LINKS_SCHEMA = "node binary, root binary, links bigint, reaches_first boolean"


def assign_components(edges: DataFrame) -> DataFrame:
    """Return the connected `component` of every `node` that has an edge to another node."""
    leaves = connected_components(edges)
    roots = leaves.select("component").distinct().withColumn("node", col("component"))
    return union_by_name([leaves, roots])


def assign_cells(keys: DataFrame) -> DataFrame:
    """Assign a `cell` to each `owner` that shares a `key`. Scans `keys` more than once."""
    key_stats = keys.groupBy("key").agg(
        F.min("owner").alias("first"), F.count("*").alias("owners")
    )
    shared_keys = stored(key_stats.filter(col("owners") > 1).select("key", "first"))
    edges = lookup_join(keys, shared_keys, ["key"], spread_by=["owner"]).select(
        "owner", "first"
    )
    return assign_components(edges).toDF("owner", "cell")


def _min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def _link_tile(
    tile: pa.Table, search_fn: CandidateSearchFn, similarity: Similarity
) -> pa.Table:
    tile = tile.sort_by("node")
    sets = WordBatch(tile["text"]).shingle_sets(similarity.width)
    cells = np.unique(tile["cell"].to_numpy(), return_inverse=True)[1]
    left, right = search_fn(sets, cells)
    if tile["low"][0] != tile["high"][0]:
        blocks = tile["block"].to_numpy()
        is_cross_block = blocks[left] != blocks[right]
        left = left[is_cross_block]
        right = right[is_cross_block]
    overlaps = count_exact_overlaps(sets, cells, left, right)
    is_link = similarity.is_reached(overlaps, sets.sizes[left] + sets.sizes[right])
    left, right = left[is_link], right[is_link]

    copies = tile["copies"].to_numpy()
    links = np.zeros(len(tile), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    roots = _min_component_labels(len(tile), left, right)
    nodes = tile["node"]
    result = {
        "node": nodes,
        "root": nodes.take(roots),
        "links": links,
        "reaches_first": roots == 0,
    }
    return pa.table(result).filter(links > 0)


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1))


def _hash_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


@dataclass(frozen=True)
class SimilarityLinker:
    """Links similar *members*: materialized rows of `cell`, unique binary `node`, `text`, `copies`."""

    search: CandidateSearchFn
    similarity: Similarity
    block_rows: int = BLOCK_ROWS

    def classes(self, members: DataFrame, count_links: bool = False) -> DataFrame:
        """Return each linked `node` with its `component`, and optionally its `links` count.

        `links` is the total `copies` of the node's neighbours. Computing it compares all pairs of
        blocks in a large cell. Without it, most of a large cluster of near-duplicates is resolved
        in one pass, and the cost stays linear.
        """
        num_rows, num_bytes = members.agg(
            F.count("*"), F.sum(octet_length("text"))
        ).first()
        rows_per_partition = num_rows // get_shuffle_partitions(members.sparkSession)
        block_rows = min(
            self.block_rows,
            max(rows_per_partition, self.block_rows // MAX_BLOCK_SPLIT, 1),
        )
        num_buckets = max(
            1, math.ceil(num_rows / block_rows + (num_bytes or 0) / BLOCK_BYTES)
        )
        load = greatest(lit(1 / block_rows), octet_length("text") / BLOCK_BYTES)
        members = members.withColumn("load", least(load, lit(1.0)))

        cells = members.groupBy("cell").agg(
            ceil(F.sum("load")).alias("blocks"), F.min("node").alias("pivot")
        )
        large_cells = stored(cells.filter(col("blocks") > 1))
        members = lookup_join(
            members, large_cells, ["cell"], "left", spread_by=["node"]
        )
        link_dfs = [
            self._link_bundles(members.filter(col("blocks").isNull()), num_buckets)
        ]
        if not large_cells.isEmpty():
            large_df = members.filter(col("blocks").isNotNull())
            if count_links:
                large_df = large_df.withColumn("settled", lit(False))
            else:
                link_dfs.append(self._link_to_pivots(large_df))
                settled = (
                    link_dfs[-1].filter("reaches_first").select("node", "reaches_first")
                )
                large_df = large_df.join(settled.distinct(), "node", "left")
                large_df = stored(
                    large_df.withColumn("settled", fill_null("reaches_first", False))
                )
            link_dfs.append(self._link_blocks(large_df))

        links = union_by_name(link_dfs)
        clusters = assign_components(links.select("node", "root"))
        if count_links:
            return clusters.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node"
            )
        return clusters

    def _link_tiles(self, assigned_df: DataFrame, area: Column) -> DataFrame:
        """Find links within each tile, grouping rows by `area`, `block` and `partner` block."""
        search_fn = self.search
        similarity = self.similarity
        tiled_df = assigned_df.select(
            area.alias("area"),
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            *("block", "cell", "node", "text", "copies"),
        )
        return stored(
            tiled_df.groupBy("area", "low", "high").applyInArrow(
                lambda tile: _link_tile(tile, search_fn, similarity), TILE_LINKS_SCHEMA
            )
        )

    def _link_bundles(self, small_df: DataFrame, num_buckets: int) -> DataFrame:
        bucket = pmod(xxhash64("cell"), lit(num_buckets))
        return self._link_tiles(
            small_df.withColumns({"block": bucket, "partner": bucket}), lit(0)
        )

    def _link_to_pivots(self, large_df: DataFrame) -> DataFrame:
        """Link each block internally and to its cell's pivot: the lowest node, a random member."""
        blocks = when(
            col("node") == col("pivot"), _index_range(col("blocks"))
        ).otherwise(array(_hash_block_id(col("blocks"))))
        assigned_df = large_df.withColumn("block", explode(blocks)).withColumn(
            "partner", col("block")
        )
        return self._link_tiles(assigned_df, col("cell"))

    def _link_blocks(self, large_df: DataFrame) -> DataFrame:
        """Compare all pairs of blocks, skipping pairs in which every member is `settled`."""
        is_settled, open_blocks, closed_blocks = map(col, ("settled", "open", "closed"))
        block_counts = large_df.groupBy("cell").agg(
            ceil(F.sum(when(is_settled, 0).otherwise(col("load")))).alias("open"),
            ceil(F.sum(when(is_settled, col("load")).otherwise(0))).alias("closed"),
        )
        block = when(is_settled, open_blocks + _hash_block_id(closed_blocks)).otherwise(
            _hash_block_id(open_blocks)
        )
        partners = _index_range(
            open_blocks + when(is_settled, 0).otherwise(closed_blocks)
        )
        assigned_df = (
            lookup_join(large_df, stored(block_counts), ["cell"], spread_by=["node"])
            .withColumn("block", block)
            .withColumn("partner", explode(partners))
        )
        return self._link_tiles(assigned_df, col("cell"))
