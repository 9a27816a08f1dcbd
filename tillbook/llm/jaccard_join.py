"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse documents with identical shingle sets into one node, so duplicates add no further work.
2. Partition nodes into cells by their rare shingles; links never cross cells (`rare_shingles`).
3. In each task, index the nodes' count vectors in R-trees and prune by overlap bounds (`rtree`).
4. Verify the remaining candidate pairs and merge them into connected components (`linking`).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, xxhash64

from tillbook.functions.columns import fill_null
from tillbook.llm.arrays import iter_text_slices
from tillbook.llm.linking import BLOCK_ROWS, SimilarityLinker, assign_cells
from tillbook.llm.prefilter import prefilter_by_keys
from tillbook.llm.rare_shingles import SHINGLES_PER_BUCKET, build_blocking_keys
from tillbook.llm.rtree import CountRTree, build_count_vectors
from tillbook.llm.similarity import Similarity
from tillbook.llm.words import ShingleSets, WordBatch
from tillbook.llm.workspace import keeps_only_its_result, stored
from tillbook.operators.joins import lookup_join

# `version` is a hash of the text that distinguishes different texts with the same `doc_id`.
HASHED_SET_SCHEMA = "doc_id bigint, version bigint, node binary, n_shingles bigint"


def _hash_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            sets = WordBatch(batch["text"][row_slice]).shingle_sets(width)
            key_cols = {name: batch[name][row_slice] for name in ("doc_id", "version")}
            yield pa.record_batch(
                key_cols | {"node": sets.digests(), "n_shingles": sets.sizes}
            )


def _find_candidates_with_tree(
    sets: ShingleSets, cells: np.ndarray, similarity: Similarity, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    return CountRTree(build_count_vectors(sets, groups), cells).surviving_pairs(
        similarity
    )


@keeps_only_its_result
def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    groups: int = 128,
    block_rows: int = BLOCK_ROWS,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Find connected components of documents linked by a similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` in the component. With
    `count_links`, also returns `n_links`, the number of other documents linked directly. Counting
    is quadratic in the number of distinct near-duplicates in a component. `groups` is the length
    of the count vectors. Like `block_rows` and `bucket_shingles`, it only affects performance.

    A text shorter than `shingle_words` has one shingle. A null or blank text has no shingles and
    no links. Long texts are never truncated. Duplicate rows count as one document, and different
    texts that share an id each get a row. Rows with a null id are dropped, as are other columns.
    Empty input returns an empty DataFrame.
    """
    similarity = Similarity(shingle_words, threshold)
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("version"), "text"
    )
    hash_sets = partial(_hash_shingle_sets, width=shingle_words)
    hashed_sets = stored(texts.mapInArrow(hash_sets, HASHED_SET_SCHEMA).distinct())
    nodes = stored(
        hashed_sets.filter(col("n_shingles") > 0)
        .groupBy("node", "n_shingles")
        .agg(
            F.min("doc_id").alias("owner"),
            min_by("version", "doc_id").alias("version"),
            count("*").alias("copies"),
        )
    )

    texts = texts.withColumnRenamed("doc_id", "owner")
    blocking_keys = stored(
        build_blocking_keys(
            texts.select("owner", "text"), nodes, similarity, bucket_shingles
        )
    )
    assigned_nodes = stored(nodes.join(assign_cells(blocking_keys), "owner"))
    texts = prefilter_by_keys(texts, assigned_nodes, "owner")
    cell_members = assigned_nodes.join(texts, ["owner", "version"]).dropDuplicates(
        ["owner", "version"]
    )
    find_candidates = partial(
        _find_candidates_with_tree, similarity=similarity, groups=groups
    )
    components = SimilarityLinker(find_candidates, similarity, block_rows).classes(
        stored(cell_members), count_links
    )

    components = stored(components.join(assigned_nodes.select("node", "owner"), "node"))
    min_doc_ids = components.groupBy("component").agg(F.min("owner").alias("first"))
    components = lookup_join(
        components.drop("owner"), min_doc_ids, ["component"], spread_by=["node"]
    )
    linked_nodes = stored(
        nodes.select("node", "owner", "copies")
        .join(components.drop("component"), "node", "left")
        .filter((col("copies") > 1) | col("first").isNotNull())
    )
    output_cols = [
        "doc_id",
        "n_shingles",
        coalesce("first", "owner", "doc_id").alias("component_id"),
    ]
    if count_links:
        output_cols.append(
            (fill_null("copies", 1) - 1 + fill_null("links", 0)).alias("n_links")
        )
    return lookup_join(
        hashed_sets, linked_nodes, ["node"], "left", spread_by=["doc_id"]
    ).select(*output_cols)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Duplicate rows are reduced to one. Rows with a null id or no words are kept. If different texts
    share an id and any of them is dropped, all of them are.
    """
    components = jaccard_components(
        docs, shingle_words=shingle_words, threshold=threshold
    )
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )
