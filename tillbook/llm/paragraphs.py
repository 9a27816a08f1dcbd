"""Find near-duplicate paragraphs with MinHash LSH, exact verification and connected components.

Each line of a text is one paragraph. See Leskovec et al., "Mining of Massive Datasets", chapter 3.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillbook.llm.arrays import to_list_array, mixed, iter_text_slices
from tillbook.llm.expressions import bind
from tillbook.llm.linking import BLOCK_ROWS, SimilarityLinker, assign_cells
from tillbook.llm.prefilter import prefilter_by_keys
from tillbook.llm.rare_shingles import build_blocking_keys
from tillbook.llm.similarity import Similarity
from tillbook.llm.words import ShingleSets, WordBatch
from tillbook.llm.workspace import keeps_only_its_result, stored
from tillbook.operators.joins import lookup_join
from tillbook.operators.unions import union_by_name

# A paragraph is located by its document id, text version and byte offsets within the text.
LOCATION_COLUMNS = ("doc_id", "version", "start", "end")
PARAGRAPHS_SCHEMA = (
    ", ".join(f"{name} bigint" for name in LOCATION_COLUMNS)
    + ", node binary, bands array<bigint>"
)

MAX_HASHES = 64


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float) -> "Banding":
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not 0 < recall < 1:
            raise ValueError("recall must lie between 0 and 1")
        for rows in range(MAX_HASHES, 0, -1):
            log_miss_prob = (
                math.log1p(-(threshold**rows)) if threshold < 1 else -math.inf
            )
            bands = max(1, math.ceil(math.log1p(-recall) / log_miss_prob))
            if bands * rows <= MAX_HASHES:
                break
        return cls(bands, rows)

    def keys(self, sets: ShingleSets) -> np.ndarray:
        """Compute one key per band for each shingle set. The sets must be non-empty."""
        multipliers = (
            mixed(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)) | 1
        )
        hashes32 = sets.hashes.astype(np.uint32)
        keys = np.zeros((self.bands, len(sets.sizes)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            minhashes = np.minimum.reduceat(
                hashes32 * multiplier.astype(np.uint32), sets.bounds[:-1]
            )
            keys[i // self.rows] += mixed(minhashes + multiplier)
        return keys.T.view(np.int64)

    def colliding_pairs(
        self, sets: ShingleSets, cells: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        collides = np.zeros((len(cells), len(cells)), bool)
        for band in self.keys(sets).T:
            collides |= band[:, None] == band
        return np.nonzero(np.triu(collides & (cells[:, None] == cells), 1))


def _sketch_paragraphs(
    batches: Iterator[pa.RecordBatch], width: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            words = WordBatch(batch["text"][rows])
            line_starts, word_counts = words.lines()
            sets = words.shingle_sets(width, (line_starts, word_counts))
            text_indices = words.text_of(line_starts)
            band_offsets = np.arange(len(line_starts) + 1) * banding.bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(text_indices),
                    "version": batch["version"][rows].take(text_indices),
                    "start": words.starts[line_starts]
                    - words.byte_bounds[text_indices],
                    "end": words.ends[line_starts + word_counts - 1]
                    - words.byte_bounds[text_indices],
                    "node": sets.digests(),
                    "bands": to_list_array(banding.keys(sets).ravel(), band_offsets),
                }
            )


def _find_colliding_band_keys(nodes: DataFrame) -> DataFrame:
    """Return the nodes' band keys, dropping nearly all unique keys, which are the vast majority."""
    keys = nodes.select("owner", explode("bands").alias("key"))
    colliding_keys = stored(keys.groupBy("key").count().filter(col("count") > 1))
    return stored(prefilter_by_keys(keys, colliding_keys, "key"))


def _attach_paragraph_texts(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the paragraph text at each location, reading each document once."""

    def extract_paragraphs(text_bytes: Column) -> Column:
        return transform(
            "wanted",
            lambda span: struct(
                span.cell.alias("cell"),
                span.node.alias("node"),
                substring(text_bytes, span.start + 1, span.end - span.start).alias(
                    "text"
                ),
            ),
        )

    spans_by_doc = locations.groupBy("doc_id", "version").agg(
        collect_list(struct("cell", "node", "start", "end")).alias("wanted")
    )
    paragraphs = bind(col("text").cast("binary"), extract_paragraphs).alias("parts")
    return (
        texts.join(spans_by_doc, ["doc_id", "version"])
        .select("doc_id", "version", paragraphs)
        .dropDuplicates(["doc_id", "version"])
        .select(inline("parts"), lit(1).alias("copies"))
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            sizes = WordBatch(batch["text"][rows]).shingle_sets(width).sizes
            yield pa.record_batch({"owner": batch["owner"][rows], "n_shingles": sizes})


def _split_oversized_cells(
    members: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Split cells larger than one block by their rare shingles, without losing any links.

    Paragraphs that quote the same popular passage can collide in a band without being similar.
    Keeping them in one cell would require an all-pairs comparison.
    """
    oversized_cells = stored(
        members.groupBy("cell").count().filter(col("count") > block_rows)
    )
    if oversized_cells.isEmpty():
        return members
    flagged_df = lookup_join(
        members, oversized_cells, ["cell"], "left", spread_by=["node"]
    )
    oversized_df = flagged_df.filter(col("count").isNotNull()).withColumn(
        "owner", xxhash64("node")
    )
    oversized_df = stored(oversized_df.drop("cell"))
    texts = oversized_df.select("owner", "text")
    count_shingles = partial(_count_shingles, width=similarity.width)
    sizes = texts.mapInArrow(count_shingles, "owner bigint, n_shingles bigint")
    keys = build_blocking_keys(
        texts, stored(sizes.withColumn("copies", lit(1))), similarity
    )
    dfs = [
        flagged_df.filter(col("count").isNull()),
        oversized_df.join(assign_cells(stored(keys)), "owner"),
    ]
    return stored(union_by_name(df.select(members.columns) for df in dfs))


@keeps_only_its_result
def repeated_paragraphs(
    texts: DataFrame,
    similarity: Similarity,
    recall: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the location of every paragraph except the first in its near-duplicate cluster.

    `kept_in` is the id of the document that contains the first one. `texts` must have `doc_id`,
    `text` and a `version` that distinguishes different texts with the same id.
    """
    banding = Banding.tuned(similarity.threshold, recall)
    sketch = partial(_sketch_paragraphs, width=similarity.width, banding=banding)
    paragraphs = stored(texts.mapInArrow(sketch, PARAGRAPHS_SCHEMA))
    nodes = stored(
        paragraphs.groupBy("node").agg(
            F.min(struct(*LOCATION_COLUMNS)).alias("first"),
            any_value("bands").alias("bands"),
            count("*").alias("copies"),
        )
    ).withColumn("owner", xxhash64("node"))

    cells = assign_cells(_find_colliding_band_keys(nodes))
    candidates = stored(nodes.join(cells, "owner").select("cell", "node", "first"))
    locations = candidates.select("cell", "node", "first.*")
    members = stored(
        _attach_paragraph_texts(
            locations, prefilter_by_keys(texts, locations, "doc_id")
        )
    )
    linker = SimilarityLinker(banding.colliding_pairs, similarity, block_rows)
    clusters = linker.classes(_split_oversized_cells(members, similarity, block_rows))

    clusters = stored(clusters.join(candidates.drop("cell"), "node"))
    representatives = clusters.groupBy("component").agg(F.min("first").alias("keeper"))
    clusters = lookup_join(clusters, representatives, ["component"], spread_by=["node"])
    duplicates = stored(
        nodes.join(clusters.select("node", "keeper"), "node", "left")
        .filter((col("copies") > 1) | col("keeper").isNotNull())
        .select("node", coalesce("keeper", "first").alias("keeper"))
    )
    return (
        lookup_join(
            paragraphs.drop("bands"),
            duplicates,
            ["node"],
            spread_by=["doc_id", "start"],
        )
        .filter(struct(*LOCATION_COLUMNS) != col("keeper"))
        .select(*LOCATION_COLUMNS, col("keeper.doc_id").alias("kept_in"))
    )
