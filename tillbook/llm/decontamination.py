"""Find benchmark items inside documents, by a size-partitioned MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so signatures of one fixed
length would miss it. As in Zhu et al., "LSH Ensemble" (VLDB 2016), sets are partitioned by size,
and the search is tuned for each partition from its bounds:

- An item's signature is its k smallest shingle hashes, where k exceeds the number of shingles
  that a document may lack of the partition's largest item.
- A document's sketch is its smallest hashes, down to the depth that the signatures reach in the
  partitions that could fit into it. So the sketch grows with the document.

A document that contains an item then collides with its signature for certain. Candidates are
verified on the shingles' text. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    arrays_zip,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.columns import with_pushdown_barrier, fill_null
from tillbook.llm.prefilter import prefilter_by_keys
from tillbook.llm.similarity import Similarity
from tillbook.llm.workspace import stored
from tillbook.operators.joins import lookup_join

# Case, punctuation and spacing are ignored, since they change when an item is copied.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Signatures of up to this many values in all, about 100 MB, are sent to every executor.
MAX_BROADCAST_VALUES = 2_000_000


def _tokenize(rows: DataFrame, *keys: str | Column) -> DataFrame:
    words = regexp_extract_all(lower(fill_null("text", "")), lit(WORD_PATTERN), 0)
    return rows.select(*keys, with_pushdown_barrier(words).alias("words"))


def _sliding_windows(width: Column, full_width: int) -> Column:
    """Every window of `width` of the row's words, as a struct that nulls fill up."""
    count = greatest(F.size("words") - width + 1, lit(0))
    shifted = (
        F.slice("words", place + 1, when(place < width, count).otherwise(0)).alias(
            f"w{place}"
        )
        for place in range(full_width)
    )
    return arrays_zip(*shifted)


def _windows_to_strings(windows: Column, full_width: int) -> Column:
    return transform(
        windows,
        lambda window: concat_ws(" ", *(window[f"w{n}"] for n in range(full_width))),
    )


def _build_item_index(items: DataFrame, similarity: Similarity) -> DataFrame:
    """Each item's shingles, size partition and signature."""
    size = col("item_shingles")
    width = least(F.size("words"), lit(similarity.width))
    windows = _sliding_windows(width, similarity.width)
    hashes = sort_array(array_distinct(transform(windows, lambda one: xxhash64(one))))
    upper_bound = F.pow(2, col("partition")).cast("int") - 1
    length = upper_bound - similarity.least_overlap(upper_bound) + 1
    named = items.select("item_id", "text").distinct()
    return (
        _tokenize(named, "item_id", xxhash64("item_id", "text").alias("item"))
        .filter(F.size("words") > 0)
        .withColumns(
            {
                "width": width,
                "shingles": array_distinct(
                    _windows_to_strings(windows, similarity.width)
                ),
            }
        )
        .withColumn("item_shingles", F.size("shingles").cast("bigint"))
        .withColumns(
            {
                "needed": similarity.least_overlap(size),
                "partition": F.length(F.bin(size)),
            }
        )
        .withColumn("signature", F.slice(hashes, 1, length.cast("int")))
        .drop("words")
    )


def _find_candidate_pairs(
    words: DataFrame,
    windows: Column,
    index: DataFrame,
    partitions: list[Row],
    broadcast: bool,
) -> DataFrame:
    """The pairs of `doc_id` and `item` that the signatures don't rule out."""
    depths = [
        when(F.size("words") >= part.needed, lit(part.depth)) for part in partitions
    ]
    sketches = (
        words.withColumn("depth", array_max(array(*depths).cast("array<bigint>")))
        .select("doc_id", "depth", explode(windows).alias("window"))
        .select("doc_id", "depth", xxhash64("window").alias("value"))
        .filter(col("value") <= col("depth"))
        .drop("depth")
    )
    may_lack = col("item_shingles") - col("needed")
    signatures = index.select(
        "item",
        (F.size("signature") - may_lack).alias("least_hits"),
        explode("signature").alias("value"),
    )
    if broadcast:
        hits = sketches.join(F.broadcast(signatures), "value")
    else:
        # Stored, as the search for hot values and the join would each shingle the corpus.
        probable = stored(
            prefilter_by_keys(sketches, stored(signatures.select("value")), "value")
        )
        hits = lookup_join(probable, signatures, ["value"], spread_by=["doc_id"])
    return (
        hits.groupBy("doc_id", "item", "least_hits")
        .agg(count_distinct("value").alias("hits"))
        .filter(col("hits") >= col("least_hits"))
        .select("doc_id", "item")
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """The pairs of a document and an item of which it has `threshold` or more of the shingles.

    `items` has `item_id` and `text`. Returns `doc_id`, `item_id`, `shared_shingles`,
    `item_shingles` and their ratio, the `containment`.

    An item with fewer words than a shingle must occur whole. Texts without a word match nothing,
    and texts of any length are read whole. Documents without an id are left out; items without
    one are reported under null. Repeated rows count once, and different texts under one `doc_id`
    count as parts of one document. Other columns are ignored, and an empty table gives no pairs.
    """
    similarity = Similarity(shingle_words, threshold)
    index = stored(_build_item_index(items, similarity))
    # One row per power of two and shingle width: a few dozen at most.
    partitions = (
        index.groupBy("width", "partition")
        .agg(
            F.min("needed").alias("needed"),
            F.max(array_max("signature")).alias("depth"),
            F.sum(F.size("signature")).alias("length"),
        )
        .collect()
    )
    widths = sorted({part.width for part in partitions} or {shingle_words})
    windows = concat(*(_sliding_windows(lit(width), shingle_words) for width in widths))
    texts = docs.filter(col("doc_id").isNotNull()).select("doc_id", "text")
    broadcast = sum(part.length for part in partitions) <= max_broadcast_values
    candidates = _find_candidate_pairs(
        _tokenize(texts, "doc_id"), windows, index, partitions, broadcast
    )

    details = ["item", "item_id", "item_shingles", "needed"]
    sought = stored(
        lookup_join(stored(candidates), index, ["item"], spread_by=["doc_id"]).select(
            "doc_id", *details, explode("shingles").alias("shingle")
        )
    )
    wanted = sought.groupBy("doc_id").agg(collect_set("shingle").alias("wanted"))
    suspects = texts.join(
        stored(sought.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    present = array_intersect(_windows_to_strings(windows, shingle_words), "wanted")
    found = _tokenize(suspects.join(wanted, "doc_id"), "doc_id", "wanted").select(
        "doc_id", explode(present).alias("shingle")
    )
    containment = col("shared_shingles") / col("item_shingles")
    return (
        sought.join(found, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", *details)
        .agg(F.count("*").alias("shared_shingles"))
        .filter(col("shared_shingles") >= col("needed"))
        .withColumn("containment", containment)
        .select("doc_id", "item_id", "shared_shingles", "item_shingles", "containment")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows of `docs`, with all their columns, whose id `find_contamination` doesn't name."""
    pairs = find_contamination(
        docs, items, shingle_words=shingle_words, threshold=threshold
    )
    return docs.join(stored(pairs.select("doc_id").distinct()), "doc_id", "left_anti")
