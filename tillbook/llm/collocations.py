"""Frequent phrase and collocation mining using joins and aggregations over occurrence tables.

Implements SETM from Houtsma and Swami, "Set-Oriented Mining for Association Rules in Relational
Databases" (ICDE 1995). The table for each phrase length has one row per occurrence of a frequent
phrase and is stored sorted by position. The table for the next length is derived in three steps:

1. A sort-merge self-join pairs phrases at adjacent positions within a text segment. The `head`
   and `tail` overlap in all but one word, so together they form a phrase one word longer.
2. The pairs are grouped and counted, and each frequent group is assigned an id.
3. The occurrences are filtered to those groups.

A segment boundary occupies a position, so consecutive positions imply that two phrases are both
adjacent and in the same segment. Tables are bucketed by document, so the join needs no shuffle or
sort.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    broadcast,
    call_function,
    concat_ws,
    desc,
    element_at,
    explode,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.columns import fill_null
from tillbook.llm.corpus import UNDETERMINED_LANG
from tillbook.llm.phrase_words import partial_word_counts, placed_words
from tillbook.llm.workspace import (
    keeps_only_its_result,
    get_shuffle_partitions,
    step_settings,
    stored,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.unions import union_by_name
from tillbook.session import clone_session
from tillbook.storage.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from tillbook.storage.scratch import ScratchSpace

# Approximate number of occurrences each task sorts and merges at a time.
WORDS_PER_BUCKET = 2_000_000

# Limits on the number and key size of the most frequent groups, which are broadcast.
MAX_BROADCAST_GROUPS = 500_000
MAX_BROADCAST_KEY_BYTES = 64

POSITION_KEY = ("doc", "position")
OCCURRENCE_SCHEMA = "doc bigint, position int, id bigint"

# Without these, Spark only uses bucketing when the join keys exactly match the bucket column, and
# re-sorts the buckets.
MINING_SPARK_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

# Sorted positions are delta-encoded. Tables are always fully scanned, so statistics are disabled.
OCCURRENCE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#id": "true",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

# Wide enough for 1000 times the product of two counts of up to 10^17.
EXACT_INTEGER_TYPE = "decimal(38,0)"
SCORE_SCALE = 1000


def _assign_unique_ids(df: DataFrame) -> DataFrame:
    """Add a unique `id` to each row, materializing the result so retries can't change the ids."""
    return stored(df.withColumn("id", monotonically_increasing_id()))


def _get_frequent_words(
    texts: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent words with their ids, and the total word count `n` per language."""
    count_sum = F.sum("count").alias("count")
    counts = partial_word_counts(texts).groupBy("lang", "word").agg(count_sum)
    frequent_word = when(F.col("count") >= min_count, F.col("word")).alias("word")
    # Collapse each language's rare words into a single row with a null word.
    collapsed_counts = _assign_unique_ids(
        counts.groupBy("lang", frequent_word).agg(count_sum)
    )
    totals = collapsed_counts.groupBy("lang").agg(F.sum("count").alias("n"))
    return collapsed_counts.filter(F.col("word").isNotNull()), stored(totals)


def _join_candidates_to_groups(
    get_candidates: Callable[[DataFrame], DataFrame],
    groups: DataFrame,
    join_keys: Sequence[str],
    buckets: int,
    broadcast_limit: int,
) -> DataFrame:
    """Return the candidates that match a group, with its `id`, partitioned to match the buckets.

    `groups` is unique on the join keys, so this acts as a semi-join that also fetches the id. The
    most frequent groups are the hot keys, so they are broadcast and only the remaining candidates
    are shuffled. `get_candidates` must return all candidates, left-joined to the given groups.
    """
    is_short_key = octet_length(concat_ws("", *join_keys)) <= MAX_BROADCAST_KEY_BYTES
    hot_groups = (
        groups.filter(is_short_key).orderBy(desc("count"), "id").limit(broadcast_limit)
    )
    hot_groups = stored(hot_groups.select(*join_keys, "id"))
    joined = get_candidates(hot_groups)
    parts = [joined.filter(F.col("id").isNotNull())]
    if hot_groups.count() < groups.count():
        unmatched = joined.filter(F.col("id").isNull()).drop("id")
        group_ids = groups.select(*join_keys, "id")
        parts.append(
            lookup_join(
                unmatched, group_ids, join_keys, spread_by=POSITION_KEY
            ).repartition(buckets, "doc")
        )
    return union_by_name(parts)


class _OccurrenceTable:
    """A bucketed table of the occurrences of frequent phrases of a single length.

    Each row also stores the `previous` position, so the files are sorted by both join keys.
    """

    def __init__(self, spark: SparkSession, occurrences: DataFrame, buckets: int):
        self._scratch = ScratchSpace(spark)
        path = f"{self._scratch.path}/occurrences"
        schema = f"{OCCURRENCE_SCHEMA}, previous int"
        df = occurrences.select(
            *POSITION_KEY, "id", (F.col("position") - 1).alias("previous")
        )
        with step_settings(df.sparkSession):
            write_bucketed(
                df, path, "doc", buckets, ["position"], options=OCCURRENCE_WRITE_OPTIONS
            )
        self._heads, self._tails = (
            read_bucketed(spark, path, schema, "doc", buckets, [key])
            .select("doc", key, "id")
            .toDF(*POSITION_KEY, side)
            for key, side in (("position", "head"), ("previous", "tail"))
        )

    def adjacent_pairs(self) -> DataFrame:
        """Join each `head` phrase to the `tail` phrase that starts one position later."""
        return self._heads.join(self._tails.hint("merge"), list(POSITION_KEY))

    def pairs_with(self, groups: DataFrame) -> DataFrame:
        """Left-join adjacent pairs to `groups` for their `id`. `groups` must fit in a broadcast."""
        return self.adjacent_pairs().join(broadcast(groups), ["head", "tail"], "left")

    def discard(self) -> None:
        self._scratch.discard()


def _add_words_and_subphrase_counts(
    groups: DataFrame, subphrases: DataFrame
) -> DataFrame:
    """Add the words, prefix counts and suffix counts to each frequent pair."""
    heads = subphrases.select(
        F.col("id").alias("head"), "lang", "n", "words", "prefix_counts"
    )
    tails = subphrases.select(
        F.col("id").alias("tail"),
        element_at("words", -1).alias("word"),
        "suffix_counts",
    )
    groups = lookup_join(groups, heads, ["head"], spread_by=["id"])
    phrases = lookup_join(groups, tails, ["tail"], spread_by=["id"]).withColumns(
        {
            "words": array_append("words", F.col("word")),
            "prefix_counts": array_append("prefix_counts", F.col("count")),
            "suffix_counts": array_prepend("suffix_counts", F.col("count")),
        }
    )
    return stored(phrases.drop("word"))


@keeps_only_its_result
def frequent_phrases(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    bucket_words: int = WORDS_PER_BUCKET,
    broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Find all phrases of 1 to `max_words` words occurring at least `min_count` times per language.

    Returns `lang`, `words`, `count` and the language's total word count `n`. `prefix_counts` holds
    the count of each prefix, shortest first, and `suffix_counts` the count of each suffix, longest
    first. `id` is unique among phrases of the same length; `head` and `tail` are the ids of the
    phrase without its last and first word, respectively.

    Edge cases are handled as in `mine_collocations`. `bucket_words` and `broadcast_groups` only
    affect performance.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("phrases need a count of 1 or more and room for two words")
    spark = clone_session(docs.sparkSession, MINING_SPARK_CONF)
    text_scratch = ScratchSpace(docs.sparkSession)
    texts = text_scratch.materialize(
        docs.select(
            monotonically_increasing_id().alias("doc"),
            fill_null("lang", UNDETERMINED_LANG).alias("lang"),
            make_valid_utf8(fill_null("text", "")).alias("text"),
        )
    )
    words, totals = _get_frequent_words(texts, min_count)
    (occurrence_count,) = words.agg(fill_null(F.sum("count"), 0)).first()
    buckets = max(
        math.ceil(occurrence_count / bucket_words),
        spark.sparkContext.defaultParallelism,
    )
    buckets = min(buckets, MAX_BUCKETS)

    count_cols = dict.fromkeys(("prefix_counts", "suffix_counts"), array("count"))
    unigrams = lookup_join(words, totals, ["lang"], spread_by=["id"])
    levels = [
        stored(
            unigrams.withColumns({"words": array("word"), **count_cols}).drop("word")
        )
    ]
    get_candidates = partial(
        placed_words, texts.repartition(buckets, "doc").sortWithinPartitions("doc")
    )
    source = text_scratch
    groups = words
    join_keys = ["lang", "word"]
    for _ in range(max_words - 1):
        occurrences = _join_candidates_to_groups(
            get_candidates, groups, join_keys, buckets, broadcast_groups
        )
        previous_source = source
        source = _OccurrenceTable(spark, occurrences, buckets)
        previous_source.discard()
        get_candidates = source.pairs_with
        join_keys = ["head", "tail"]
        pair_counts = source.adjacent_pairs().groupBy(join_keys).count()
        groups = _assign_unique_ids(pair_counts.filter(F.col("count") >= min_count))
        levels.append(_add_words_and_subphrase_counts(groups, levels[-1]))
        if groups.isEmpty():
            break
    source.discard()
    return union_by_name(levels)


def _exact_product(*factors: Column) -> Column:
    return reduce(
        lambda product, factor: product * factor,
        (col.cast(EXACT_INTEGER_TYPE) for col in factors),
    )


def _min_score_split() -> Column:
    """Return the minimum `score` over a phrase's splits, with its parts' counts `l` and `r`."""

    def score_split(k: Column) -> Column:
        left = element_at("prefix_counts", k)
        right = element_at("suffix_counts", k + 1)
        observed = _exact_product(lit(SCORE_SCALE), F.col("count"), F.col("n"))
        score = call_function("div", observed, _exact_product(left, right))
        return struct(
            score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r")
        )

    return array_min(transform(sequence(lit(1), size("words") - 1), score_split))


def _top_k_per_language(scored: DataFrame, top: int, *salt_cols: Column) -> DataFrame:
    window = Window.partitionBy("lang", *salt_cols).orderBy(
        desc("score"), desc("a"), "phrase"
    )
    return scored.withColumn("rank", row_number().over(window)).filter(
        F.col("rank") <= top
    )


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    top: int = 2000,
    bucket_words: int = WORDS_PER_BUCKET,
) -> DataFrame:
    """Return the `top` phrases per language whose words co-occur far more often than by chance.

    Texts are split into segments at punctuation and line breaks, then into words at spaces and
    tabs, with A-Z lowercased. A candidate has 2 to `max_words` words and `a` >= `min_count`
    occurrences, including overlapping ones. Each split yields two parts that occur `l` and `r`
    times among the language's `n` words, and scores floor(1000 a n / (l r)). The phrase's `score`
    is the minimum, with ties going to the first split. A candidate is dropped if a longer one
    contains it and has at least `absorbed_percent` percent of its count. The rest are assigned a
    `rank` by score descending, then count descending, then `phrase` in byte order.

    Null text is treated as empty, null `lang` as `und`, and texts are never truncated. Rows are
    not deduplicated, and no other columns are read. Empty input returns an empty DataFrame.
    """
    phrases = frequent_phrases(
        docs, min_count=min_count, max_words=max_words, bucket_words=bucket_words
    )
    candidates = phrases.withColumn("length", size("words")).filter(F.col("length") > 1)
    # A phrase is never more frequent than its subphrases, so checking one-word extensions suffices.
    extensions = (
        candidates.withColumn("id", explode(array("head", "tail")))
        .groupBy("id", (F.col("length") - 1).alias("length"))
        .agg(F.max("count").alias("longer"))
    )
    threshold = _exact_product(lit(absorbed_percent), F.col("count"))
    scored = (
        candidates.join(extensions, ["id", "length"], "left")
        .filter(fill_null(_exact_product(lit(100), F.col("longer")) < threshold, True))
        .withColumns({"phrase": array_join("words", " "), "a": F.col("count")})
        .select("lang", "phrase", "a", "n", inline(array(_min_score_split())))
    )
    # Use a salted two-stage top-k so that no single task ranks an entire language.
    salt = pmod(xxhash64("phrase"), lit(get_shuffle_partitions(docs.sparkSession)))
    return _top_k_per_language(_top_k_per_language(scored, top, salt), top).select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )
