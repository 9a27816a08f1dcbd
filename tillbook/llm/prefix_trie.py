"""Build a prefix trie of conversations to measure how much prefix caching would save.

The trie is built with van Emde Boas recursion. A forest is split at half its height, and the
prefixes at the split are hashed. These are the roots of the lower trees, so the upper trie and the
lower trees together form a forest of half the height, which one recursive call builds in parallel.
The totals of each lower tree are then propagated to the upper nodes above its root. Conversations
of d turns take log d steps, and each step only processes those long enough to be split.

A prefix is identified by a 128-bit hash: the XOR of its turn digests, each of which includes the
turn's depth. Tasks can therefore hash parts of a prefix without needing the whole conversation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    lit,
    md5,
    octet_length,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from tillbook.functions.columns import fill_null
from tillbook.llm.workspace import removing_steps, stored
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import with_running_aggregates
from tillbook.operators.unions import union_by_name

NAME = ("high", "low")
PARENT_KEY = ("parent_high", "parent_low")
TOTAL_COLUMNS = ("n_leaves", "saved_tokens")

# Turns are sorted, and ids are collected, in range buckets of size 2**RANGE_BITS.
RANGE_BITS = 14
DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Trie:
    """A trie in which each node is a distinct prefix, and its members are the conversations with it.

    Attributes:
        nodes: one row per node, keyed by `conv_id` (its smallest member) and `depth`, with
            `parent_conv_id` (null at the root), the member count `n_convs` and `n_children`.
            `n_leaves` and `saved_tokens` are totals over the subtree, including the node itself.
            `saved_tokens` is the sum of size * (`n_convs` - 1) over those nodes.
        endings: for each `member`, the `conv_id` and `depth` of its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_turn_sequences(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, `symbol` (a role and text hash) and `size`.

    `size` is the text length in UTF-8 bytes. Text is only shuffled when needed as a tiebreaker.
    """
    turn_key = ["conv_id", "turn"]
    turns = turns.filter(col("conv_id").isNotNull()).select(
        *(col(name).cast("bigint") for name in turn_key),
        *(fill_null(name, "").alias(name) for name in ("role", "text")),
    )
    ties = stored(turns.groupBy(turn_key).count().filter(col("count") > 1))
    is_tied = col("count").isNotNull()
    serialized_turn = concat_ws(":", octet_length("role"), "role", "text")
    distinct_turns = (
        lookup_join(turns, ties, turn_key, "left", spread_by=["text"], null_safe=True)
        .groupBy(
            *turn_key,
            when(is_tied, struct("role", "text")).alias("tiebreak"),
            unhex(sha2(serialized_turn, 256)).alias("symbol"),
            octet_length("text").cast("bigint").alias("size"),
        )
        .agg(count("*").alias("copies"))
    )
    bucket = shiftright("turn", RANGE_BITS)
    order_by = ["turn", "tiebreak"]
    numbered = with_running_aggregates(
        stored(distinct_turns),
        ["conv_id"],
        bucket,
        order_by,
        last=(F.sum, col("copies")),
    )
    depths = sequence(col("last") - col("copies") + 1, "last")
    return numbered.select("conv_id", explode(depths).alias("depth"), "symbol", "size")


def _hash_midpoint_prefixes(
    turns: DataFrame, roots: DataFrame, height: int
) -> DataFrame:
    """Hash each conversation's prefixes that end `height // 2` levels below one of its `roots`."""
    depth, half_height = col("depth"), height // 2
    upper_turns = turns.filter((depth - 1) % height < half_height).withColumn(
        "top", depth - depth % height
    )
    is_last = depth == col("top") + half_height

    def parent_hash(hash_col: str) -> Column:
        return bit_xor(when(~is_last, col(hash_col)))

    return (
        union_by_name([upper_turns, roots.withColumn("top", depth)])
        .filter(
            (col("length") >= half_height) & (col("length") >= col("top") + half_height)
        )
        .groupBy("conv_id", "length", "top")
        .agg(
            F.max(depth).alias("depth"),
            F.max(when(is_last, col("size"))).alias("size"),
            *(bit_xor(hash_col).alias(hash_col) for hash_col in NAME),
            *(
                parent_hash(hash_col).alias(parent_col)
                for hash_col, parent_col in zip(NAME, PARENT_KEY)
            ),
        )
        .drop("top")
    )


def _merge_prefixes_into_nodes(prefixes: DataFrame) -> DataFrame:
    """Group identical prefixes into nodes, with totals that exclude descendants."""
    return prefixes.groupBy(*NAME, "depth", *PARENT_KEY).agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        (F.max("length") == col("depth")).cast("bigint").alias("n_leaves"),
        ((count("*") - 1) * F.max("size")).alias("saved_tokens"),
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _propagate_subtree_totals(
    prefixes: DataFrame, totals: DataFrame, height: int
) -> DataFrame:
    """Sum lower-tree totals per upper node, finding ancestors via each root's smallest member."""
    depth, half_height = col("depth"), height // 2
    lower_trees = (
        totals.filter((depth >= half_height) & (depth % height == half_height))
        .groupBy(*NAME, (depth - half_height).alias("top"))
        .agg(F.min("conv_id").alias("conv_id"), *_sums(*TOTAL_COLUMNS))
        .drop(*NAME)
    )
    upper_prefixes = prefixes.filter(
        (col("length") >= half_height) & (depth % height < half_height)
    )
    upper_prefixes = upper_prefixes.withColumn("top", depth - depth % height)
    ancestors = lookup_join(
        upper_prefixes, lower_trees, ["conv_id", "top"], spread_by=["depth"]
    )
    return ancestors.groupBy(*NAME, "depth").agg(*_sums(*TOTAL_COLUMNS))


def _build_forest(
    turns: DataFrame, roots: DataFrame, height: int
) -> tuple[DataFrame, DataFrame]:
    """Build trees of `height` levels from `roots`, whose depths are multiples of `height`.

    Returns every conversation's hashed prefixes, and partial aggregates that sum to each node's
    totals within its own tree. One row per node also carries the node's other attributes.
    """
    if height == 1:
        prefixes = stored(roots)
        return prefixes, stored(_merge_prefixes_into_nodes(prefixes))
    midpoints = stored(_hash_midpoint_prefixes(turns, roots, height))
    prefixes, totals = _build_forest(
        turns, union_by_name([roots, midpoints]), height // 2
    )
    return prefixes, union_by_name(
        [totals, stored(_propagate_subtree_totals(prefixes, totals, height))]
    )


def _with_smallest_member(
    df: DataFrame, shared_nodes: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Add the `smallest` member of the node at `join_keys`, which must contain the row's `conv_id`."""
    joined = lookup_join(
        df,
        shared_nodes.toDF(*join_keys, "smallest"),
        join_keys,
        "left",
        spread_by=["conv_id"],
    )
    return joined.withColumn("smallest", coalesce("smallest", "conv_id"))


def _finalize_trie(prefixes: DataFrame, totals: DataFrame) -> Trie:
    nodes = totals.filter(col("n_convs").isNotNull())
    shared_nodes = stored(nodes.filter(col("n_convs") > 1).select(*NAME, "conv_id"))
    children = _with_smallest_member(
        nodes.filter(col("depth") > 0), shared_nodes, PARENT_KEY
    )
    node_parts = [
        totals,
        children.select(*NAME, col("smallest").alias("parent_conv_id")),
        nodes.filter(col("depth") > 0)
        .select(*PARENT_KEY, lit(True))
        .toDF(*NAME, "child"),
    ]
    node_attrs = (
        F.max(name).alias(name)
        for name in ("conv_id", "depth", "parent_conv_id", "n_convs")
    )
    grouped = union_by_name(node_parts).groupBy(*NAME)
    endings = _with_smallest_member(
        prefixes.filter(col("depth") == col("length")), shared_nodes, NAME
    )
    return Trie(
        grouped.agg(
            *node_attrs, count("child").alias("n_children"), *_sums(*TOTAL_COLUMNS)
        ).drop(*NAME),
        endings.select("conv_id", "smallest", "depth").toDF(
            "member", "conv_id", "depth"
        ),
    )


def build_trie(sequences: DataFrame) -> Trie:
    """Build a trie from sequences with the schema returned by `build_turn_sequences`.

    Each `conv_id` must have unique, consecutive depths starting at 1. A row with depth 0 is a
    placeholder that lets a conversation without turns be a member of the root.
    """
    with removing_steps(sequences.sparkSession) as keep:
        digest = md5(concat("symbol", col("depth").cast("string").cast("binary")))
        digest_halves = (
            conv(substring(digest, start, 16), 16, -10) for start in (1, 17)
        )
        hash_columns = {
            name: half.cast("bigint") for name, half in zip(NAME, digest_halves)
        }
        turns = stored(
            sequences.withColumns(hash_columns).select(
                "conv_id", "depth", "size", *NAME
            )
        )
        lengths = stored(turns.groupBy("conv_id").agg(F.max("depth").alias("length")))
        turns = turns.filter(col("depth") > 0)
        turns = stored(lookup_join(turns, lengths, ["conv_id"], spread_by=["depth"]))

        root_columns = dict.fromkeys(
            ("depth", "size", *NAME, *PARENT_KEY), lit(0).cast("bigint")
        )
        (max_length,) = lengths.agg(fill_null(F.max("length"), 0)).first()
        trie = _finalize_trie(
            *_build_forest(
                turns, lengths.withColumns(root_columns), 1 << max_length.bit_length()
            )
        )
        return Trie(keep(trie.nodes), keep(trie.endings))


def build_conversation_trie(turns: DataFrame) -> Trie:
    """Build a trie of conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Turns are ordered by `turn` (nulls first), with ties broken by role and then text. A null role
    or text is treated as empty. Texts and conversations are never truncated, and duplicate rows
    count as separate turns. Rows with a null `conv_id` and extra columns are ignored. Empty input
    produces no nodes, not even a root.
    """
    return build_trie(build_turn_sequences(turns))


def _digest_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's pre-sorted id chunks incrementally, without holding them all in memory."""

    def iter_digests() -> Iterator[dict]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, depth), node_chunks in groupby(chunks, lambda chunk: chunk[:2]):
            digest = sha256(next(node_chunks)[-1].encode())
            for *_, members in node_chunks:
                digest.update(f",{members}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    digests = iter_digests()
    while rows := list(islice(digests, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the ascending, comma-joined ids ending there.

    Id ranges are sorted and serialized in parallel. SHA-256 itself is sequential, so each node's
    serialized chunks are then streamed through a single task.
    """
    node_key = ["conv_id", "depth"]
    members = array_join(sort_array(collect_list("member")).cast("array<string>"), ",")
    digests = (
        trie.endings.groupBy(*node_key, shiftright("member", RANGE_BITS).alias("range"))
        .agg(members.alias("members"))
        .repartition(*node_key)
        .sortWithinPartitions(*node_key, "range")
        .mapInArrow(
            _digest_id_lists, "conv_id bigint, depth bigint, ends_sha256 string"
        )
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        sha256().hexdigest(), "ends_sha256"
    )
