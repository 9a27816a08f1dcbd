"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tests.support import bag, create_df
from tillbook.llm.corpus import CONVERSATION_SCHEMA
from tillbook.llm.prefix_trie import (
    build_trie,
    build_conversation_trie,
    with_ending_digests,
)


def group_conversations(rows: list[tuple]) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def build_reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    rows = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, turn_bytes: int
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[conversations[conv_id][depth : depth + 1]].append(conv_id)
        terminal_ids = ",".join(map(str, children.pop((), [])))
        child_stats = [
            visit(child_conv_ids, depth + 1, conv_ids[0], len(text.encode()))
            for ((_, text),), child_conv_ids in children.items()
        ]
        num_leaves = sum(count for count, _ in child_stats) or 1
        saved_bytes = (
            sum(count for _, count in child_stats) + (len(conv_ids) - 1) * turn_bytes
        )
        digest = sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(child_stats),
                num_leaves,
                saved_bytes,
                digest,
            )
        )
        return num_leaves, saved_bytes

    visit(sorted(conversations), 0, None, 0)
    return rows


def make_test_turns() -> list[tuple]:
    rng, conversations = random.Random(8), [[]]
    for _ in range(60):
        prefix = rng.choice(conversations)[: rng.randrange(40)]
        conversations.append(
            prefix + rng.choices(["yes", "no", "é😀", ""], k=rng.randrange(9))
        )
    conversations += [["again"] * length for length in (31, 32, 33)]
    rows = [
        (
            (index * 7919) % 101 * 9000 - 400_000,
            turn * 5000 - 9,
            ("user", "bot")[turn % 2],
            text,
        )
        for index, conversation in enumerate(conversations)
        for turn, text in enumerate(conversation)
    ]
    rows += [(index * 997 + 1, 0, "user", "common") for index in range(-40, 40)]
    rows += [
        (2, None, None, None),
        (3, 4, "", ""),
        (4, 0, "a", "bc"),
        (5, 0, "ab", "c"),
    ]
    rows += [(6, 1, "u", "z"), (6, 1, "u", "b"), (6, 1, "u", "b"), (6, None, "v", "a")]
    rows += [
        (7, 0, "v", "a"),
        (7, 1, "u", "b"),
        (7, 2, "u", "b"),
        (None, 0, "user", "lost"),
    ]
    return [
        *rows,
        *((conv_id, 0, "user", "long " * 50_000) for conv_id in (2**63 - 1, -(2**63))),
    ]


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_trie_matches_recursive_reference(request, session):
    rows = make_test_turns()
    turns_df = create_df(
        request.getfixturevalue(session), CONVERSATION_SCHEMA, rows
    ).coalesce(2)
    conflicting_df = turns_df.withColumns(
        {name: lit(1) for name in ("depth", "count", "size", "high")}
    )
    trie = build_conversation_trie(conflicting_df)
    conversations = group_conversations(rows)
    assert bag(with_ending_digests(trie)) == bag(build_reference_trie(conversations))
    assert bag(trie.endings.select("member", "depth")) == bag(
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    )


def test_empty_conversations_belong_to_root_node(spark):
    schema = "conv_id bigint, depth bigint, symbol binary, size bigint"
    trie = build_trie(create_df(spark, schema, [(4, 0), (2, 0)]))
    assert bag(with_ending_digests(trie)) == bag(build_reference_trie({2: (), 4: ()}))


def test_empty_table(spark):
    assert (
        with_ending_digests(
            build_conversation_trie(create_df(spark, CONVERSATION_SCHEMA, []))
        ).collect()
        == []
    )
