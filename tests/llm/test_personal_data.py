"""Tests for PII detection. All addresses, numbers and account names are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, size

from tests.llm.texts import documents, get_executed_plan, random_text
from tests.support import bag, create_df
from tillbook.llm import personal_data
from tillbook.llm.bootstrapping import BootstrapConfig
from tillbook.llm.corpus import read_documents
from tillbook.llm.personal_data import DISCOVERED_KIND, find_personal_data
from tillbook.llm.queries import personal_data_spans


def digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    values = digits(match)[::-1]
    checksum = sum(values[0::2]) + sum(
        sum(divmod(2 * value, 10)) for value in values[1::2]
    )
    return 16 <= len(values) <= 19 and checksum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def find_expected_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def discovered(row) -> list[str]:
    return [
        row.text[span.start : span.end]
        for span in row.pii
        if span.kind == DISCOVERED_KIND
    ]


@pytest.mark.parametrize("session", ["spark", "harsh_spark"])
def test_builtin_patterns_match_reference_regexes(request, session):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1",
        "25",
        "256",
        "007",
        " ",
        "-",
        "+1",
        "(",
        "é😀",
        "\n",
        "x",
    ]
    fragments += ["4111 1111 1111 1111", "10.0.0.1", "+49 (30) 123456", "1.2"]
    texts = ["".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000255.0.00.1",
        "999.1.1.1.1",
        "1" * 17,
    ]
    rows = [
        *enumerate(texts),
        (39, texts[39]),
        (39, texts[38]),
        *[(None, texts[37])] * 2,
    ]
    docs = documents(request.getfixturevalue(session), rows)
    conflicting_df = docs.withColumns(
        {name: lit(7) for name in ("pii", "version", "kind", "a.b")}
    )
    result_df = find_personal_data(conflicting_df)
    assert result_df.columns == ["doc_id", "text", "version", "kind", "a.b", "pii"]
    actual = result_df.collect()
    assert bag(row[:3] for row in actual) == bag((*row, 7) for row in rows)
    for row in actual:
        expected = find_expected_spans(row.text)
        assert [span[:3] for span in row.pii[: len(expected)]] == expected
        for extra_span in row.pii[len(expected) :]:
            assert extra_span.kind == DISCOVERED_KIND
            assert all(
                end <= extra_span.start or extra_span.end <= start
                for _, start, end in expected
            )


def test_handles_long_repetitive_text_and_many_matches(spark):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "1." * 150_000,
        "x@" + "y." * 150_000,
    ]
    rows = [(n, f"{prefix}! me@example.org") for n, prefix in enumerate(prefixes)]
    rows.append((9, "é me@example.org " * 20_000))
    span_counts_df = find_personal_data(documents(spark, rows)).select(
        "doc_id", size("pii")
    )
    assert bag(span_counts_df) == bag(
        [(0, 1), (1, 1), (2, 1), (3, 37_501), (4, 2), (9, 20_000)]
    )


def test_bootstrapping_discovers_new_formats_and_contexts_across_rounds(spark):
    texts = [f"{random_text(5, n)}. Reach me: user{n}@example.org" for n in range(60)]
    handles = [f"ZQ-{4000 + n}" for n in range(12)]
    texts += [f"{random_text(5, handle)}. Reach me: {handle}." for handle in handles]
    texts += [f"Total: {1000 + n}.50 in {1900 + n}-{2000 + n}" for n in range(80)]
    texts += ["It was signed ZQ-9999 today", f"Ask for {handles[0]}, or 123456"]
    docs = documents(spark, enumerate(texts))

    def run_discovery(rounds: int) -> list[str]:
        rows = find_personal_data(docs, BootstrapConfig(rounds=rounds)).collect()
        return sorted(text for row in rows for text in discovered(row))

    assert run_discovery(1) == [handles[0], *handles]
    assert run_discovery(4) == [handles[0], *handles, "ZQ-9999"]


def test_discovers_values_formatted_like_custom_seeds_and_valid_cards(spark):
    card_numbers = [f"4000 1234 5678 {n:04}" for n in range(60)]
    member_ids = [f"KX/{n}/7" for n in range(100, 110)]
    unseeded_formats = ["4000-1234-5678-0000", "ZZ-123456"]
    assert not is_card(unseeded_formats[0])
    texts = [
        f"{random_text(3, value)} {value}"
        for value in (*card_numbers, *member_ids, *unseeded_formats)
    ]
    seeds_df = create_df(
        spark, "member string", zip([*member_ids[:9], member_ids[0], None])
    )
    rows = find_personal_data(
        documents(spark, enumerate(texts)), seeds=seeds_df
    ).collect()
    invalid_cards = [number for number in card_numbers if not is_card(number)]
    assert sorted(text for row in rows for text in discovered(row)) == [
        *invalid_cards,
        *member_ids,
    ]


def test_duplicates_of_one_seed_do_not_induce_a_pattern(spark):
    rows = [*((n, "mail: one@example.org") for n in range(50)), (50, "mail: AB-123456")]
    assert not any(
        map(discovered, find_personal_data(documents(spark, rows)).collect())
    )


def test_confidence_scores_match_python_reference(harsh_spark):
    rng = random.Random(3)
    config = BootstrapConfig(min_confidence=0.5, rounds=3)
    edges = {
        (f"p{n // 6 + rng.randrange(3)}", f"i{n}") for n in range(150) for _ in range(3)
    }
    seeds = {f"i{n}" for n in range(150) if rng.random() > n / 110}
    instances_by_pattern = defaultdict(list)
    expected = {}
    for pattern, instance in edges:
        instances_by_pattern[pattern].append(instance)
    for _ in range(config.rounds):
        known_scores, expected = expected | dict.fromkeys(seeds, 1), {}
        for instances in instances_by_pattern.values():
            scores = [
                known_scores[instance]
                for instance in instances
                if instance in known_scores
            ]
            confidence = sum(scores) / (len(instances) + 1)
            if (
                len(scores) >= config.min_support
                and confidence >= config.min_confidence
            ):
                for instance in set(instances) - seeds:
                    expected[instance] = max(
                        expected.get(instance, 0), confidence * config.decay
                    )

    result_df = config.discover(
        create_df(harsh_spark, "pattern string, instance string", edges),
        create_df(harsh_spark, "instance string", zip(seeds)),
    )
    scores = {row.instance: float(row.confidence) for row in result_df.collect()}
    assert scores == pytest.approx(expected, abs=1e-5) and 0 < len(
        expected
    ) < 150 - len(seeds)


def test_empty_table_and_no_python_udfs_in_plan(spark):
    docs = documents(spark, [])
    assert find_personal_data(docs).collect() == []
    texts_df = documents(spark, [(1, "a@b.c")]).withColumn("version", lit(0))
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(personal_data._extract_mentions(texts_df)),
    )


def test_query_hashes_builtin_pattern_spans(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = dict(read_documents(spark, data_dir).select("doc_id", "text").collect())
    rows = personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_expected_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
