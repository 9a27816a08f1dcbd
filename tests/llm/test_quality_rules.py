import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.texts import get_executed_plan, random_text
from tests.support import bag, collect_as_dict, create_df, run_sql
from tillbook.llm.corpus import read_documents, read_quality_labels
from tillbook.llm.quality_rules import SIGNALS, apply_quality_rules, measure_documents
from tillbook.llm.queries import quality_verdicts
from tillbook.llm.queries_sql import TEXT_COUNTS

SCHEMA = "doc_id bigint, text string, lang string, source string"


def make_symbol_heavy_text(seed: object) -> str:
    return " ".join(f"<{word}>" for word in random_text(80, seed).split())


@pytest.fixture(scope="module")
def sample_verdicts(spark, sample_data):
    return quality_verdicts(spark, str(sample_data / "sf0.01"))


def test_counts_match_sql(sample_verdicts, sample_data):
    columns, rows = run_sql(sample_data / "sf0.01", TEXT_COUNTS)
    assert bag(sample_verdicts.select(columns)) == bag(rows)


def test_keeps_high_quality_and_filters_low_quality_documents(
    spark, sample_verdicts, sample_data
):
    labelled_df = sample_verdicts.join(
        read_quality_labels(spark, sample_data / "sf0.01"), "doc_id"
    )
    by_quality = labelled_df.filter(~col("base_failed")).groupBy("quality")
    pass_rates = collect_as_dict(
        by_quality.agg(avg(col("kept").cast("int")).alias("share")), "quality", "share"
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.5


def test_counts_for_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, "a b c a b c d", "en", "a"),
        (4, "x x x x", "en", "a"),
        (5, "né #1\n \n \nné #1\nné #1\r\n😀 <|>", "en", "a"),
        (6, "ab " * 60_000, "en", "a"),
        (None, "A a a a", "en", "a"),
        (None, "A a a a", "en", "a"),
    ]
    docs = create_df(spark, SCHEMA, rows).withColumns(
        {"n_words": lit("?"), "limits": lit(0)}
    )
    assert bag(apply_quality_rules(docs).drop("failed_rules")) == bag(
        [
            (1, 0, 0, 0, 0, 0, True, False),
            (2, 0, 0, 0, 0, 0, True, False),
            (3, 7, 7, 0, 0, 6, True, False),
            (4, 4, 4, 0, 0, 4, True, False),
            (5, 7, 17, 6, 1, 6, True, False),
            (6, 60_000, 120_000, 0, 0, 60_000, True, False),
            (None, 4, 4, 0, 0, 0, True, False),
            (None, 4, 4, 0, 0, 0, True, False),
        ]
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(harsh_spark):
    rows = [(n, random_text(80, n), "en", "news") for n in range(100)]
    rows += [(100 + n, make_symbol_heavy_text(n), "en", None) for n in range(20)]
    rows += [(200 + n, make_symbol_heavy_text(n), None, f"site{n}") for n in range(12)]
    markup = make_symbol_heavy_text("same")
    rows += [
        (901, markup, "en", "news"),
        (902, markup, "en", None),
        (903, markup, "en", "rare"),
    ]
    result_df = apply_quality_rules(
        create_df(harsh_spark, SCHEMA, rows), min_group_size=10
    )
    failed_rules = collect_as_dict(
        result_df.filter(~col("kept")), "doc_id", "failed_rules"
    )
    assert failed_rules == {901: ["word_length", "symbols"], 903: ["symbols"]}


def test_identical_documents_pass_with_zero_margin(spark):
    docs = create_df(
        spark, SCHEMA, [(n, random_text(50, "tie"), "en", "a") for n in range(3)]
    )
    assert [row.kept for row in apply_quality_rules(docs, reach=0).collect()] == [
        True
    ] * 3


def test_empty_table(spark):
    assert apply_quality_rules(create_df(spark, SCHEMA, [])).collect() == []


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark, sample_data):
    plan = get_executed_plan(
        measure_documents(read_documents(spark, sample_data / "sf0.001"))
    )
    assert "Python" not in plan and "Exchange" not in plan and plan.count("split(") == 1


def test_results_match_exact_quartile_reference(spark, sample_verdicts, sample_data):
    metric_rows = measure_documents(
        read_documents(spark, sample_data / "sf0.01")
    ).collect()
    valid_rows = [row for row in metric_rows if not row.base_failed]
    expected = set()
    for group_key in {(row.lang, row.source) for row in valid_rows}:
        language_rows = [row for row in valid_rows if row.lang == group_key[0]]
        group_rows = [row for row in language_rows if row.source == group_key[1]]
        baseline_rows = next(
            (rows for rows in (group_rows, language_rows) if len(rows) >= 100),
            valid_rows,
        )
        for signal in SIGNALS:
            values = [row[signal.count] / row[signal.per] for row in baseline_rows]
            q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
            margin = 3 * max(q3 - q1, signal.least_spread)
            lower_bound, upper_bound = (
                q1 - margin if signal.has_floor else 0
            ), q3 + margin
            group_rows = [
                row
                for row in group_rows
                if lower_bound <= row[signal.count] / row[signal.per] <= upper_bound
            ]
        expected.update(row.doc_id for row in group_rows)
    assert {row.doc_id for row in sample_verdicts.filter("kept").collect()} == expected
    assert 0 < len(expected) < len(valid_rows)
