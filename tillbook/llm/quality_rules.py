"""Quality rules whose limits adapt to each language and source.

What is normal differs between languages and sites, so no cutoff is fixed. Every task sketches the
quartiles of each signal, the sketches are merged per group, and a document fails if it lies far
outside its group's quartiles (Tukey's fences). Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    min_by,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tillbook.functions.columns import fill_null
from tillbook.llm.expressions import bind, expand_struct
from tillbook.llm.workspace import stored
from tillbook.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A sketched quantile is off by no more than one in this many ranks.
SKETCH_ACCURACY = 2000

GROUP = ("lang", "source")
SCOPE_COLUMNS = ("breadth", *GROUP)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two counts.

    `least_spread` stands in for a smaller distance between the quartiles. Without it, a group in
    which most texts have no symbol at all would reject every text with one.
    """

    name: str
    count: str
    per: str
    least_spread: float
    has_floor: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=0.3, has_floor=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", least_spread=0.12),
)


def _count_repeated_words(words: Column) -> Column:
    """The number of words in windows that occur twice. Sorting makes those neighbours."""

    def window_at(start: Column) -> Column:
        parts = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return struct(concat_ws(" ", *parts).alias("text"), start.alias("start"))

    def count_covered(windows: Column) -> Column:
        repeated = F.filter(
            windows,
            lambda window, rank: (window.text == get(windows, rank - 1).text)
            | (window.text == get(windows, rank + 1).text),
        )
        covered = transform(
            repeated,
            lambda window: sequence(window.start, window.start + REPEAT_WINDOW - 1),
        )
        return size(array_distinct(flatten(covered)))

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    counted = bind(sort_array(transform(starts, window_at)), count_covered)
    return when(size(words) > REPEAT_WINDOW, counted).otherwise(0)


def text_counts(text: Column) -> Column:
    """A struct of the `COUNTS` of a text, and `n_lines`, its lines with a word. Null is empty."""
    text = fill_null(text, "")

    def counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        all_words, lambda words: bind(all_lines, lambda lines: counts(words, lines))
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Each row's `doc_id`, group and counts, and whether it is too short or repetitive for any."""
    measured = expand_struct(
        docs.select("doc_id", *GROUP, "text"), text_counts(col("text"))
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    failed = (col("n_words") < MIN_WORDS) | too_repetitive
    return measured.drop("text").withColumn("base_failed", failed)


def _grouping_scopes() -> Column:
    """The row's group, its language and the whole corpus, by rising `breadth`."""
    scopes = []
    for breadth in range(len(GROUP) + 1):
        named = GROUP[: len(GROUP) - breadth]
        keys = (when(lit(key in named), col(key)).alias(key) for key in GROUP)
        scopes.append(struct(lit(breadth).alias("breadth"), *keys))
    return explode(array(*scopes))


def _iqr_bounds(signal: QualitySignal, reach: float) -> Column:
    quartiles = percentile_approx(signal.value, [0.25, 0.75], SKETCH_ACCURACY)
    margin = reach * greatest(quartiles[1] - quartiles[0], lit(signal.least_spread))
    low = quartiles[0] - margin if signal.has_floor else lit(0.0)
    return struct(low.alias("low"), (quartiles[1] + margin).alias("high")).alias(
        signal.name
    )


def fit_limits(
    measured: DataFrame,
    signals: Sequence[QualitySignal],
    reach: float,
    min_group_size: int,
) -> DataFrame:
    """For each `lang` and `source`, the `limits`: a `low` and `high` value of each signal.

    They are learned from all documents that pass the base rules. A group with fewer than
    `min_group_size` of those takes the limits of its language, or else of the corpus.
    """
    passing = measured.filter(~col("base_failed"))
    fitted = stored(
        passing.withColumn("scope", _grouping_scopes())
        .groupBy(*(f"scope.{key}" for key in SCOPE_COLUMNS))
        .agg(
            F.count("*").alias("size"),
            struct(*(_iqr_bounds(signal, reach) for signal in signals)).alias("limits"),
        )
    )
    breadth = col("breadth")
    group = struct(*GROUP).alias("group")
    choices = fitted.filter(breadth == 0).select(
        group, _grouping_scopes().alias("scope")
    )
    reliable = fitted.filter((col("size") >= min_group_size) | (breadth == len(GROUP)))
    offered = lookup_join(
        choices.select("group", "scope.*"),
        reliable,
        SCOPE_COLUMNS,
        spread_by=["group"],
        null_safe=True,
    )
    narrowest = offered.groupBy("group").agg(min_by("limits", breadth).alias("limits"))
    return narrowest.select("group.*", "limits")


def apply_quality_rules(
    docs: DataFrame,
    *,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 3.0,
    min_group_size: int = 100,
) -> DataFrame:
    """Judge every document by the limits of its `lang` and `source`.

    Returns `doc_id`, the `COUNTS`, `base_failed`, `kept` and the `failed_rules` among the signals.
    A limit lies `reach` times the distance between the quartiles beyond the nearer one.

    A null or empty text counts 0 throughout and fails the base rules; texts of any length are
    read whole. A null language or source is a value like any other. A value on a limit passes.
    Each row gets its own result, also if it is repeated or has no id. Other columns are ignored.
    An empty table gives an empty table.
    """
    measured = stored(measure_documents(docs))
    limits = stored(fit_limits(measured, signals, reach, min_group_size))
    failures = []
    for signal in signals:
        limit = col("limits")[signal.name]
        failures.append(when(~signal.value.between(limit.low, limit.high), signal.name))
    kept = ~col("base_failed") & (size("failed_rules") == 0)
    return (
        lookup_join(
            measured, limits, GROUP, "left", spread_by=["doc_id"], null_safe=True
        )
        .withColumn("failed_rules", array_compact(array(*failures)))
        .select(
            "doc_id", *COUNT_COLUMNS, "base_failed", kept.alias("kept"), "failed_rules"
        )
    )
