"""Personal data in texts: identifiers of known forms, and others that keep the same company.

Valid e-mail addresses, IP addresses, card numbers and phone numbers are the seeds (`identifiers`).
Every token that might be an identifier gives patterns: the words around it, and its own shape.
Patterns that mostly surround seeds then extract identifiers that no form describes, whose shapes
and other contexts become reliable in turn (`bootstrapping`). A number that fails only its checksum
may or may not be personal, so it counts neither for nor against its patterns; they decide on it.

Everything is built-in functions. Texts are scanned where they lie, and only matches are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillbook.functions.columns import fill_null, fill_null_array
from tillbook.llm.bootstrapping import BootstrapConfig
from tillbook.llm.expressions import bind
from tillbook.llm.identifiers import (
    CANDIDATE_PATTERN,
    SEED_PATTERNS,
    REQUIRED_CHAR_PATTERN,
    IdentifierPattern,
    contains_seed,
    fails_only_checksum,
    extract_matches,
    token_shape,
)
from tillbook.llm.workspace import keeps_only_its_result, stored
from tillbook.operators.joins import join_on, lookup_join
from tillbook.operators.unions import union_by_name

DISCOVERED_KIND = "identifier"
PII_KINDS = (*SEED_PATTERNS, DISCOVERED_KIND)

# The version tells apart different texts under one id.
TEXT_KEY = ("doc_id", "version")

# A context is made of words and single marks, within so many characters of the candidate.
CONTEXT_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"
CONTEXT_CHARACTERS = 64


def _regex_matches(kind: str, form: IdentifierPattern) -> Column:
    """The matches of a form in `text`, each with the characters that it advances over."""
    text = col("text")

    def described(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, number: struct(
                lit(kind).alias("kind"),
                number.alias("number"),
                (length(gaps[number]) + length(match)).alias("advance"),
                match.alias("instance"),
                form.is_valid(match).alias("is_valid"),
                right(gaps[number], lit(context)).alias("before"),
                left(gaps[number + 1], lit(context)).alias("after"),
            ),
        )

    def if_any(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, form.pattern))
        return bind(fill_null_array(gaps), lambda bound: described(matches, bound))

    context = CONTEXT_CHARACTERS if kind == DISCOVERED_KIND else 0
    return bind(extract_matches(text, form), if_any)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Each valid match and each candidate, with its `start` and `end` in code points."""
    forms = SEED_PATTERNS | {DISCOVERED_KIND: CANDIDATE_PATTERN}
    matches = inline(
        concat(*(_regex_matches(kind, form) for kind, form in forms.items()))
    )
    so_far = Window.partitionBy(*TEXT_KEY, "kind").orderBy("number")
    return (
        texts.filter(col("text").rlike(REQUIRED_CHAR_PATTERN))
        .select(*TEXT_KEY, matches)
        .distinct()
        .withColumn("end", F.sum("advance").over(so_far))
        .filter("is_valid")
        .withColumn("start", col("end") - length("instance"))
        .drop("number", "advance", "is_valid")
    )


def _context_patterns() -> Column:
    """A candidate's patterns, in which `<>` stands for it. Missing context gives no pattern."""

    def tokens(side: str) -> Column:
        return regexp_extract_all(lower(side), lit(CONTEXT_TOKEN_PATTERN), 0)

    def around(before: Column, after: Column) -> Column:
        far, near = (concat(try_element_at(before, lit(-n)), lit(" ")) for n in (2, 1))
        slot = lit("<>")
        following = concat(lit(" "), get(after, 0))
        return array(
            concat(far, near, slot),
            concat(near, slot),
            concat(near, slot, following),
            concat(slot, following),
            concat(lit("<"), token_shape(col("instance")), lit(">")),
        )

    both = struct(tokens("before").alias("before"), tokens("after").alias("after"))
    return array_compact(bind(both, lambda sides: around(sides.before, sides.after)))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop the discovered spans that overlap a span of a known form."""
    is_known = col("kind") != DISCOVERED_KIND
    by_text = Window.partitionBy(*TEXT_KEY)
    reached = F.max(when(is_known, col("end"))).over(by_text.orderBy("start"))
    upcoming = F.min(when(is_known, col("start"))).over(by_text.orderBy(desc("start")))
    overlaps = fill_null((reached > col("start")) | (upcoming < col("end")), False)
    return spans.withColumn("stays", is_known | ~overlaps).filter("stays")


@keeps_only_its_result
def _collect_spans_by_text(
    texts: DataFrame, bootstrap: BootstrapConfig, given: DataFrame | None
) -> DataFrame:
    mentions = stored(_extract_mentions(texts))
    candidates = mentions.filter(col("kind") == DISCOVERED_KIND)
    edges = candidates.select("instance", explode(_context_patterns()).alias("pattern"))
    edges = stored(
        edges.distinct().withColumn("undecided", fails_only_checksum(col("instance")))
    )
    seeds = candidates.select("instance").filter(contains_seed(col("instance")))
    given = (
        seeds.limit(0) if given is None else stored(given.toDF("instance").distinct())
    )
    discovered = bootstrap.discover(
        edges.filter("NOT undecided").drop("undecided"),
        stored(union_by_name([seeds, given]).distinct()),
        edges.filter("undecided").join(given, "instance", "left_anti"),
    )
    discovered = union_by_name([discovered, given.withColumn("confidence", lit(1.0))])

    known = mentions.filter(col("kind") != DISCOVERED_KIND).withColumn(
        "confidence", lit(1.0)
    )
    added = lookup_join(
        candidates, discovered, ["instance"], spread_by=[*TEXT_KEY, "start"]
    )
    span = struct("kind", "start", "end", "confidence", "pattern").alias("span")
    rank = array_position(lit(list(PII_KINDS)), col("kind"))
    in_order = sort_array(collect_list(struct(rank, span)))["span"]
    return (
        _drop_overlapping_spans(union_by_name([known, added]))
        .groupBy(*TEXT_KEY)
        .agg(in_order.alias("pii"))
    )


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    *,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Every row of `docs`, with `pii`, the spans of personal data in its whole `text`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `confidence`. The
    kinds email, ip, card and phone are valid matches of their forms, with confidence 1; they may
    overlap each other. The kind `identifier` is discovered, overlaps nothing, and names the
    `pattern` that gave it away somewhere in the corpus. Spans are listed by kind, then by start.

    `seeds` is a one-column table of further identifiers that are known to be personal, such as some
    customer numbers. They are reported as `identifier` with confidence 1, and lead to others.

    A null or empty text has no spans. Repeated rows and rows without an id each get the spans of
    their text, and add no evidence. An existing `pii` is replaced; other columns are kept. An
    empty table gives an empty table.
    """
    docs, key = docs.drop("pii"), ["doc_id", xxhash64("text").alias("version")]
    spans = _collect_spans_by_text(docs.select(*key, "text"), bootstrap, seeds)
    # Numbered columns can't clash, and those that the caller drops never reach the join.
    numbered = [f"column_{number}" for number in range(len(docs.columns))]
    keyed = docs.select("*", *key).toDF(*numbered, *TEXT_KEY)
    joined = join_on(keyed, spans, TEXT_KEY, "left", null_safe=True)
    return joined.select(*numbered, fill_null_array("pii")).toDF(*docs.columns, "pii")
