"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Each word starts as an array of byte tokens, and a fold (`F.aggregate`) merges the lowest-ranked
adjacent pair until no merges remain. Frequent words are encoded once into a size-bounded
dictionary; rare words are encoded inline. Texts are therefore never shuffled, and no token ids are
computed in Python. Arrow is only used to pre-count words and to concatenate bytes when decoding.

Spark map lookups are linear scans, so the lookup tables here are hash tables: arrays of small maps
indexed by a hash of the key. For all but the most frequent words, the dictionary uses serialized
strings instead of maps. These are slower to search but use less than half the memory, and are
still much faster than encoding the word again.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    array_sort,
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    split,
    substring_index,
    transform,
    when,
)

from tillbook.functions.columns import fill_null
from tillbook.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    preaggregate_counts,
    iter_text_slices,
)
from tillbook.llm.expressions import bind, expand_struct
from tillbook.llm.unicode_classes import to_jvm_pattern
from tillbook.llm.vocabulary import Vocabulary
from tillbook.llm.workspace import stored

# A rank and a position in a word are packed into one integer; the position uses this many low bits.
PLACE_BITS = 31

# For short words, the position field also stores the token id, in this many low bits.
TOKEN_BITS = 24

# Sentinel that compares greater than any packed rank.
NO_MERGE = 1 << 62

# Hash multiplier: odd, and large enough to spread the many low-id pairs across slots.
SLOT_FACTOR = 1021

WORDS_PER_SLOT = 4
STEPS_PER_PASS = 512
LONG_WORD_TOKENS = 64

# A dictionary of this many words uses about 40 MB per task.
DICTIONARY_WORDS = 1_000_000
MAX_DICTIONARY_WORD_BYTES = 32

# Maximum number of dictionary words stored in maps. The rest are serialized with these delimiters.
COMMON_WORDS = 60_000
WORD_START, WORD_END = "\x1e", "\x1f"

# Word counts are binned on a log scale, with this many levels per doubling.
COUNT_STEPS = 4

DECODED_ROWS = 256


def _hash_slot(word: Column, slots: int) -> Column:
    return pmod(F.hash(word), lit(slots))


def _iter_merge_ranks(vocabulary: Vocabulary) -> Iterator[tuple[int, int, int]]:
    """Yield (left, right, rank) for each mergeable token pair."""
    ranks = vocabulary.ranks()
    for piece, rank in ranks.items():
        for split_at in range(1, len(piece)):
            left = ranks.get(piece[:split_at], rank)
            right = ranks.get(piece[split_at:], rank)
            if left < rank and right < rank:
                yield left, right, rank


def _slot_mask(vocabulary: Vocabulary) -> int:
    return (1 << len(vocabulary.pieces).bit_length()) - 1


def _build_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build a lookup table of merge ranks, left-shifted to leave room for a position.

    A pair's slot and right id determine its left id, so the right id suffices as the map key. The
    table is a one-row relation because a literal would be printed in full in every query plan.
    """
    lefts, rights, ranks = np.fromiter(_iter_merge_ranks(vocabulary), (np.int64, 3)).T
    slots = (lefts * SLOT_FACTOR + rights) & _slot_mask(vocabulary)
    order = np.argsort(slots, kind="stable")
    sizes = np.bincount(slots, minlength=_slot_mask(vocabulary) + 1)
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    keys = rights[order].astype(np.int32)
    maps = pa.MapArray.from_arrays(offsets, keys, ranks[order] << PLACE_BITS)
    return spark.createDataFrame(
        pa.table({"maps": to_list_array(maps, [0, len(maps)])})
    ).scalar()


def _with_lookup_column(
    df: DataFrame,
    name: str,
    tables: Sequence[Column],
    build_expr: Callable[..., Column],
) -> DataFrame:
    """Add the column `build_expr(*tables)`, where `tables` are scalar subqueries.

    Subqueries aren't allowed inside higher-order functions, so they are projected into a column
    first. That column is referenced once, so Spark inlines it instead of copying it into every row.
    """
    fields = [f"table_{index}" for index in range(len(tables))]

    def bind_tables(struct: Column, *bound: Column) -> Column:
        if len(bound) == len(fields):
            return build_expr(*bound)
        return bind(
            struct[fields[len(bound)]], lambda table: bind_tables(struct, *bound, table)
        )

    tables_struct = F.struct(
        *(table.alias(field) for table, field in zip(tables, fields))
    )
    return df.withColumn(name, tables_struct).withColumn(
        name, bind(col(name), bind_tables)
    )


def _to_byte_tokens(word: Column, vocabulary: Vocabulary) -> Column:
    """Convert a word to an array of byte tokens, using Latin-1 to get one character per byte."""
    ranks = vocabulary.ranks()
    tokens = from_json(
        lit(str([ranks[bytes([byte])] for byte in range(256)])), "array<int>"
    )
    characters = split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
    return transform(characters, lambda character: tokens[F.ascii(character)])


def _rank(
    vocabulary: Vocabulary, rank_map: Column, left: Column, right: Column
) -> Column:
    """Look up the shifted rank of a token pair, or null if the pair is not mergeable."""
    return rank_map[(left * SLOT_FACTOR + right).bitwiseAND(_slot_mask(vocabulary))][
        right
    ]


def _rank_pairs(ids: Column, vocabulary: Vocabulary, rank_map: Column) -> Column:
    """Return the packed rank and position of the pair ending at each token, or null if no merge."""

    def pack_rank(right: Column, position: Column) -> Column:
        return _rank(vocabulary, rank_map, get(ids, position - 1), right).bitwiseOR(
            position
        )

    return transform(ids, pack_rank)


def _unpack_token(pair: Column) -> Column:
    return shiftright(pair, PLACE_BITS).cast("int")


def _unpack_position(pair: Column) -> Column:
    return pair.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")


def _merge_pair_once(ids: Column, pair: Column) -> Column:
    position = _unpack_position(pair)
    before = F.slice(ids, 1, position - 1)
    after = F.slice(ids, position + 2, F.size(ids))
    return flatten(array(before, array(_unpack_token(pair)), after))


def _merge_all_occurrences(ids: Column, pair: Column) -> Column:
    """Merge every occurrence of `pair` from left to right, using string replacement on the ids."""

    def serialize(tokens: Column) -> Column:
        return concat(
            lit(" "), array_join(tokens.cast("array<string>"), "  "), lit(" ")
        )

    pair_ids = F.slice(ids, _unpack_position(pair), 2)
    merged_ids = array(_unpack_token(pair))
    text = replace(serialize(ids), serialize(pair_ids), serialize(merged_ids))
    return array_remove(split(text, " "), "").cast("array<int>")


def _find_local_min_pairs(pairs: Column, reach: int) -> Column:
    """Return the minimum pair per block of `reach` positions, or null if a neighbour's is lower.

    No token is longer than a block, so any merge that consumed one of the pair's tokens first
    would have to start from a lower-ranked pair at most one block away.
    """

    def mask_non_minima(block_minima: Column) -> Column:
        def keep_if_local_min(pair: Column, block: Column) -> Column:
            neighbours = (get(block_minima, block + offset) for offset in (-1, 1))
            return when(pair == least(pair, *neighbours), pair)

        return transform(block_minima, keep_if_local_min)

    starts = sequence(lit(1), F.size(pairs), lit(reach))
    minima = transform(starts, lambda start: array_min(F.slice(pairs, start, reach)))
    return bind(minima, mask_non_minima)


def _merge_block_pairs(ids: Column, block_pairs: Column, reach: int) -> Column:
    """Merge each block's selected pair. A pair's left token may be in the previous block."""

    def merge_block(pair: Column, block: Column) -> Column:
        start = block * reach
        overlap = (
            _unpack_position(get(block_pairs, block + 1))
            .eqNullSafe(start + reach)
            .cast("int")
        )
        tokens = F.slice(ids, start + 1, reach - overlap)
        position = _unpack_position(pair) - start
        before = F.slice(tokens, 1, greatest(position - 1, lit(0)))
        merged = concat(
            before, array(_unpack_token(pair)), F.slice(tokens, position + 2, reach)
        )
        return when(pair.isNull(), tokens).otherwise(merged)

    return flatten(transform(block_pairs, merge_block))


def _merge_in_bulk(ids: Column, pairs: Column, min_pair: Column, reach: int) -> Column:
    """Merge all local-minimum pairs or all occurrences of `min_pair`, whichever gives more merges.

    This keeps the number of steps nearly independent of word length, both for varied text and for
    runs of a single character.
    """
    match_count = F.size(
        F.filter(pairs, lambda pair: pair.bitwiseXOR(min_pair) < 1 << PLACE_BITS)
    )

    def apply_merges(block_pairs: Column) -> Column:
        use_replace = match_count > F.size(array_compact(block_pairs))
        block_merged = _merge_block_pairs(ids, block_pairs, reach)
        return when(use_replace, _merge_all_occurrences(ids, min_pair)).otherwise(
            block_merged
        )

    return bind(_find_local_min_pairs(pairs, reach), apply_merges)


def _make_merge_state(ids: Column, done: bool) -> Column:
    return F.struct(ids.alias("ids"), lit(done).alias("done"))


def _merge_lowest_ranked(
    vocabulary: Vocabulary, rank_map: Column, ids: Column
) -> Column:
    ranked_pairs = _rank_pairs(ids, vocabulary, rank_map)
    reach = max(map(len, vocabulary.pieces))

    def step(min_pair: Column) -> Column:
        bulk_merged = bind(
            ranked_pairs, lambda pairs: _merge_in_bulk(ids, pairs, min_pair, reach)
        )
        merged = when(F.size(ids) > LONG_WORD_TOKENS, bulk_merged).otherwise(
            _merge_pair_once(ids, min_pair)
        )
        return when(min_pair.isNull(), _make_merge_state(ids, True)).otherwise(
            _make_merge_state(merged, False)
        )

    return bind(array_min(ranked_pairs), step)


def _encode_long_word(word: Column, vocabulary: Vocabulary, rank_map: Column) -> Column:
    """Encode a word of any length. Its byte length is an upper bound on the number of merges.

    `F.aggregate` can't exit early and copies its state at every step. Steps are therefore grouped
    into passes, so a very long word skips entire passes once it is fully merged.
    """

    def iterate(
        count: Column, initial: Column, step: Callable[[Column], Column]
    ) -> Column:
        steps = sequence(lit(1), count.cast("int"))
        return aggregate(
            steps, initial, lambda acc, _: when(acc.done, acc).otherwise(step(acc))
        )

    def run_pass(initial: Column) -> Column:
        num_steps = least(size, lit(STEPS_PER_PASS))
        return iterate(num_steps, initial, lambda state: bind(state.ids, merge_lowest))

    size = octet_length(word)
    merge_lowest = partial(_merge_lowest_ranked, vocabulary, rank_map)
    initial_state = _make_merge_state(_to_byte_tokens(word, vocabulary), False)
    return iterate(ceil(size / STEPS_PER_PASS), initial_state, run_pass).ids


def _encode_short_word(
    word: Column, vocabulary: Vocabulary, rank_map: Column
) -> Column:
    """Encode a word of at most `LONG_WORD_TOKENS` bytes.

    Each token is packed with its position and the rank of the pair ending at it, so a merge only
    looks up the two pairs it changes. Both ends are padded with a sentinel id that never merges.
    """
    token_mask = (1 << TOKEN_BITS) - 1
    position_mask = (1 << PLACE_BITS) - (1 << TOKEN_BITS)
    rank = partial(_rank, vocabulary, rank_map)
    sentinel = array(lit(vocabulary.end_of_document))

    def pack(left: Column, right: Column, position: Column) -> Column:
        return coalesce(rank(left, right), lit(NO_MERGE)).bitwiseOR(
            position.bitwiseOR(right)
        )

    def get_token(item: Column) -> Column:
        return item.bitwiseAND(token_mask).cast("int")

    def pack_all(ids: Column) -> Column:
        return transform(
            ids,
            lambda right, idx: pack(
                get(ids, idx - 1), right, shiftleft(idx, TOKEN_BITS)
            ),
        )

    def merge_at(items: Column, pair: Column, idx: Column) -> Column:
        merged_token = _unpack_token(pair)
        next_item = get(items, idx)
        updated = array(
            pack(
                get_token(get(items, idx - 3)),
                merged_token,
                pair.bitwiseAND(position_mask),
            ),
            pack(
                merged_token, get_token(next_item), next_item.bitwiseAND(position_mask)
            ),
        )
        return flatten(
            array(F.slice(items, 1, idx - 2), updated, F.slice(items, idx + 2, size))
        )

    def step(items: Column, _: Column) -> Column:
        def merge(pair: Column) -> Column:
            idx = array_position(items, pair).cast("int")
            return when(
                pair < NO_MERGE, bind(idx, partial(merge_at, items, pair))
            ).otherwise(items)

        return bind(array_min(items), merge)

    def unpack_all(items: Column) -> Column:
        return transform(F.slice(items, 2, F.size(items) - 2), get_token)

    size = octet_length(word)
    initial = bind(
        flatten(array(sentinel, _to_byte_tokens(word, vocabulary), sentinel)), pack_all
    )
    return aggregate(array_repeat(lit(0), size - 1), initial, step, unpack_all)


def _encode_word(word: Column, vocabulary: Vocabulary, rank_map: Column) -> Column:
    """Encode a single word as an array of token ids."""
    short_ids, long_ids = (
        encoder(word, vocabulary, rank_map)
        for encoder in (_encode_short_word, _encode_long_word)
    )
    return when(octet_length(word) <= LONG_WORD_TOKENS, short_ids).otherwise(long_ids)


def _pretokenize(text: Column, vocabulary: Vocabulary) -> Column:
    return regexp_extract_all(text, lit(to_jvm_pattern(vocabulary.pattern)), 0)


def _count_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts before each space that follows a visible character, and count the chunks."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            texts = batch["text"][row_slice].to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
            is_boundary[sizes_to_offsets(np.array([len(text) for text in texts]))] = (
                True
            )
            offsets = np.flatnonzero(is_boundary).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
            counts = pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, buffers
            ).value_counts()
            yield pa.record_batch(counts.flatten(), ["stretch", "count"])


def _count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the corpus-wide `count` of each `word` short enough for the dictionary.

    The pretokenizer regex is slow, so each task runs it only on its distinct space-delimited
    chunks. Words spanning a chunk boundary are miscounted, which only affects whether they are
    included in the dictionary.
    """
    chunk_counts = docs.select(
        fill_null("text", "").cast("binary").alias("text")
    ).mapInArrow(
        lambda batches: preaggregate_counts(_count_text_chunks(batches)),
        "stretch binary, count bigint",
    )
    words = _pretokenize(col("stretch").cast("string"), vocabulary)
    return (
        chunk_counts.select(explode(words).alias("word"), "count")
        .filter(octet_length("word") <= MAX_DICTIONARY_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _get_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, most: int
) -> list[tuple[DataFrame, int]]:
    """Return up to `most` of the most frequent words that occur at least twice.

    The result has two tiers, the common words and the rest, each paired with its hash slot count.
    """
    word_levels = stored(
        _count_words(docs, vocabulary)
        .select("word", ceil(log2("count") * COUNT_STEPS).alias("level"))
        .filter(col("level") > 0)
    )
    # Safe to collect: a few hundred levels cover every 64-bit count.
    level_counts = dict(
        sorted(word_levels.groupBy("level").count().collect(), reverse=True)
    )
    cumulative = dict(zip(level_counts, accumulate(level_counts.values())))
    common_levels = [
        level for level in level_counts if cumulative[level] <= min(most, COMMON_WORDS)
    ]
    other_levels = [
        level for level in level_counts if COMMON_WORDS < cumulative[level] <= most
    ]

    def select_tier(levels: list[int]) -> tuple[DataFrame, int]:
        slots = sum(level_counts[level] for level in levels) // WORDS_PER_SLOT + 1
        return word_levels.filter(col("level").isin(*levels)), slots

    return [select_tier(common_levels), select_tier(other_levels)]


def _dictionary(
    words: DataFrame,
    slots: int,
    vocabulary: Vocabulary,
    rank_map: Column,
    contents: Callable[[Column], Column],
) -> Column:
    """Build a hash table from words to token ids. Each slot stores `contents(entries)`."""
    spark, word = words.sparkSession, col("word")
    hashed = words.select(word, _hash_slot(word, slots).cast("bigint").alias("id"))
    hashed = hashed.repartition(spark.sparkContext.defaultParallelism, "id")
    encoded = _with_lookup_column(
        hashed, "ids", [rank_map], partial(_encode_word, word, vocabulary)
    )
    entries = collect_list(F.struct("word", "ids"))
    occupied_slots = encoded.groupBy("id").agg(contents(entries).alias("held"))
    all_slots = stored(spark.range(slots).join(occupied_slots, "id", "left"))
    slot_list = collect_list(F.struct("id", "held"))
    sorted_slots = array_sort(slot_list, lambda a, b: (a.id - b.id).cast("int"))
    return all_slots.agg(sorted_slots.held).scalar()


def _serialize_entries(entries: Column) -> Column:
    """Serialize entries as delimited words followed by their ids. Skip words with a delimiter."""

    def serialize_entry(entry: Column) -> Column:
        ids = array_join(entry.ids.cast("array<string>"), ",")
        is_serializable = ~entry.word.rlike(f"[{WORD_START}{WORD_END}]")
        return when(
            is_serializable, concat(lit(WORD_START), entry.word, lit(WORD_END), ids)
        )

    return array_join(transform(entries, serialize_entry), "")


def _lookup_serialized_ids(serialized: Column, word: Column) -> Column:
    """Look up a word's ids in the output of `_serialize_entries`, or return null if absent."""

    def parse_ids(ids: Column) -> Column:
        is_found = (ids != "") & ~word.contains(WORD_END)
        return when(is_found, split(ids, ",").cast("array<int>"))

    # On a miss, the suffix is the whole string, which has nothing before its first delimiter.
    delimited_word = concat(lit(WORD_START), word, lit(WORD_END))
    suffix = call_function("substring_index", serialized, delimited_word, lit(-1))
    return bind(substring_index(suffix, WORD_START, 1), parse_ids)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, dictionary_words: int = DICTIONARY_WORDS
) -> DataFrame:
    """Tokenize the `text` column of `docs` into `token_ids`, without special tokens.

    `dictionary_words` limits the dictionary size and does not affect the ids. The vocabulary must
    come from BPE training, so that no token ranks before its constituent tokens.

    Null or empty text yields no tokens, and texts and words are never truncated. Rank ties merge
    leftmost first. Invalid UTF-8 bytes are read as U+FFFD. Rows are encoded independently,
    including duplicates and rows without an id. An existing `token_ids` column is overwritten;
    other columns are preserved. Empty input returns an empty DataFrame.
    """
    rank_map = _build_rank_map(docs.sparkSession, vocabulary)
    (common_words, map_slots), (other_words, text_slots) = _get_frequent_words(
        docs, vocabulary, dictionary_words
    )

    def encode_text(map_table: Column, text_table: Column, ranks: Column) -> Column:
        def lookup_or_encode(word: Column) -> Column:
            return coalesce(
                map_table[_hash_slot(word, map_slots)][word],
                _lookup_serialized_ids(text_table[_hash_slot(word, text_slots)], word),
                _encode_word(word, vocabulary, ranks),
            )

        return flatten(
            transform(_pretokenize(fill_null("text", ""), vocabulary), lookup_or_encode)
        )

    tables = [
        _dictionary(common_words, map_slots, vocabulary, rank_map, map_from_entries),
        _dictionary(other_words, text_slots, vocabulary, rank_map, _serialize_entries),
        rank_map,
    ]
    encoded_docs = _with_lookup_column(docs, "token_ids", tables, encode_text)
    return expand_struct(encoded_docs, F.struct("token_ids"))


def _concat_pieces(id_lists: pa.Array, pieces: pa.Array) -> pa.Array:
    """Concatenate the pieces for each list of ids. Unknown ids map to the last piece."""
    unk_id = len(pieces) - 1
    ids = (
        id_lists.flatten()
        .cast(pa.int32())
        .fill_null(unk_id)
        .to_numpy()
        .view("u4")
        .clip(0, unk_id)
    )
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    joined = pc.binary_join(to_list_array(pieces.take(ids), offsets), pa.scalar(b""))
    return pc.if_else(id_lists.is_valid(), joined, None)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Unknown and null ids are skipped; a null array returns null."""
    pieces = pa.array([*vocabulary.pieces, b""], pa.binary())

    @arrow_udf("binary")
    def concatenate(batch: pa.Array) -> pa.Array:
        chunks = (
            batch.slice(start, DECODED_ROWS)
            for start in range(0, len(batch), DECODED_ROWS)
        )
        return pa.concat_arrays([_concat_pieces(chunk, pieces) for chunk in chunks])

    return concatenate(token_ids)
