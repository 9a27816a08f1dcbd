"""DuckDB queries for the parts of the corpus jobs that can be expressed in SQL."""

TEXT_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS text
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE text IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, text) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_LEAKS = r"""
WITH texts AS (
    SELECT DISTINCT is_item, id, text,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, hash(text) AS version, len(words) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id, version ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM placed
), widths AS (
    SELECT DISTINCT least(size, 5) AS width FROM placed WHERE is_item
), shingles AS (
    SELECT DISTINCT is_item, id, version, array_to_string(ahead[:width], ' ') AS shingle
    FROM windows, widths WHERE len(ahead) >= width AND (NOT is_item OR width = least(size, 5))
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS item_shingles FROM shingles WHERE is_item
)
SELECT docs.id AS doc_id, items.id AS item_id, count(DISTINCT shingle) AS shared_shingles,
       item_shingles, shared_shingles / item_shingles AS containment
FROM items JOIN shingles docs USING (shingle) WHERE NOT docs.is_item
GROUP BY docs.id, items.id, items.version, item_shingles
HAVING 5 * shared_shingles >= 4 * item_shingles
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, array_to_string(words[place:place + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM pieces), range(1, 6) sizes(size)
    WHERE place + size - 1 <= len(words) GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT c.lang, c.phrase, c.f AS a, one.f AS l, other.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM counts) c
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    JOIN counts one ON one.lang = c.lang AND one.phrase = array_to_string(words[:k], ' ')
    JOIN counts other ON other.lang = c.lang AND other.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts ANTI JOIN counts longer
    ON longer.lang = cuts.lang AND longer.f >= a AND longer.phrase <> cuts.phrase
    AND contains(' ' || longer.phrase || ' ', ' ' || cuts.phrase || ' ')
QUALIFY rank <= 2000
"""
