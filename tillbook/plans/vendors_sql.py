"""DuckDB SQL reference queries for the vendor reports, using pairwise name comparison."""

FOLDED_VENDOR = "lower(rtrim(vendor_name, ' '))"


def to_single_byte_sql(column: str) -> str:
    """Return SQL that encodes each character as one byte, using the name pair's `alphabet`.

    This is needed because DuckDB computes edit distance over bytes rather than characters.
    """
    codes = f"[chr(list_position(alphabet, letter)) FOR letter IN string_split({column}, '')]"
    return f"if({column} = '', '', array_to_string({codes}, ''))"


AUDIT_VENDOR_DIRECTORY = f"""
WITH names AS (
    SELECT {FOLDED_VENDOR} AS name, min(id) AS vendor_id, count(id) AS entry_count,
        count(sku) AS sku_count,
        count(id) FILTER (length(vendor_name) > 50 OR length(description) > 150) > 0 AS too_long
    FROM (FROM vendor_directory UNION ALL BY NAME SELECT sku, vendor_name FROM skus)
    WHERE vendor_name IS NOT NULL GROUP BY name
),
near AS (
    SELECT name, other, levenshtein({to_single_byte_sql("name")}, {to_single_byte_sql("other")}) AS edits
    FROM (
        SELECT a.name, b.name AS other,
            list_distinct(string_split(a.name || b.name, '')) AS alphabet
        FROM names a JOIN names b ON a.name <> b.name AND b.entry_count > 0
            AND abs(length(a.name) - length(b.name)) <= 2
    )
    WHERE edits <= 2
)
SELECT name, CASE entry_count WHEN 0 THEN 'missing' WHEN 1 THEN 'listed' ELSE 'repeated' END
        AS status,
    vendor_id, entry_count, sku_count, too_long, count(other) AS near_count,
    first(other ORDER BY edits, other) AS nearest_name, min(edits)::INT AS nearest_distance
FROM names LEFT JOIN near USING (name) GROUP BY ALL
"""

LINK_SKUS_TO_VENDORS = f"""
SELECT sku, s.vendor_name, CASE WHEN s.vendor_name IS NULL THEN 'none'
        WHEN e.vendor_name = s.vendor_name THEN 'exact' WHEN e.name = s.name THEN 'folded'
        WHEN e.id IS NOT NULL THEN 'suggested' ELSE 'unknown' END AS link,
    e.id AS vendor_id, e.vendor_name AS listed_name
FROM (SELECT sku, vendor_name, {FOLDED_VENDOR} AS name FROM skus) s
LEFT JOIN ({AUDIT_VENDOR_DIRECTORY}) a ON a.name = s.name
LEFT JOIN (SELECT *, {FOLDED_VENDOR} AS name FROM vendor_directory) e
    ON e.name = if(a.status = 'missing', a.nearest_name, s.name)
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY link, e.id) = 1
"""
