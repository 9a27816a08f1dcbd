"""DuckDB SQL equivalent of the expense load, returning each line's outcome."""

from tillbook.sources.feeds_sql import DAY, AMOUNT_PATTERN, TIME_OF_DAY_PATTERN

SAME_EXPENSE_CONDITION = """o.expense_datetime = e.expense_datetime
    AND lower(rtrim(o.type, ' ')) = lower(rtrim(e.type, ' '))
    AND lower(rtrim(o.description, ' ')) = lower(rtrim(e.description, ' '))"""

ADD_EXPENSES = f"""
WITH lines AS (
    SELECT *, string_split(line_text, chr(9)) AS f FROM upload_lines WHERE file_kind = 'expense'
),
entries AS (
    SELECT line_id, loaded_at, f[1] AS source_name, try_cast(f[2] AS TIMESTAMP) AS expense_datetime,
        nullif(f[3], '') AS type, nullif(f[4], '') AS description,
        try_cast(f[5] AS DECIMAL(13, 2)) AS total, f[3] = 'Salary' AND total < -4000 AS over_limit
    FROM lines
    WHERE len(f) = 5 AND f[1] <> '' AND regexp_full_match(f[2], '{DAY} {TIME_OF_DAY_PATTERN}')
        AND expense_datetime IS NOT NULL AND regexp_full_match(f[5], {AMOUNT_PATTERN})
)
SELECT line_id, CASE
        WHEN e.total IS NULL THEN 'malformed'
        WHEN e.over_limit THEN 'salary_limit'
        WHEN EXISTS (FROM expenses o WHERE {SAME_EXPENSE_CONDITION}) OR EXISTS (
            FROM entries o WHERE {SAME_EXPENSE_CONDITION} AND NOT o.over_limit
                AND (o.loaded_at, o.line_id) < (e.loaded_at, e.line_id)
        ) THEN 'duplicate'
        ELSE 'inserted' END AS outcome,
    source_name, expense_datetime, type, description, total
FROM lines LEFT JOIN entries e USING (line_id)
"""
