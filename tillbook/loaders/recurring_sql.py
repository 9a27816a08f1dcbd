"""DuckDB SQL equivalent of the recurring expense schedule."""

from tillbook.functions.ledger_sql import NORMALIZED_TYPE

SCHEDULE_RECURRING_EXPENSES = f"""
WITH payments AS (
    SELECT {NORMALIZED_TYPE} AS type, lower(rtrim(description, ' ')) AS description, id, total,
        expense_datetime, expense_datetime::DATE AS day
    FROM expenses
    WHERE day <= DATE '2025-06-30' AND total < 0 AND description IS NOT NULL
        AND {NORMALIZED_TYPE} IN ('salary', 'rent')
),
series AS (
    SELECT type, description, arg_max(total, (expense_datetime, id)) AS expected_total,
        list_sort(list(DISTINCT day)) AS days
    FROM payments GROUP BY ALL HAVING len(days) >= 3
),
rhythms AS (
    FROM series, (VALUES ('DAILY', 1, INTERVAL 1 DAY), ('WEEKLY', 7, INTERVAL 7 DAYS),
        ('MONTHLY', 30, INTERVAL 1 MONTH), ('YEARLY', 365, INTERVAL 1 YEAR)
    ) periods(frequency, usual, step)
    QUALIFY row_number() OVER (PARTITION BY type, description ORDER BY abs(usual
        - list_sort([days[n + 1] - days[n] FOR n IN range(1, len(days))])[len(days) // 2]), usual
    ) = 1
),
dates AS (
    SELECT *, (days[1] + n * step)::DATE AS due_date, (days[1] + (n + 1) * step)::DATE AS next_date
    FROM (SELECT *, unnest(range((DATE '2025-07-31' - days[1]) // usual + 2)) AS n FROM rhythms)
    WHERE due_date <= DATE '2025-07-31'
)
SELECT d.type, d.description, due_date, frequency, count(p.id) AS payment_count,
    CASE WHEN payment_count > 0 THEN 'paid' WHEN next_date <= DATE '2025-06-30' THEN 'missed'
        ELSE 'due' END AS status,
    expected_total
FROM dates d LEFT JOIN payments p
    ON p.type = d.type AND p.description = d.description AND day >= due_date AND day < next_date
GROUP BY d.type, d.description, due_date, next_date, frequency, expected_total
"""
