"""Default job parameters.

Times are fixed rather than read from the wall clock, so that job output is deterministic.
The CLI passes the current time instead.
"""

from datetime import datetime

REPORT_TIME = datetime(2025, 6, 30, 12)
BACKFILL_TIME = datetime(2025, 7, 20, 12)
BACKFILL_REQUESTS = (
    ("2025-07-03", "DAY"),
    ("2025-06-23", "WEEK"),
    ("2025-06-30", "MONTH"),
)
CATALOG_LOAD_TIME = datetime(2025, 8, 1)
CATALOG_LOAD_USER = "catalog_job"
USER = "tillbook"

TAX_YEAR = 2024
EXPENSE_MONTH = 6
SKU = "QX-7000-PRO"
SITE_ZONE = "America/New_York"

# Models are trained on data before their cutoff and evaluated on data after it.
FORECAST_CUTOFF = datetime(2025, 6, 2, 12)
REFUND_CUTOFF = datetime(2025, 3, 1)
REFUND_SCORING_END = datetime(2025, 5, 1)
EXPENSE_CUTOFF = datetime(2025, 1, 1)
