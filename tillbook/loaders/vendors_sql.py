"""DuckDB SQL for the initial load of the vendor list."""

from tillbook.plans.vendors_sql import FOLDED_VENDOR

LOAD_VENDOR_DIRECTORY = f"""
SELECT id, vendor_name, coalesce(fault, if(id = kept_id, 'inserted', 'repeated')) AS outcome,
    kept_id
FROM (
    SELECT *, min(id) FILTER (fault IS NULL) OVER (PARTITION BY {FOLDED_VENDOR}) AS kept_id
    FROM (
        SELECT *, CASE WHEN length(vendor_name) > 50 THEN 'name_too_long'
            WHEN length(description) > 150 THEN 'description_too_long' END AS fault
        FROM vendor_directory
    )
)
"""
