"""DuckDB SQL equivalents of the SKU lookups and per-SKU reports."""

SKU_DETAILS = """
SELECT sku, description, vendor_name, vendor_description FROM skus
WHERE sku = 'QX-7000-PRO' AND vendor_name IS NOT NULL
"""

SKU_COST_HISTORY = (
    "SELECT sku, cost, start_date, end_date FROM sku_costs WHERE sku = 'QX-7000-PRO'"
)

SKU_ORDER_LINES = """
SELECT id, posted_dt AS order_datetime, sku, source_order_id, event_type AS type, quantity,
    product_charges AS product_sales, shipping_charges AS shipping_credits,
    giftwrap_charges AS gift_wrap_credits, promotional_rebates,
    (product_charges_tax + shipping_charges_tax + giftwrap_charges_tax)::DECIMAL(38, 2)
        AS sales_tax_collected,
    marketplace_facilitator_tax, 0::DECIMAL(13, 2) AS transaction_fees, other_fees AS other,
    selling_fees, fba_fees
FROM financial_shipment_events WHERE sku = 'QX-7000-PRO'
ORDER BY order_datetime NULLS FIRST, id
"""

UNKNOWN_SKUS = """
SELECT sku FROM skus
WHERE 'unknown' IN (lower(rtrim(vendor_name, ' ')), lower(rtrim(description, ' ')))
"""

FORMAT_SKU_REPORT = """
WITH cents AS (
    SELECT sku, sum(quantity)::BIGINT AS units, (100 * sum(product_charges))::BIGINT AS sales,
        (100 * sum(total))::BIGINT AS net
    FROM financial_shipment_events GROUP BY sku
),
rounded AS (
    SELECT *, (abs(net) + 50) // 100 AS dollars,
        coalesce((2000 * abs(net) + abs(sales)) // nullif(2 * abs(sales), 0), 0) AS permille
    FROM cents
)
SELECT sku, format('{:,}', units) AS units_text,
    format('{}${:,}.{:02d}', if(sales < 0, '-', ''), abs(sales) // 100, abs(sales) % 100)
        AS sales_text,
    format('{}${:,}', if(net < 0 AND dollars > 0, '-', ''), dollars) AS net_text,
    format('{}{:,}.{}%', if(sign(net) * sign(sales) < 0 AND permille > 0, '-', ''),
        permille // 10, permille % 10) AS kept_text,
    rpad(sku, 12, ' ') || lpad(units_text, 10, ' ') || lpad(sales_text, 16, ' ') AS text_line,
    '<td class="money">' || sales_text || '</td>' AS html_cell
FROM rounded
"""

LISTING_FAMILIES = """
WITH RECURSIVE listed AS (
    SELECT sku, nullif(active_source.sku_source_id, '') AS listing FROM skus
    UNION SELECT seller_sku, nullif(asin, '') FROM inventory_feed WHERE seller_sku IS NOT NULL
),
reached(sku, other) AS (
    SELECT sku, sku FROM listed
    UNION
    SELECT r.sku, b.sku
    FROM reached r JOIN listed a ON a.sku = r.other JOIN listed b ON b.listing = a.listing
)
SELECT sku, family, count(*) OVER (PARTITION BY family) AS family_size,
    coalesce(sum(sales) OVER (PARTITION BY family), 0) AS family_sales
FROM (SELECT sku, min(other) AS family FROM reached GROUP BY sku)
LEFT JOIN (
    SELECT sku, sum(product_charges) AS sales FROM financial_shipment_events GROUP BY sku
) USING (sku)
"""
