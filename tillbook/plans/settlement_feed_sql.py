"""DuckDB SQL equivalents of the settlement feed views."""

from tillbook.schemas import AMOUNTS
from tillbook.sources.feeds_sql import PAGES_CTE, feed_time

AMOUNT_CATEGORY = """CASE
    WHEN kind = 'charge' THEN CASE
        WHEN c.type = 'Principal' THEN 'product_charges'
        WHEN c.type = 'Tax' THEN 'product_charges_tax'
        WHEN c.type = 'ShippingCharge' THEN 'shipping_charges'
        WHEN c.type = 'ReturnShipping' AND event_list <> 'shipment_events' THEN 'shipping_charges'
        WHEN c.type = 'ShippingTax' THEN 'shipping_charges_tax'
        WHEN c.type = 'GiftWrap' THEN 'giftwrap_charges'
        WHEN c.type = 'GiftWrapTax' THEN 'giftwrap_charges_tax' END
    WHEN kind = 'fee' THEN CASE
        WHEN c.type = 'Commission' THEN 'selling_fees'
        WHEN c.type = 'RefundCommission' AND event_list <> 'shipment_events' THEN 'selling_fees'
        WHEN c.type LIKE 'FBA%' THEN 'fba_fees'
        WHEN c.type = 'ShippingChargeback' AND event_list <> 'shipment_events' THEN 'fba_fees' END
    WHEN kind = 'promotion' THEN 'promotional_rebates'
    WHEN event_list <> 'chargeback_events' THEN 'marketplace_facilitator_tax' END"""

PIVOTED_AMOUNTS = ", ".join(
    f"coalesce(sum(amount) FILTER (booked_as = '{name}'), 0) AS {name}"
    for name in AMOUNTS
)
SUMMED_AMOUNTS = ", ".join(
    f"coalesce(sum({name}), 0) AS {name}" for name in (*AMOUNTS, "total")
)

COMPRESSED_CTE = f"""{PAGES_CTE},
classified AS (
    SELECT page_id, event_list, event_pos, item_pos, group_id, order_id, i.seller_sku, i.quantity,
        marketplace_name, posted_date, {PIVOTED_AMOUNTS},
        coalesce(sum(amount) FILTER (booked_as IS NOT NULL), 0) AS total
    FROM items LEFT JOIN (
        SELECT page_id, event_list, event_pos, item_pos, c.amount, coalesce(
            {AMOUNT_CATEGORY},
            CASE kind WHEN 'charge' THEN 'product_charges' WHEN 'fee' THEN 'other_fees' END
        ) AS booked_as
        FROM entries
    ) USING (page_id, event_list, event_pos, item_pos)
    GROUP BY ALL
),
fed_events AS (
    SELECT group_id, order_id AS source_order_id, event_type, seller_sku AS sku,
        first({feed_time("posted_date")} ORDER BY list_rank, page_id, event_pos) AS posted_dt,
        first(marketplace_name ORDER BY list_rank, page_id, event_pos) AS marketplace,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, {SUMMED_AMOUNTS}
    FROM (
        SELECT *, if(event_list = 'shipment_events', 'Order', 'Refund') AS event_type,
            CASE event_list WHEN 'shipment_events' THEN 1 WHEN 'refund_events' THEN 2 ELSE 4 END
                AS list_rank
        FROM classified
        UNION ALL BY NAME
        SELECT page_id, event_pos, group_id, 'NO_ORDER' AS order_id, i.seller_sku, i.quantity,
            'Market.example' AS marketplace_name, e.posted_date, e.adjustment_type AS event_type,
            i.total_amount.amount AS other_fees, i.total_amount.amount AS total, 3 AS list_rank
        FROM adjusted_items
    )
    GROUP BY group_id, order_id, event_type, seller_sku
),
fed_expenses AS (
    SELECT group_id, expense_dt, type,
        coalesce(string_agg(invoice_id, ', ' ORDER BY page_id, event_pos), type) AS description,
        count(*) AS entry_count, coalesce(sum(amount), 0) AS total
    FROM (
        SELECT group_id, {feed_time("e.posted_date")} AS expense_dt, 'Advertising' AS type,
            e.transaction_value.amount, e.invoice_id, page_id, event_pos
        FROM ads
        UNION ALL BY NAME
        SELECT group_id, {feed_time("e.posted_date")} AS expense_dt, e.adjustment_type AS type,
            e.adjustment_amount.amount
        FROM adjustments WHERE coalesce(len(e.item_list), 0) = 0
        UNION ALL BY NAME
        SELECT group_id, started AS expense_dt, c.type, c.amount
        FROM service_fees JOIN headers USING (group_id)
    )
    GROUP BY group_id, expense_dt, type
)"""

SELECT_FEED_WINDOW = f"""
WITH {PAGES_CTE}
SELECT duration, group_id, window_start, window_end, started AS group_start, page_count
FROM headers JOIN (VALUES
    ('DAY', TIMESTAMP '2025-07-03', TIMESTAMP '2025-07-04'),
    ('WEEK', TIMESTAMP '2025-06-23', TIMESTAMP '2025-06-30'),
    ('MONTH', TIMESTAMP '2025-06-30', TIMESTAMP '2025-07-20 11:57:00')
) requests(duration, window_start, window_end) ON started >= window_start AND started < window_end
"""

CLASSIFY_FEED_ITEMS = f"""
WITH {COMPRESSED_CTE} SELECT * EXCLUDE (marketplace_name, posted_date) FROM classified
"""

FEE_TYPE_SUMMARY = f"""
WITH {PAGES_CTE}
SELECT event_list, kind, c.type, c.currency, {AMOUNT_CATEGORY} IS NOT NULL AS known,
    count(*) AS entry_count, count(DISTINCT group_id) AS group_count,
    coalesce(sum(c.amount), 0) AS amount
FROM entries WHERE kind IN ('charge', 'fee') GROUP BY ALL
"""

COMPRESS_SHIPMENT_EVENTS = f"WITH {COMPRESSED_CTE} FROM fed_events"

COMPRESS_EXPENSE_EVENTS = f"WITH {COMPRESSED_CTE} FROM fed_expenses"

MIXED_CURRENCY_GROUPS = f"""
WITH {PAGES_CTE}
SELECT group_id, original_total.currency AS header_currency, currency_count, m.currencies
FROM headers JOIN currencies m USING (group_id) WHERE currency_count > 1
"""

REJECT_DUPLICATE_EVENTS = f"""
WITH {COMPRESSED_CTE},
remaining AS (
    FROM financial_shipment_events WHERE feg_id NOT IN (
        SELECT id FROM financial_event_groups
        WHERE ext_financial_event_group_id IN (SELECT group_id FROM financial_feed)
    )
)
FROM (
    SELECT group_id, source_order_id, event_type, sku, posted_dt, total, CASE
        WHEN EXISTS (
            FROM remaining o WHERE o.posted_dt = e.posted_dt AND o.event_type = e.event_type
                AND o.source_order_id = e.source_order_id AND o.sku = e.sku
        ) THEN 'stored'
        WHEN EXISTS (
            FROM fed_events o WHERE o.posted_dt = e.posted_dt AND o.event_type = e.event_type
                AND o.source_order_id = e.source_order_id AND o.sku = e.sku
                AND o.group_id < e.group_id
        ) THEN 'feed' END AS reason
    FROM fed_events e
)
WHERE reason IS NOT NULL
"""
