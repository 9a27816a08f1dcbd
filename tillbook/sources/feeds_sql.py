"""DuckDB SQL reference queries for parsing the feeds and uploaded files.

Each `*_sql` module is a reference implementation of its sibling module, written for clarity
rather than performance. The tests compare the two. Constants that end in `_CTE` are lists of common
table expressions for other statements to build on.
"""

AMOUNT_PATTERN = r"'-?[0-9]{1,11}(\.[0-9]{1,2})?'"
DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def feed_time(column: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({column}, '{DAY}T{TIME_OF_DAY_PATTERN}(\.[0-9]+)?Z')
        THEN try_cast(left({column}, 19) AS TIMESTAMP) END)"""


PAGES_CTE = f"""
pages AS (
    SELECT DISTINCT ON (page_id) * FROM financial_feed
    QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY group_id)
),
headers AS (
    SELECT *, {feed_time("group_start")} AS started, count(*) OVER pull AS page_count
    FROM pages WINDOW pull AS (PARTITION BY group_id)
    QUALIFY page_id = min(page_id) OVER pull
),
order_events AS (
    SELECT page_id, group_id, event_list, unnest(events) AS e,
        generate_subscripts(events, 1)::INT - 1 AS event_pos
    FROM (
        SELECT page_id, group_id, 'shipment_events' AS event_list, shipment_events AS events
        FROM pages
        UNION ALL SELECT page_id, group_id, 'refund_events', refund_events FROM pages
        UNION ALL SELECT page_id, group_id, 'chargeback_events', chargeback_events FROM pages
    )
),
items AS (
    SELECT page_id, event_list, event_pos, generate_subscripts(e.item_list, 1)::INT - 1 AS item_pos,
        group_id, e.order_id, e.marketplace_name, e.posted_date, unnest(e.item_list) AS i
    FROM order_events
),
entries AS (
    SELECT *, 'charge' AS kind, unnest(i.charges) AS c FROM items
    UNION ALL SELECT *, 'fee', unnest(i.fees) FROM items
    UNION ALL SELECT *, 'promotion', unnest(i.promotions) FROM items
    UNION ALL SELECT *, 'withheld', unnest(i.taxes_withheld) FROM items
),
adjustments AS (
    SELECT page_id, group_id, unnest(adjustment_events) AS e,
        generate_subscripts(adjustment_events, 1) AS event_pos
    FROM pages
),
adjusted_items AS (
    SELECT *, unnest(e.item_list) AS i, generate_subscripts(e.item_list, 1) AS item_pos
    FROM adjustments
),
service_fees AS (
    SELECT group_id, unnest(e.fees) AS c
    FROM (SELECT group_id, unnest(service_fee_events) AS e FROM pages)
),
ads AS (
    SELECT page_id, group_id, unnest(ad_payment_events) AS e,
        generate_subscripts(ad_payment_events, 1) AS event_pos
    FROM pages
),
currencies AS (
    SELECT group_id, count(code)::INT AS currency_count,
        string_agg(code, ',' ORDER BY code) AS currencies
    FROM (
        SELECT group_id, unnest([beginning_balance.currency, original_total.currency]) AS code
        FROM pages
        UNION SELECT group_id, c.currency FROM entries
        UNION SELECT group_id, e.adjustment_amount.currency FROM adjustments
        UNION SELECT group_id, unnest([i.per_unit_amount.currency, i.total_amount.currency])
        FROM adjusted_items
        UNION SELECT group_id, c.currency FROM service_fees
        UNION SELECT group_id,
            unnest([e.base_value.currency, e.tax_value.currency, e.transaction_value.currency])
        FROM ads
    )
    GROUP BY group_id
)"""

STOCK_POLLS_CTE = f"""
polls AS (
    SELECT DISTINCT seller_sku AS sku, polled_at, record_id, asin,
        in_stock_supply_quantity AS quantity_instock, total_supply_quantity AS quantity_total,
        in_stock_supply_quantity > 0 OR total_supply_quantity > 0 AS stocked,
        coalesce(
            CASE WHEN earliest_availability.timepoint_type = 'DateTime'
                THEN {feed_time("earliest_availability.date_time")} END,
            polled_at
        )::DATE AS instock_date
    FROM inventory_feed
    WHERE length(seller_sku) BETWEEN 1 AND 20
        AND in_stock_supply_quantity >= 0 AND total_supply_quantity >= 0
)"""

INBOUND_ITEMS_CTE = """
documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(item_data) THEN item_data END AS document
    FROM inbound_feed
),
members AS (
    SELECT record_id, unnest(list) AS item, generate_subscripts(list, 1)::INT - 1 AS item_pos
    FROM (
        SELECT record_id, CASE json_type(document, '$.member')
            WHEN 'ARRAY' THEN json_extract(document, '$.member[*]')
            WHEN 'OBJECT' THEN [json_extract(document, '$.member')] END AS list
        FROM documents
    )
),
wrongly_typed AS (
    SELECT record_id FROM members
    WHERE json_type(item) <> 'OBJECT' OR json_type(item, '$.SellerSKU') NOT IN ('VARCHAR', 'NULL')
    UNION
    SELECT record_id FROM (
        SELECT record_id, unnest(json_extract(
            item, ['$.QuantityShipped', '$.QuantityInCase', '$.QuantityReceived'])) AS quantity
        FROM members
    )
    WHERE json_type(quantity) <> 'NULL' AND (json_type(quantity) NOT IN ('BIGINT', 'UBIGINT')
        OR try_cast(quantity::VARCHAR AS INT) IS NULL)
),
records AS (
    SELECT *, CASE
        WHEN item_data IS NULL THEN 'none'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT'
            OR json_type(document, '$.member') NOT IN ('ARRAY', 'OBJECT', 'NULL')
            OR record_id IN (FROM wrongly_typed) THEN 'unreadable'
        WHEN json_type(document, '$.member') = 'OBJECT' THEN 'single'
        WHEN json_array_length(document, '$.member') > 0 THEN 'list'
        ELSE 'none' END AS shape
    FROM documents
),
inbound_items AS (
    SELECT record_id, item_pos, item ->> 'SellerSKU' AS sku,
        try_cast(item ->> 'QuantityShipped' AS INT) AS quantity_shipped,
        try_cast(item ->> 'QuantityInCase' AS INT) AS quantity_in_case,
        try_cast(item ->> 'QuantityReceived' AS INT) AS quantity_received
    FROM members JOIN records USING (record_id) WHERE shape <> 'unreadable'
)"""


def xml_text(xml: str, tag: str) -> str:
    """Return SQL that extracts an element's text. It uses a regex, so only simple XML works."""
    text = f"regexp_extract({xml}, '(?s)<{tag}>(.*?)</{tag}>', 1)"
    for entity, character in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("amp", "&")):
        text = f"replace({text}, '&{entity};', '{character}')"
    return f"nullif(trim({text}), '')"


ORDERS_CTE = f"""
last_orders AS (
    SELECT *, {feed_time("purchase_date")} AS purchased_at,
        regexp_full_match(items_xml, '(?s)<OrderItems/>|<OrderItems>.*</OrderItems>') AS readable
    FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY polled_at DESC, record_id DESC) = 1
),
order_items AS (
    SELECT order_id, unnest(list) AS item, generate_subscripts(list, 1)::INT - 1 AS item_pos
    FROM (
        SELECT order_id, regexp_extract_all(items_xml, '(?s)<OrderItem>.*?</OrderItem>') AS list
        FROM last_orders WHERE readable
    )
),
order_units AS (
    SELECT order_id, sum({xml_text("item", "QuantityOrdered")}::INT)::BIGINT AS units
    FROM order_items GROUP BY order_id
)"""

UPLOAD_FIELDS_CTE = rf"""
catalog_fields AS (
    SELECT *, contains(line_text, 'sku') AS skipped, string_split(rtrim(replace(replace(
            regexp_replace(line_text, '(?s)^"(.*)"$', '\1'), ',,', ',"",'), '","', chr(10)),
            chr(10)), chr(10)) AS f,
        NOT skipped AND len(f) IN (4, 6) AS usable
    FROM upload_lines WHERE file_kind = 'catalog'
),
cost_fields AS (
    SELECT *, contains(line_text, 'sku') OR contains(line_text, 'SKU') AS skipped,
        string_split(rtrim(regexp_replace(line_text, '\r$', ''), ','), ',') AS f,
        NOT skipped AND len(f) IN (2, 3) AND regexp_full_match(f[2], {AMOUNT_PATTERN}) AND (
            len(f) = 2 OR regexp_full_match(f[3], '{DAY}') AND try_cast(f[3] AS DATE) IS NOT NULL
        ) AS usable
    FROM upload_lines WHERE file_kind = 'cost'
)"""
