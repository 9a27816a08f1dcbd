"""Order feed reports in DuckDB SQL."""

from tillbook.sources.feeds_sql import ORDERS_CTE, feed_time, xml_text


def xml_amount_sql(tag: str) -> str:
    return f"coalesce({xml_text(xml_text('item', tag), 'Amount')}, '0')::DECIMAL(13, 2)"


ORDER_FEED_SUMMARY = f"""
WITH {ORDERS_CTE}
SELECT order_status, fulfillment_channel, count(*) AS order_count,
    coalesce(sum(units), 0)::BIGINT AS unit_count
FROM last_orders LEFT JOIN order_units USING (order_id)
WHERE purchased_at >= TIMESTAMP '2025-06-23' GROUP BY ALL
"""

ORDER_ITEM_LINES = f"""
WITH {ORDERS_CTE}
SELECT order_id, item_pos, order_status, purchased_at,
    {xml_text("item", "OrderItemId")} AS order_item_id, {xml_text("item", "SellerSKU")} AS sku,
    {xml_text("item", "ASIN")} AS asin, {xml_text("item", "Title")} AS title,
    coalesce({xml_text("item", "QuantityOrdered")}::INT, 0) AS quantity_ordered,
    coalesce({xml_text("item", "QuantityShipped")}::INT, 0) AS quantity_shipped,
    {xml_amount_sql("ItemPrice")} AS item_price, {xml_amount_sql("ItemTax")} AS item_tax,
    {xml_amount_sql("ShippingPrice")} AS shipping_price, {xml_amount_sql("ShippingTax")} AS shipping_tax,
    {xml_amount_sql("ShippingDiscount")} AS shipping_discount,
    {xml_amount_sql("GiftWrapPrice")} AS gift_wrap_price, {xml_amount_sql("GiftWrapTax")} AS gift_wrap_tax,
    {xml_amount_sql("PromotionDiscount")} AS promotion_discount
FROM last_orders JOIN order_items USING (order_id)
"""

LOCALIZE_ORDER_TIMES = f"""
SELECT record_id,
    CASE WHEN purchase_date IS NULL THEN 'missing' WHEN purchased_utc IS NULL THEN 'unreadable'
        ELSE 'ok' END AS status,
    purchased_utc, timezone('America/New_York', timezone('UTC', purchased_utc)) AS purchased_local,
    strftime(purchased_local, '%Y-%m-%d %H:%M:%S ')
        || if(purchased_utc - purchased_local = INTERVAL 4 HOUR, 'EDT', 'EST') AS purchased_text
FROM (
    SELECT DISTINCT record_id, purchase_date, {feed_time("purchase_date")} AS purchased_utc
    FROM order_feed
)
"""
