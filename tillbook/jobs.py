"""Registry of all jobs, grouped by type. Each takes a SparkSession and a table source."""

from tillbook.loaders import (
    catalog,
    financial,
    opening,
    placeholders,
    recurring,
    refresh,
)
from tillbook.loaders import costs as cost_loader
from tillbook.loaders import expenses as expense_loader
from tillbook.loaders import inbound as inbound_loader
from tillbook.loaders import inventory as inventory_loader
from tillbook.loaders import vendors as vendor_loader
from tillbook.models import demand, expense_types, refunds, unit_costs
from tillbook.plans import (
    buying,
    costs,
    estimates,
    events,
    expenses,
    inbound,
    inventory,
    orders,
    profit,
    quality,
    receivables,
    reconciliation,
    sales,
    settlement_feed,
    skus,
    stock_roll,
    vendors,
)
from tillbook.streaming import closing, feeds, ledger, live, pulls, totals
from tillbook.streaming import profit as live_profit

LOADERS = (
    opening.publish_books_snapshot,
    refresh.refresh_books,
    financial.load_financial_events,
    financial.reload_financial_groups,
    inventory_loader.load_inventory,
    inventory_loader.load_active_sources,
    inbound_loader.load_inbound_shipments,
    inbound_loader.load_inbound_items,
    inbound_loader.flush_closed_shipments,
    vendor_loader.load_vendor_directory,
    catalog.load_sku_catalog,
    catalog.load_case_packs,
    catalog.stamp_catalog_audit,
    cost_loader.load_sku_costs,
    expense_loader.add_expenses,
    placeholders.ensure_skus,
    recurring.schedule_recurring_expenses,
)

STREAMS = (
    live.keep_books_live,
    feeds.stream_financial_events,
    feeds.stream_inventory,
    feeds.stream_inbound,
    totals.stream_daily_sales,
    totals.stream_sku_margins,
    totals.stream_order_status,
    ledger.stream_event_claims,
    pulls.stream_whole_pulls,
    pulls.load_whole_pulls,
    live_profit.maintain_monthly_pl,
    closing.close_sales_days,
)

REPORTS = (
    profit.monthly_pl,
    profit.monthly_pl_converted,
    profit.month_end_close,
    profit.local_daily_journal,
    profit.trade_by_currency,
    profit.sku_pl_monthly,
    profit.sku_monthly_pl,
    profit.vendor_profitability,
    buying.sku_pl_180d,
    buying.new_buy,
    buying.reorder_plan,
    sales.sales_daily_rolling,
    sales.top_sales_days,
    costs.cost_at_order,
    costs.orders_without_cost,
    costs.skus_without_cost,
    costs.inventory_without_cost,
    costs.missing_cost_causes,
    costs.audit_cost_history,
    costs.restate_cogs,
    skus.sku_details,
    skus.sku_cost_history,
    skus.sku_order_lines,
    skus.unknown_skus,
    skus.format_sku_report,
    skus.listing_families,
    events.clawbacks,
    events.other_events,
    events.fba_fee_outliers,
    expenses.monthly_expenses,
    expenses.salary_list,
    expenses.sga_by_month,
    expenses.tax_expenses,
    expenses.sales_tax_summary,
    inventory.onhand_latest,
    inventory.inventory_valuation,
    inventory.stockout_spells,
    stock_roll.reconcile_stock,
    inbound.inbound_fee_totals,
    inbound.inbound_unit_totals,
    inbound.allocate_inbound_fees,
    inbound.normalize_inbound_lists,
    inbound.inbound_shortages,
    inbound.inbound_lead_times,
    orders.order_feed_summary,
    orders.order_item_lines,
    orders.localize_order_times,
    settlement_feed.select_feed_window,
    settlement_feed.classify_feed_items,
    settlement_feed.fee_type_summary,
    settlement_feed.compress_shipment_events,
    settlement_feed.compress_expense_events,
    settlement_feed.mixed_currency_groups,
    settlement_feed.reject_duplicate_events,
    reconciliation.reconcile_settlements,
    reconciliation.restated_closed_groups,
    reconciliation.match_orders_to_settlements,
    reconciliation.match_refunds_to_orders,
    receivables.marketplace_receivables,
    receivables.match_clawbacks_to_reimbursements,
    vendors.audit_vendor_directory,
    vendors.link_skus_to_vendors,
    quality.check_upload_files,
    quality.check_feed_constraints,
    quality.check_books_constraints,
)

ESTIMATES = (
    estimates.approx_order_counts,
    estimates.approx_order_value_quantiles,
    estimates.approx_best_sellers,
    demand.forecast_sku_demand,
    unit_costs.estimate_missing_costs,
    refunds.predict_refunds,
    expense_types.suggest_expense_types,
)

ALL = LOADERS + STREAMS + REPORTS + ESTIMATES
