"""String constants for marketplace and accounting values."""

SOURCE_NAME = "www.market.example"
MARKETPLACE = "Market.example"

SALE_EVENT_TYPE = "Order"
REFUND = "Refund"
NO_ORDER = "NO_ORDER"
CLAWBACK = "CLAWBACK"
CLOSED_GROUP_STATUS = "Closed"
SUCCESSFUL_TRANSFER_STATUS = "Succeeded"
HOME_CURRENCY = "USD"

UNKNOWN_PLACEHOLDER = "Unknown"

SALARY = "Salary"
OVERHEAD_TYPES = (SALARY, "Rent")
ADVERTISING = "Advertising"

# Inbound shipment statuses, in lifecycle order.
OPEN_SHIPMENT_STATUSES = (
    "WORKING",
    "SHIPPED",
    "IN_TRANSIT",
    "DELIVERED",
    "CHECKED_IN",
    "RECEIVING",
)
FINAL_SHIPMENT_STATUSES = ("CLOSED", "DELETED")
TRACKED_SHIPMENT_STATUSES = OPEN_SHIPMENT_STATUSES + FINAL_SHIPMENT_STATUSES
