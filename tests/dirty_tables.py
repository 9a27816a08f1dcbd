"""Synthetic seller tables with far more data quality issues than production data.

Values are sampled from very small pools, so ties, duplicate keys, nulls, boundary timestamps and
cross-table conflicts all occur many times in a few hundred rows. Malformed text is intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillbook import schemas
from tillbook.schemas import AMOUNTS, Table

CATALOG_SKUS = [
    "QX-7000-PRO",
    "a",
    "A",
    "A ",
    "Ä-1",
    "MY-SKU-1",
    *(f"P{n}" for n in range(24)),
]
UNKNOWN_SKUS = ["NEW-1", "NEW-2", "NEW-3", "L" * 20, "L" * 21, "", None]
VENDORS = ["Acme", "acme", "Bolt & Nut", "Unknown", "UNKNOWN ", " Unknown", None]
SOURCES = ["www.market.example"] * 4 + ["www.bazaar.example", None]
EXPENSE_TYPES = [
    "Salary",
    "salary ",
    "Rent",
    " Rent",
    "Büro",
    "BÜRO",
    "FBAInboundFee",
    "INBOUND ",
    None,
]
CHARGE_TYPES = (
    "Principal Tax tax ShippingCharge ShippingTax GiftWrap GiftWrapTax ReturnShipping"
)
FEE_TYPES = "FBA FBAWeight fbaX Commission RefundCommission ShippingChargeback"
DESCRIPTIONS = ["Paper", "PAPER ", "Lease", None]

# Dates on and around reporting period boundaries. US daylight saving time starts on 2025-03-09.
DAYS = [
    date.fromisoformat(text)
    for text in "2023-12-31 2024-01-01 2024-05-31 2024-06-01 2024-06-30 2024-07-01 2024-12-31 "
    "2025-01-01 2025-03-09 2025-05-30 2025-05-31 2025-06-29 2025-06-30 2025-07-01".split()
]
FEED_TIMES = [
    "2025-06-23T00:00:00Z",
    "2025-06-30T00:00:00Z",
    "2025-06-30T00:00:00.999Z",
    "2025-07-01T12:00:00Z",
    "2025-07-03T23:59:59Z",
    "2025-03-09T02:30:00Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-07-01T24:00:00Z",
    "2025-07-01T12:00:00Z\n",
]


class DirtyDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases, chance=0.1):
        return self.choice(edge_cases or [None]) if self.random() < chance else default

    def some(self, factory, most=3):
        return self.mostly([factory() for _ in range(self.randint(0, most))])

    def with_copies(self, rows):
        return self.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    def amount(self):
        return Decimal(self.pick(0, 500, -500, self.randint(-300_000, 300_000))).scaleb(
            -2
        )

    def moment(self):
        offset = self.pick(0, 0, 1e-6, 9000, 43200, 43200.5, 86399)
        return datetime.fromordinal(self.choice(DAYS).toordinal()) + timedelta(
            seconds=offset
        )

    def poll_time(self):
        return datetime(2025, 6, 30) + timedelta(
            minutes=self.randrange(0, 3000, 150) + self.pick(0, 0.001, 7)
        )

    def feed_time(self):
        return self.mostly(self.choice(FEED_TIMES), *INVALID_TIMESTAMPS)

    def sku(self, among=len(CATALOG_SKUS)):
        return self.mostly(
            self.pick(CATALOG_SKUS[0], *self.sample(CATALOG_SKUS[:among], 2)),
            *UNKNOWN_SKUS,
        )

    def quantity(self):
        return self.mostly(self.pick(0, 0, 1, 2, 5), None, -1, chance=0.05)

    def order_id(self):
        return self.pick("o1", "o1", "O1", "o2", f"o{self.randint(3, 30)}", "NO_ORDER")

    def ledger_event(self, event_id):
        amounts = {name: self.amount() for name in AMOUNTS} | {
            "fba_fees": -abs(self.amount())
        }
        return {
            "id": event_id,
            "feg_id": self.pick(1, self.randint(1, 23), self.randint(1, 23)),
            "event_type": self.pick(
                *["Order"] * 5, "order ", "Refund", "REFUND ", " Refund", "FeeClawBack"
            ),
            "posted_dt": self.mostly(self.moment()),
            "source_order_id": self.order_id(),
            "marketplace": self.pick("Market.example", "North.example"),
            "sku": self.sku() or "GONE",
            "quantity": self.pick(0, 1, 1, 2, 3, 1200, -1),
            **amounts,
            "total": self.mostly(sum(amounts.values()), Decimal(1), chance=0.02),
            "currency_code": self.pick("USD", "CAD"),
        }

    def group(self, group_id):
        return {
            "id": group_id,
            "source_name": "www.market.example",
            "ext_financial_event_group_id": f"g{group_id}",
            "fund_transfer_dt": (
                datetime(2025, group_id % 12 + 1, 1) if group_id % 5 else None
            ),
            "transfer_status": ("Succeeded", "succeeded", "Succeeded", None)[
                group_id % 4
            ],
            "processing_status": "Open" if group_id % 3 else "Closed",
            "event_start_dt": self.moment(),
            "beginning_balance": self.amount(),
            "total": Decimal(self.pick(5, 6)),
            "currency_code": "USD",
        }

    def expense_event(self, event_id):
        expense_type = self.choice(EXPENSE_TYPES)
        description = self.choice(DESCRIPTIONS)
        return (
            event_id,
            self.randint(1, 23),
            self.moment(),
            expense_type,
            description,
            self.amount(),
            "USD",
        )

    def expense(self, expense_id):
        expense_type = self.choice(EXPENSE_TYPES)
        description = self.choice(DESCRIPTIONS)
        return (
            expense_id,
            "www.seller.example",
            self.moment(),
            expense_type,
            description,
            self.amount(),
        )

    def listing(self, sku):
        return self.mostly(
            f"of {sku}", f"of {self.sku()}", f"of {self.sku()}", "", None
        )

    def product(self, sku):
        inventory = (
            self.choice(SOURCES),
            self.quantity(),
            self.quantity(),
            self.mostly(DAYS[-1]),
        )
        return {
            "sku": sku,
            "vendor_name": "Acme" if sku == CATALOG_SKUS[0] else self.choice(VENDORS),
            "title": self.pick("Hook", None),
            "description": self.pick("Steel", "Steel", "unknown ", None),
            "case_pack": self.mostly(
                (self.mostly("V1"), self.pick(6, 0, None)), chance=0.3
            ),
            "active_source": self.mostly(
                (
                    self.listing(sku),
                    self.choice(SOURCES),
                    self.mostly(self.random() < 0.6),
                ),
                chance=0.2,
            ),
            "realtime_inventory": self.mostly(inventory, chance=0.3),
            "creation_user": self.mostly("clerk"),
            "latest_update": self.mostly(self.moment()),
        }

    def cost_history(self, sku):
        start_dates = self.sample(
            [date(1970, 1, 1), *self.sample(DAYS, 4)], self.randint(0, 4)
        )
        return [
            (
                sku,
                Decimal(self.randint(0, 3)),
                start_date,
                self.pick(None, self.choice(DAYS)),
            )
            for start_date in start_dates
        ]

    def price(self):
        return {
            "amount": self.mostly(self.amount()),
            "currency": self.mostly("USD", "usd", *[None] * 60),
        }

    def components(self, *types):
        return self.some(
            lambda: {"type": self.pick(*types, "Novel", None), **self.price()}
        )

    def order_item(self):
        return {
            "seller_sku": self.sku(among=3),
            "quantity": self.quantity(),
            "charges": self.components(*CHARGE_TYPES.split()),
            "fees": self.components(*FEE_TYPES.split()),
            "promotions": self.components("Tax"),
            "taxes_withheld": self.components("Commission"),
        }

    def order_event(self):
        return {
            "order_id": self.mostly(self.order_id(), None, "o" * 51),
            "marketplace_name": self.mostly(
                self.pick("Market.example", "North.example")
            ),
            "posted_date": self.feed_time(),
            "item_list": self.some(self.order_item),
        }

    def adjustment(self):
        def make_item():
            return (
                self.sku(among=3),
                self.quantity(),
                self.mostly(self.price()),
                self.mostly(self.price()),
            )

        adjustment_type = self.pick("FeeClawBack", "Refund", "Advertising", None)
        return (
            adjustment_type,
            self.feed_time(),
            self.mostly(self.price()),
            self.some(make_item, most=2),
        )

    def ad_payment(self):
        prices = (self.mostly(self.price()) for _ in range(3))
        return (self.feed_time(), self.pick("i1", "i2", "i3", "", None), *prices)

    def page(self, page_id):
        total = {
            "amount": self.mostly(Decimal(self.pick(5, 6)), chance=0.03),
            "currency": "USD",
        }
        return {
            "page_id": page_id,
            "pulled_at": datetime(2025, 7, self.pick(4, 5, 5)),
            "group_id": f"g{self.randint(6, 30)}",
            "processing_status": self.mostly(self.pick("Open", "Closed"), chance=0.05),
            "group_start": self.feed_time(),
            "beginning_balance": self.mostly(self.price()),
            "original_total": self.mostly(total, chance=0.03),
            "shipment_events": self.some(self.order_event),
            "refund_events": self.some(self.order_event, most=2),
            "chargeback_events": self.some(self.order_event, most=1),
            "adjustment_events": self.some(self.adjustment),
            "service_fee_events": self.some(
                lambda: {"fees": self.components("Storage", "Advertising")}
            ),
            "ad_payment_events": self.some(self.ad_payment),
        }

    def stock_record(self, record_id):
        sku = self.sku()
        quantities = self.pick((0, 0), (self.quantity(), self.quantity()))
        availability = self.mostly(
            (self.pick("DateTime", "Immediately"), self.feed_time())
        )
        return (
            record_id,
            self.poll_time(),
            sku,
            self.listing(sku),
            None,
            None,
            *quantities,
            availability,
        )

    def inbound_item(self):
        fields = {
            "SellerSKU": self.sku(among=3),
            "QuantityShipped": self.mostly(
                self.randint(0, 9), -1, "3", 1.5, chance=0.03
            ),
            "QuantityInCase": self.randint(1, 4),
            "QuantityReceived": self.pick(0, 0, 2),
        }
        return {name: value for name, value in fields.items() if self.random() > 0.03}

    def inbound_record(self, record_id):
        items_json = json.dumps(
            {
                "member": self.pick(
                    self.inbound_item(), self.some(self.inbound_item, most=4)
                )
            }
        )
        return (
            record_id,
            self.poll_time(),
            self.mostly(
                self.pick("s1", f"s{self.randint(2, 30)}", f"s{self.randint(2, 30)}"),
                chance=0.03,
            ),
            self.mostly(
                self.pick("SHIPPED", "SHIPPED", "RECEIVING", "CLOSED"),
                "DELETED",
                "ERROR",
                "closed",
                None,
            ),
            self.mostly(self.pick("Spring", "Summer"), chance=0.03),
            self.mostly(self.pick("East", "West")),
            self.mostly(
                items_json, items_json[:-1], items_json + "}", "{}", "[]", "", None
            ),
        )

    def order_record(self, record_id):
        def make_item_xml():
            elements = [
                f"<OrderItemId>00{self.randint(1, 9)}</OrderItemId>",
                f"<Title>{self.pick(' Salt &amp; Pepper ', '&lt;3&quot;', '')}</Title>",
                f"<QuantityOrdered>{self.randint(0, 2)}</QuantityOrdered>",
                f"<ItemPrice><Amount>{self.amount()}</Amount></ItemPrice>",
                "<GiftWrapTax><CurrencyCode>USD</CurrencyCode></GiftWrapTax>",
            ]
            return f"<OrderItem>{''.join(self.sample(elements, self.randint(0, 5)))}</OrderItem>"

        items_xml = f"<OrderItems>{''.join(make_item_xml() for _ in range(self.randint(0, 3)))}</OrderItems>"
        return {
            "record_id": record_id,
            "polled_at": self.poll_time(),
            "order_id": self.mostly(
                self.pick("o1", f"o{self.randint(2, 50)}", f"o{self.randint(2, 50)}")
            ),
            "purchase_date": self.feed_time(),
            "order_status": self.pick("Pending", "Shipped", "shipped", None),
            "fulfillment_channel": self.pick("AFN", "MFN", None),
            "order_total": self.mostly(self.price()),
            "items_xml": self.mostly(
                items_xml, items_xml[:-3], "<OrderItems/>", None, chance=0.25
            ),
        }

    def catalog_line(self):
        fields = [
            self.sku() or "",
            self.mostly("Acme", "Nobody", "acme", "sku"),
            self.pick(
                "Hook", "Hook", '4-1/2" Hook 3"', "a,,b", "", "T" * self.pick(150, 151)
            ),
            self.mostly("Steel", "", "D" * 500, "D" * 501, chance=0.2),
            self.pick("V1", "V1", "", "V" * 21),
            self.pick("6", "6", "007", "-1", "1234567890", ""),
        ]
        line = '"' + '","'.join(fields[: self.pick(4, 6, 6, 5)]) + '"'
        return self.mostly(
            line, line.replace(',"",', ",,"), line[1:], line + "\r", "", chance=0.2
        )

    def cost_line(self):
        start_date = self.mostly(
            str(self.choice(DAYS)),
            "1970-01-01",
            "1969-12-31",
            "2025-02-30",
            "2025-7-1",
            chance=0.2,
        )
        cost = self.mostly(str(self.amount()), "1.", "1.234", " 1", "", "٣")
        return ",".join(
            [self.sku() or "", cost, start_date, ""][: self.pick(2, 3, 3, 4)]
        ) + self.pick("", "\r")

    def expense_line(self):
        fields = [
            self.mostly("www.seller.example", ""),
            self.mostly(
                f"{self.choice(DAYS[:3])} 00:00:00", "2025-07-01 24:00:00", "2025-07-01"
            ),
            self.pick("Salary", "Salary", "salary ", "Rent", ""),
            self.choice(DESCRIPTIONS) or "",
            self.pick("-4000", "-4000.01", "12.5", "12.5", "1e3"),
            "",
        ]
        return "\t".join(fields[: self.mostly(5, 4, 6)])

    def upload_line(self, line_id):
        line_factories = {
            "catalog": self.catalog_line,
            "cost": self.cost_line,
            "expense": self.expense_line,
        }
        file_type = self.choice(list(line_factories))
        file_number = self.randint(1, 8)
        loaded_at = datetime(2025, 7, 9 - (file_number + 1) // 2, 8)
        return (
            line_id,
            f"{file_type}-{file_number}.txt",
            self.mostly(file_type, "Cost", chance=0.02),
            loaded_at,
            line_factories[file_type](),
        )


def generate_dirty_tables(seed: int = 1) -> dict[Table, list]:
    gen = DirtyDataGenerator(seed)

    def make_rows(factory, count):
        return [factory(row_id) for row_id in range(1, count + 1)]

    def make_snapshot_row(_):
        snapshot_date = gen.pick(*DAYS[-2:], None)
        condition = gen.pick("NEW", "N/A", None)
        return (
            gen.sku(),
            snapshot_date,
            gen.choice(SOURCES),
            condition,
            gen.quantity(),
        )

    def make_exchange_rate(rate_id):
        rate = gen.mostly(
            Decimal(gen.randint(1, 2_000_000)).scaleb(-6), None, Decimal(0)
        )
        return (
            rate_id,
            gen.choice(DAYS[3:]),
            gen.pick("USD", "CAD", "EUR", "cad"),
            rate,
        )

    def make_vendor(vendor_id):
        name = "".join(gen.choices("aAcmeé😀 ", k=gen.randrange(5)))
        name = gen.mostly(name, "ACME ", "Bolt + Nuts", "L" * 51, "L" * 70, chance=0.3)
        return (vendor_id, name, gen.mostly("Tools", None, "d" * 151))

    return {
        schemas.LEDGER: make_rows(gen.ledger_event, 900),
        schemas.GROUPS: make_rows(gen.group, 20),
        schemas.EXPENSE_EVENTS: make_rows(gen.expense_event, 120),
        schemas.EXPENSES: make_rows(gen.expense, 200),
        schemas.SKUS: [gen.product(sku) for sku in CATALOG_SKUS],
        schemas.SKU_COSTS: [
            row for sku in [*CATALOG_SKUS, "GONE"] for row in gen.cost_history(sku)
        ],
        schemas.ONHAND_REPORTS: gen.with_copies(make_rows(make_snapshot_row, 100)),
        schemas.FINANCIAL_FEED: gen.with_copies(make_rows(gen.page, 80)),
        schemas.INVENTORY_FEED: gen.with_copies(make_rows(gen.stock_record, 200)),
        schemas.INBOUND_FEED: gen.with_copies(make_rows(gen.inbound_record, 250)),
        schemas.ORDER_FEED: gen.with_copies(make_rows(gen.order_record, 150)),
        schemas.UPLOAD_LINES: make_rows(gen.upload_line, 500),
        schemas.EXCHANGE_RATES: make_rows(make_exchange_rate, 40),
        schemas.VENDOR_DIRECTORY: make_rows(make_vendor, 60),
    }
