"""Generate a small synthetic retail dataset in which nearly every row is an edge case.

Values are sampled from small pools, so ties and duplicates are common. The pools include day,
window and tier boundaries, IDs that differ only in case or whitespace, and deliberately malformed
text. Keys are skewed: the first customer, product and store each account for about a third of
the rows in their table.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests import builders as rows
from tests.builders import (
    CSV_HEADER,
    BUSINESS_TIMEZONE,
    at,
    make_csv_line,
    make_json_order,
)
from tillmart import schemas

CUSTOMER_IDS = (
    ["C1"] * 9 + [f"C{n}" for n in range(2, 14)] + ["c2", "C2 ", "", "ｃ", "\U0001f600"]
)
PRODUCT_IDS = ["P1"] * 5 + [
    "P2",
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
    "p3",
    " P3",
    "",
    'P,"7"\r\n\\',
]
STORE_IDS = ["S1", "S1", "S1", "S2", "s2", "", "ONLINE STORE", "S\n3"]
NAMES = ["Ada", "Ada", "ada ", "Adah", "Ida", "Zoë", "Zoë", "ZOË", "", "\U0001f600"]
EMAILS = [f"{n}@shop.test" for n in range(70)] + ["", " ", " 1@SHOP.test"] * 9
CATEGORIES = [
    "Drinks",
    "Drinks",
    "DRINKS",
    "Snacks",
    "Snacks ",
    "Pets",
    "Home",
    "Unsorted",
    "",
]
PRICES = [
    Decimal(p) for p in ("10", "10", "10", "20", "0", "-10", "0.01", "500", "1500.01")
]

MONDAYS = [date(2024, 9, 2) + timedelta(weeks=week) for week in range(10)]
EDGE_DAYS = """2023-12-31 2024-02-29 2024-06-30 2024-09-30 2024-10-01 2024-10-02 2024-10-03
    2024-11-30 2024-12-01 2024-12-03 2024-12-04 2024-12-21 2024-12-22 2024-12-31 2025-01-01"""
DAYS = MONDAYS * 2 + [date.fromisoformat(day) for day in EDGE_DAYS.split()]
TIMES = [
    time(0),
    time(0, 1),
    time(5, 30),
    time(6),
    time(6, 30, 0, 1),
    time(7),
    time.max,
]

RAW_TIMESTAMPS = [
    "2024-12-14 23:59:59 +0700",
    "2024-12-14 12:00:00 -0500",
    "2024-12-31 17:00:00 +0000",
    "2025-02-03 21:40:05 +0530",
    "2025-03-25 00:00:00 +0700",
    "2025-03-25 00:00:01 +0700",
]
RAW_DATES = ["2024-12-14", "2024-12-15", " 2025-02-03 ", '"2025-03-25"', "2025-03-26"]
INVALID_JSON_OVERRIDES = [
    {"price": "10"},
    {"price": 1.005},
    {"quantity": 2.5},
    {"quantity": 2**31},
    {"customer_id": None},
    {"product_id": 7},
    {"Price": 1},
    {"order_date": None},
    {"order_date": "2025-02-30 10:00:00 +0700"},
    {"order_date": "2025-02-03 10:00:00"},
]
INVALID_CSV_OVERRIDES = [
    {"price": "NaN"},
    {"price": "1.005"},
    {"quantity": "two"},
    {"quantity": " "},
    {"customer_id": '""'},
    {"customer_id": 'C"1'},
    {"customer_id": "C1,extra"},
    {"transaction_date": ""},
    {"transaction_date": "2025-2-3"},
]


class _ShopDataGenerator(random.Random):
    def maybe(self, value):
        return value if self.random() < 0.92 else None

    def wall_clock(self):
        return datetime.combine(self.choice(DAYS), self.choice(TIMES))

    def instant(self):
        return self.wall_clock().replace(tzinfo=BUSINESS_TIMEZONE)

    def sale(self):
        """Return a random (customer_id, product_id, quantity, price), with some orphan keys."""
        customer_id = self.choice(
            [*CUSTOMER_IDS, "c5 ", f"N{self.randrange(30)}", "N0"]
        )
        product_id = self.choice([*PRODUCT_IDS, "p2 ", "P9"])
        return (
            customer_id,
            product_id,
            self.choice([1, 1, 1, 1, 2, 3, 0, -1]),
            self.choice(PRICES),
        )

    def loaded_after(self, sale_date):
        load_date = sale_date + timedelta(self.choice([-1, 0, 1, 1, 3, 4, 40]))
        return self.maybe(
            datetime.combine(load_date, self.choice(TIMES), BUSINESS_TIMEZONE)
        )

    def web_order(self, index):
        ordered_at = self.instant()
        loaded_at = self.loaded_after(ordered_at.date())
        return rows.WebOrder(
            f"X{index}", *self.sale(), self.maybe(ordered_at), loaded_at
        )

    def store_sale(self, index):
        sale_date = self.choice(DAYS)
        sale_fields = (
            *self.sale(),
            self.maybe(sale_date),
            self.loaded_after(sale_date),
        )
        return rows.StoreSale(f"X{index + 390}", self.choice(STORE_IDS), *sale_fields)

    def interval(self, make_timestamp):
        return self.maybe(make_timestamp()), self.choice(
            [None, make_timestamp(), make_timestamp()]
        )

    def customer_version(self, index):
        registered_at = self.maybe(
            at("2022-05-06") + timedelta(hours=self.choice([-1, 0, 8, 23]))
        )
        attributes = (self.choice(NAMES), self.choice(EMAILS), registered_at)
        validity = self.interval(self.instant)
        return rows.CustomerVersion(
            f"r{index}", self.choice(CUSTOMER_IDS), *attributes, *validity
        )

    def product(self):
        name = self.choice(
            ["Green tea", "GREEN TEA", "Salted nuts", "Cat food", "", "?"]
        )
        return (
            self.choice(PRODUCT_IDS),
            name,
            self.choice(CATEGORIES),
            abs(self.choice(PRICES)),
        )

    def product_version(self, index):
        return rows.ProductVersion(
            f"r{index}", *self.product(), *self.interval(self.wall_clock)
        )

    def json_file(self, file_id):
        orders = []
        for _ in range(self.randrange(5)):
            customer_id, product_id, quantity, price = self.sale()
            sale = {
                "customer_id": customer_id,
                "product_id": product_id,
                "quantity": quantity,
            }
            sale |= {"price": float(price), "order_date": self.choice(RAW_TIMESTAMPS)}
            sale |= self.choice(INVALID_JSON_OVERRIDES) if self.random() < 0.2 else {}
            fields = list(
                make_json_order(f"X{self.randrange(380, 440)}", **sale).items()
            )
            orders.append(dict(self.sample(fields, len(fields))))
        body = json.dumps(orders, indent=self.choice([None, 2]))
        malformed_body = self.choice(
            [None, "", body[:-1], f"{body} []", "{}", "[3, null]", "[{}]"]
        )
        return rows.JsonFile(
            file_id, body=body if self.random() < 0.8 else malformed_body
        )

    def csv_line(self, line_id):
        file_id = line_id // 4
        sale_id = f"X{self.randrange(970, 1030)}"
        sale = {
            "price": self.choice(PRICES),
            "transaction_date": self.choice(RAW_DATES),
        }
        sale |= {"store_id": self.choice(["S1", " S2", '"S,""3"""'])}
        sale |= self.choice(INVALID_CSV_OVERRIDES) if self.random() < 0.15 else {}
        header, line = CSV_HEADER, make_csv_line(sale_id, **sale)
        if file_id % 7 == 1:
            header, line = (
                ",".join(reversed(text.rsplit(",", 1))) for text in (header, line)
            )
        if file_id % 13 == 2:
            header = header.replace("price", "Price")
        line_ending = "\r" * (file_id % 2)
        line = self.maybe(line + line_ending)
        return rows.CsvLine(
            line_id, file_id, header_text=header + line_ending, line_text=line
        )

    def listing(self, index, history):
        """Return a row from one of four customer snapshots. The third includes invalid rows."""
        snapshot_index = index // 15
        version = self.choice(history)
        exported_at = at("2025-01-10") + timedelta(weeks=snapshot_index)
        row = rows.Listing(
            index, exported_at, version.customer_id, version.name, version.email
        )
        if self.random() < 0.3:
            row = rows.Listing(index, exported_at, self.choice(["N0", "N1", "N2"]))
        invalid_overrides = [
            {"name": None},
            {"customer_id": None},
            {"registration_date": "2022-05-06"},
        ]
        return (
            row._replace(**self.choice(invalid_overrides))
            if index in range(30, 36)
            else row
        )

    def edit(self, index, history):
        version = self.choice(history)
        product = self.choice(
            [version[1:5], ("P9", "Rice", "Pantry", self.choice(PRICES))]
        )
        changed_at = self.choice(
            [self.wall_clock(), datetime(2025, 1, self.randrange(2, 12))]
        )
        return rows.Edit(index, *map(self.maybe, product), self.maybe(changed_at))


def generate_edge_case_tables(seed=1):
    """Generate rows for all eight input tables."""
    generator = _ShopDataGenerator(seed)
    customers = [generator.customer_version(i) for i in range(70)]
    products = [generator.product_version(i) for i in range(45)]
    orders = [generator.web_order(i) for i in range(390)]
    orders += [
        order._replace(order_id=f"X{390 + n}") for n, order in enumerate(orders[:10])
    ]
    lines = [generator.csv_line(i) for i in range(160)]
    product_changes = [generator.edit(i, products) for i in range(90)]
    return {
        schemas.ONLINE_SALES: orders,
        schemas.OFFLINE_SALES: [generator.store_sale(i) for i in range(600)],
        schemas.CUSTOMER_HISTORY: customers,
        schemas.PRODUCT_HISTORY: products,
        schemas.ONLINE_FILES: [generator.json_file(i) for i in range(70)],
        schemas.OFFLINE_LINES: sorted(
            lines + lines[::9], key=lambda line: line.line_id
        ),
        schemas.CUSTOMER_SNAPSHOTS: [
            generator.listing(i, customers) for i in range(60)
        ],
        schemas.PRODUCT_CHANGES: product_changes + product_changes[::9],
    }
