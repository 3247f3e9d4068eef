"""Generate small random exports from edge-case values. All names, contacts and malformed text are synthetic."""

import random
from datetime import datetime, timedelta

from tests.support import HARBOR, MAPLE

NO_BREAK_SPACE = chr(0xA0)
EM_SPACE = chr(0x2003)
SOAP = chr(0x1F9FC)

NAMES = [
    *(
        "Ann Lee",
        "ann-lee",
        " ANN LEE.",
        "Anne Lee",
        "An Lee",
        "Ann Lea",
        "Nan Lee",
        "O'Neil, Bo",
        "ONeill Bo",
    ),
    *("Zoë Ray", "Zoe Ray", "Мира Сол", f"Sud {SOAP}", "Sud", "A", "B", "Aa"),
    *('Say "hi",\nthen\\go', "-", " ", "", None),
]
BUSY_MONTHS = [
    "2025-01-01",
    "2025-02-01",
    "2025-04-01",
    "2025-07-01",
    "2025-08-01",
    "2025-10-01",
    "2025-12-01",
]
BUSY_MONTHS += ["2026-01-01", "2026-01-20"]
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "nan",
    "None",
    "31 Feb 2025",
    "2025-07",
    "14/03/2025",
    "45700.5",
    "1",
    "99999",
    "soon",
]
BOUNDARY_TIMESTAMPS = [
    "2",
    "99998",
    "2022-12-31",
    "2023-01-01",
    "2025-03-09 02:30:00",
    "2026-02-16",
    "2026-02-15 23:59:59",
]
BOUNDARY_TIMESTAMPS += ["0001-01-01", "1582-10-10 12:00:00", "9999-11-30"]
INVALID_NUMBERS = [
    None,
    "",
    "1,250.00",
    "$40.00",
    "nan",
    "Yes",
    "1e3",
    ".5",
    "5.",
    "1234567890",
    "²",
]
AMOUNTS = [
    "10",
    "10.00",
    "10",
    "20",
    "99.995",
    "-0.005",
    "+7.5",
    "0",
    "-30",
    "250.10",
    " 40 ",
    "999999999.99",
]
REFERENCES = [
    "Subscription #1",
    "SUBSCRIPTION",
    "subscriptions",
    " Subscription",
    "Invoice",
    None,
]
FILES = [
    ("CC-Orders-1.csv", datetime(2026, 2, 19, 6)),
    ("CC-ORDERS-2.csv", datetime(2026, 3, 8, 2, 30)),
    ("CC-Orders-3.csv", datetime(2026, 3, 8, 2, 30)),
    ("CC-Orders-1.csv", datetime(2026, 2, 21, 6, 0, 0, 5)),
    ("Excel_CC-Orders.csv", datetime(2026, 3, 9)),
    ("CC-Orders.csv.tmp", datetime(2026, 3, 10)),
    ("cc-orders.csv", datetime(2026, 3, 11)),
    ("CC-Items.csv", datetime(2026, 3, 12)),
]


class EdgeCaseRowGenerator(random.Random):
    """Generates random field values and rows for the raw tables."""

    def mostly(self, typical_value, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else typical_value

    def one_of(self, *options):
        return self.choice(options)

    def moment(self):
        start = datetime.fromisoformat(self.choice(BUSY_MONTHS))
        return start + timedelta(
            days=self.randrange(31), hours=self.one_of(0, 0, 12, 23)
        )

    def time(self, ts):
        excel_serial = (ts - datetime(1899, 12, 30)).days
        formatted = (
            f"{ts}",
            f"{ts:%Y-%m-%d}",
            f"{ts:%d %b %Y %H:%M}",
            f"{ts.day} {ts:%b %Y}".upper(),
        )
        padding = self.one_of("{}", "{}", "\t{} ", EM_SPACE + "{}" + NO_BREAK_SPACE)
        return self.mostly(
            padding.format(self.one_of(*formatted, excel_serial, f"{excel_serial}.00")),
            INVALID_TIMESTAMPS + BOUNDARY_TIMESTAMPS,
        )

    def number(self, *valid_values):
        return self.mostly(self.choice(valid_values), INVALID_NUMBERS)

    def store(self):
        return {
            "store_id": self.mostly(
                self.one_of(MAPLE, MAPLE, HARBOR, f"#{HARBOR}"),
                [None, "", "41207.0", "7"],
            ),
            "store_name": self.one_of(
                None, "maple kiosk", "HARBOR", "Harbor by Maple", "Depot"
            ),
        }

    def ids(self):
        return {
            "order_id": self.mostly(self.randrange(300), [None, 5, 5, -5, 1234567]),
            "customer_id": self.mostly(
                self.one_of(1, self.randrange(70), self.randrange(70)), [None, 123456]
            ),
        }

    def order(self):
        placed_at = self.moment()
        lifecycle_timestamps = {
            column: self.time(
                placed_at + timedelta(hours=self.one_of(-30, 0, 23, 24, 49, 200))
            )
            for column in (
                "ready_by",
                "cleaned",
                "collected",
                "pickup_date",
                "payment_date",
            )
        }
        return {
            **self.ids(),
            **self.store(),
            **lifecycle_timestamps,
            "placed": self.time(placed_at),
            "payment_type": self.one_of(
                "Cash", "cash or card", "CARD", "bank", "On invoice", "Cheque", "", None
            ),
            "paid": self.number("1", "1", "0", "0.9", "-2"),
            "total": self.number(*AMOUNTS),
            "pieces": self.number("1", "2.9", "-1.5", "32767.5", "999999999"),
            "delivery": self.number("0", "1", "1.7", "2"),
        }

    def legacy_order(self):
        receipt_number = self.randrange(60)
        account_number = self.randrange(90)
        return self.order() | {
            "order_id": self.one_of(
                "R{}", " R-{}", "{}", "M-{:05d}", "r{}", "R", "void"
            ).format(receipt_number),
            "customer_id": self.one_of(
                "{}", "MW-{:04d}", "C{} ", "CC-{:04d}", "9" * 19, "guest"
            ).format(account_number),
            "customer_name": self.choice(NAMES),
        }

    def download(self):
        file_name, file_modified = self.choice(FILES)
        return self.order() | {"file_name": file_name, "file_modified": file_modified}

    def customer(self, customer_id):
        phone_suffix = self.randrange(90)
        user_number = self.randrange(60)
        return {
            **self.store(),
            "customer_id": customer_id,
            "customer_name": self.one_of(
                self.choice(NAMES[::2]), f"Client {customer_id}"
            ),
            "signed_up_date": self.time(self.moment()),
            "route_no": self.number("1", "3.9", "4", "0.5", "-1", "12"),
            "business_id": (
                self.mostly(self.one_of(None, ""), ["700", " "])
                if customer_id != 1
                else None
            ),
            "phone": self.one_of(
                f"+999 555-{phone_suffix:04d}",
                f"999555{phone_suffix:04d}",
                " 00 ",
                "000",
                "123456",
            ),
            "email": self.one_of(
                f" User{user_number}@Example.org",
                f"user{user_number}@example.org",
                " ",
                None,
            ),
        }

    def line(self):
        return {
            **self.ids(),
            **self.store(),
            "customer_name": self.choice(NAMES),
            "placed": self.time(self.moment()),
            "item_name": self.one_of(
                "Kandura", "Bed-Sheet", "T O P", "Shoe", "Car", 'a,"b"\r\nc\\', "", None
            ),
            "section_name": self.one_of(
                "Dry Cleaning", "Wash & Iron", "PRESS", "pet care", "", None
            ),
            "quantity": self.number("1", "2", "2.5", "-1", "0"),
            "total": self.number(*AMOUNTS),
            "express": self.number("0", "0", "1", "0.5"),
            "item_notes": self.one_of(
                *NAMES, "None", "#note", "\r", "trailing\n", "x" * 20_000
            ),
        }

    def invoice(self):
        return {
            **self.store(),
            "customer_name": self.one_of(
                self.choice(NAMES), "client 1", f"client {self.randrange(70)}"
            ),
            "reference_text": self.choice(REFERENCES),
            "amount": self.number(*AMOUNTS),
            "payment_date": self.time(self.moment()),
            "payment_method": self.one_of("Terminal 2", "stripe", "invoice", None),
        }

    def table(self, row_factory, num_rows):
        """Generate ``num_rows`` rows plus 10% duplicates, with unique, sparse line numbers."""
        rows = [row_factory() for _ in range(num_rows)]
        rows += self.choices(rows, k=num_rows // 10)
        return [
            row | {"line_no": line_no}
            for row, line_no in zip(rows, self.sample(range(-50, 10**12), len(rows)))
        ]


def generate_edge_case_exports(seed, orders=400):
    """Return all seven raw tables as lists of dicts, with nulls, duplicates, ties, gaps and one skewed customer key."""
    generator = EdgeCaseRowGenerator(seed)
    customers = [generator.customer(customer_id) for customer_id in range(60)]
    prior_customers = [
        generator.one_of(row, generator.customer(row["customer_id"]))
        for row in customers[5:]
    ]
    return {
        "customer_export": customers,
        "customer_export_prior": [*prior_customers, generator.customer(65)],
        "order_export": generator.table(generator.order, orders),
        "item_export": generator.table(generator.line, 2 * orders),
        "invoice_export": generator.table(generator.invoice, orders // 2),
        "legacy_archive": generator.table(generator.legacy_order, orders // 3),
        "order_downloads": generator.table(generator.download, orders // 2),
    }
