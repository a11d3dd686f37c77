"""A small edge-case dataset that satisfies only the tables' key and not-null constraints.

All values, including the corrupted ones, are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallylake import model
from tallylake.sources.dataset import SCHEMAS
from tests.support import arrow_table

IDS = [0, -1, -70, 2**53 + 1, 2**63 - 1, -(2**63), *range(1, 55)]
UNKNOWN_IDS = [777, 2**53]
TEXTS = [
    *[
        "",
        " ",
        "Ay",
        "Ay ",
        " Ay",
        "AY",
        "Áy",
        "None",
        "NULL",
        "NA",
        "007",
        "#no",
        "a,b",
    ],
    *[
        '"',
        'say "hi", ok',
        "two\n\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        "\t",
        "\U0001f682",
        "～",
    ],
]
CODES = [*TEXTS, *(f"P{number}" for number in range(8))]
STATUSES = ["Shipped"] * 4 + [
    "Cancelled",
    "cancelled",
    "Cancelled ",
    "On Hold",
    "In Process",
    "",
]
PRICES = ["0", "0.01", "0.10", "0.30", "10", "10", "20", "33.33"]
NUMBER_TEXTS = [
    *[
        "7",
        "7.0",
        "007",
        " 7 ",
        "+7.",
        "0.7e1",
        "-12.9",
        "-0",
        "-.5",
        "1e3",
        "12.345",
        "32768",
    ],
    *["2147483648", "99999999.99", "1e8", "9007199254740993", "9223372036854775807.9"],
    *["9223372036854775808", "-9223372036854775808", "1e400"],
    *[
        "",
        " ",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "1,234.50",
        "7\n",
        "\t7",
        "٧",
        ".",
        "1e",
        None,
    ],
]
DATE_TEXTS = [
    *["2025-01-09", " 2025-02-28 ", "2024-02-29T23:59:59.999999", "2024-11-03 01:30:00"]
    * 4,
    *[
        "2025-03-09 02:30:00.5",
        "1969-12-31",
        "2023-06-15",
        "2025-02-30",
        "2025-1-9",
        "03/14/2025",
    ],
    *[
        "2025-01-09 24:00:00",
        "2025-01-09 10:00",
        "2025-01-09T10:00:00Z",
        "0000-01-01",
        "",
        None,
    ],
]


def write_dataset(data_dir: Path, tables: dict[str, list]) -> str:
    """Write a Parquet dataset. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class EdgeCaseGenerator(Random):
    """Generates the edge-case dataset from a random seed."""

    def tables(self) -> dict[str, list]:
        payments = self.payments()
        return {
            "src_customers": [self.customer(number) for number in IDS],
            "src_employees": self.employees(),
            "src_offices": [
                self.row(model.OFFICES, officecode=code) for code in TEXTS[:5]
            ],
            "src_productlines": [
                self.row(model.PRODUCT_LINES, productline=t) for t in TEXTS[:3]
            ],
            "src_products": [
                self.row(
                    model.PRODUCTS, productcode=code, productline=self.choice(TEXTS[:4])
                )
                for code in CODES
            ],
            "src_orders": [self.order(number) for number in [*IDS, *range(1000, 1900)]],
            "src_orderdetails": self.lines(),
            "src_payments": payments,
            "landing_files": [
                self.file(i, self.choice(model.TABLES)) for i in range(70)
            ]
            + [(70, "undeclared", self.instant(), "a,b\n1,2\n")],
            "landing_payments": [self.landed_payment(i, payments) for i in range(900)],
            "customer_loads": self.customer_loads(),
            "order_loads": self.order_loads(),
        }

    def skewed(self, values: list):
        """Sample a value, returning the same hot key a third of the time to simulate skew."""
        return values[7] if self.random() < 1 / 3 else self.choice(values)

    def day(self) -> date:
        period_offset = self.choice([0, 300, 640, 700, 760])
        return date(2022, 1, 1) + timedelta(period_offset + self.randrange(70))

    def instant(self) -> datetime:
        offset = timedelta(
            hours=6 * self.randrange(30), microseconds=self.choice([0, 0, -1])
        )
        return datetime(2025, 1, 29, tzinfo=timezone.utc) + offset

    def row(self, table: model.Table, **overrides) -> dict:
        def generate_value(field: model.Field):
            if field.nullable and self.random() < 0.2:
                return None
            if field.kind == model.TEXT:
                return self.choice(
                    [t for t in TEXTS if len(t) <= (field.max_length or 99)]
                )
            if field.kind == model.BIGINT:
                return self.skewed(IDS + UNKNOWN_IDS)
            if field.kind == model.MONEY:
                return Decimal(self.choice(PRICES))
            return (
                self.day()
                if field.kind == model.DATE
                else self.choice([-3, 0, 1, 1, 2, 5, 30])
            )

        return {field.name: generate_value(field) for field in table.fields} | overrides

    def customer(self, number: int) -> dict:
        digits = f"55501{self.randrange(40):02}"
        phone = self.choice(
            [digits, f"({digits[:3]}) {digits[3:]}", "000-0000", "555-010", "n/a"]
        )
        return self.row(model.CUSTOMERS, customernumber=number, phone=phone) | {
            "customername": self.choice(TEXTS[:12]),
            "city": self.choice(TEXTS[:7]),
        }

    def employees(self) -> list[dict]:
        chain = {number: number + 1 for number in range(1, 24)} | {24: None}
        cycle = {number: 25 + (number - 24) % 7 for number in range(25, 32)}
        cycle_tail = {number: number - 1 for number in range(32, 43)}
        managers = (
            chain
            | cycle
            | cycle_tail
            | {43: 43, 44: 43, 45: 777, 46: 45, 47: 48, 48: 47}
        )
        return [
            self.row(
                model.EMPLOYEES,
                employeenumber=number,
                officecode=self.choice(TEXTS[:6]),
            )
            | ({"reportsto": managers[number]} if number in managers else {})
            for number in IDS
        ]

    def order(self, number: int) -> dict:
        order_date = self.day()
        days_to_ship = self.choice([None, -2, 0, 1, 2, 3, 9, 200])
        return self.row(
            model.ORDERS, ordernumber=number, status=self.choice(STATUSES)
        ) | {
            "orderdate": order_date,
            "requireddate": order_date + timedelta(self.choice([-3, 0, 2, 7])),
            "shippeddate": (
                None if days_to_ship is None else order_date + timedelta(days_to_ship)
            ),
        }

    def lines(self) -> list[dict]:
        orders = [*IDS, *UNKNOWN_IDS, *range(1000, 1900)]
        keys = [
            (self.choice(orders), self.skewed([*CODES[:-2], "gone"]))
            for _ in range(2500)
        ]
        lines = [
            self.row(model.ORDER_DETAILS, ordernumber=order, productcode=product)
            for order, product in dict.fromkeys(keys)
        ]
        lines[0] |= {"quantityordered": 2**31 - 1, "priceeach": Decimal("99999999.99")}
        return lines

    def payments(self) -> list[dict]:
        amounts = [*PRICES, "-10", "-500", "250"]
        candidates = [
            self.row(model.PAYMENTS, amount=Decimal(self.choice(amounts)))
            | {"checknumber": self.choice(TEXTS) + self.choice(TEXTS)}
            for _ in range(1200)
        ]
        return list(
            {(p["customernumber"], p["checknumber"]): p for p in candidates}.values()
        )

    def landed_payment(self, record_id: int, payments: list[dict]) -> tuple:
        original = self.choice(payments[:150])
        valid_values = [str(original[column]) for column in model.PAYMENTS.columns]
        edge_cases = [
            NUMBER_TEXTS,
            [None, "", "x" * 50, "x" * 51, "Ay"],
            DATE_TEXTS,
            NUMBER_TEXTS,
        ]
        fields = [
            self.choice(pool) if self.random() < 0.25 else text
            for text, pool in zip(valid_values, edge_cases)
        ]
        return (record_id, *fields, self.instant())

    def file(self, file_id: int, table: model.Table) -> tuple:
        header = self.choice(
            [table.columns] * 3
            + [table.columns[::-1], table.columns[1:], ["note", *table.columns, "more"]]
        )
        column_types = {field.name: field.kind for field in table.fields}
        pools = {
            model.TEXT: [*TEXTS, "\U0001f682" * 15, "y" * 51, None],
            model.DATE: DATE_TEXTS,
        }

        def generate_field(column: str) -> str:
            text = (
                self.choice(
                    pools.get(column_types.get(column, model.TEXT), NUMBER_TEXTS)
                )
                or ""
            )
            should_quote = (
                any(special in text for special in ',"\n') or self.random() < 0.1
            )
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        def generate_record() -> str:
            num_fields = len(header) + self.choice([0] * 6 + [1, -1, -len(header)])
            return ",".join(map(generate_field, [*header, "surplus"][:num_fields]))

        lines = [
            ",".join(header),
            *(generate_record() for _ in range(self.choice([0, 3, 25]))),
        ]
        return (
            file_id,
            table.name,
            self.instant(),
            "\n".join(lines) + self.choice(["", "\n"]),
        )

    def customer_loads(self) -> list[dict]:
        start_ts = datetime(2022, 2, 1, 1, tzinfo=timezone.utc)
        ingest_times = [
            start_ts + timedelta(hours=hours)
            for hours in (0, 22, 23, 7300, 15600, 17000)
        ]
        loads = []
        for number in IDS:
            row = {}
            for ingest_ts in ingest_times:
                new_values = self.customer(number) | {
                    "country": self.choice([None, "Ay", "Ay ", ""]),
                    "salesrepemployeenumber": self.randrange(2),
                    "creditlimit": self.choice([0.0, 10.5]),
                }
                row = new_values | {
                    name: old for name, old in row.items() if self.random() < 0.85
                }
                loads += [
                    row | {"ingest_ts": ingest_ts, "source": "test"}
                ] * self.choice([0, 1, 1, 1, 9])
        self.shuffle(loads)
        return loads

    def order_loads(self) -> list[dict]:
        isolated_ts = datetime(2025, 3, 1, tzinfo=timezone.utc)
        loads = []
        for ingest_ts in sorted({self.instant() for _ in range(14)} | {isolated_ts}):
            for number in self.sample([*IDS[:20], *UNKNOWN_IDS], 12):
                row = self.order(number) | {"ingest_ts": ingest_ts, "source": "test"}
                row[
                    self.choice(["orderdate", "requireddate", "status", "comments"])
                ] = None
                loads += [row] * self.choice([1, 1, 3])
        self.shuffle(loads)
        return loads
