"""Small edge-case tables that meet only the guaranteed constraints: required columns and unique ids.

All values are synthetic, including the malformed catalogue records.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time
from decimal import Decimal

IDS = [-7, 0, *range(1, 30), 2**31, 2**40, 2**62]
SLICE_DATES = [
    date(2021, 12, 31),
    date(2022, 1, 1),
    date(2022, 2, 1),
    date(2022, 2, 28),
    date(2022, 3, 1),
    date(2022, 3, 17),
    date(2022, 3, 18),
    date(2022, 4, 1),
    date(2022, 4, 29),
    date(2022, 4, 30),
    date(2022, 5, 1),
]
DST_START_DATE = date(2022, 3, 13)
DAYS = [
    *[*SLICE_DATES, DST_START_DATE] * 3,
    date.min,
    date(1582, 10, 10),
    date(1969, 12, 31),
    date.max,
]
TIMES = [time.min, time(microsecond=1), time(2, 30), time(3, 30), time.max]
NAMES = [
    "",
    " ",
    "Oak Desk",
    " oak  desk ",
    "oak\u00a0desk",
    "Oak Disk",
    "Oak Desks\t",
    "O'Neil lamp, 12\" \\",
    "Caf\u00e9 table",
    "Cafe\u0301 table",
    "Стол",
    "стул",
    "two\nlines",
    "\U0001fa91 chair",
    "n" * 50 + "  ",
    "long " * 80,
    *(f"Shelf {number}" for number in range(0, 400, 7)),
]
CATEGORIES = ["Office", "office ", "Garden", "", "null"]
SUB_CATEGORIES = ["Desks", "Lamps", "Tools", ""]
SHIP_MODES = ["First Class", " first class", "Standard Class", ""]
QUANTITIES = [1, 1, 2, 3, 7, 0, -2, 2**31 - 1, -(2**31)]
AMOUNTS = list(
    map(Decimal, "0.01 0.05 1.25 9.99 40 250 0 -3.5 99999999.99 -99999999.99".split())
)
DISCOUNTS = list(map(Decimal, "0 0 0.1 0.15 0.5 1 1.01 -0.01 9.99 -9.99".split()))
MALFORMED_RECORDS = [
    "",
    "Product Name,Category,Sub-Category,downloaded",
    "a,b,c",
    "a,b,c,d,0",
    "a,,c,0",
    '"",b,c,0',
    'a"b,b,c,0',
    '"a,b,c,0',
    '"a"b,b,c,1',
    "a,b,c,2",
    "a,b,c, 0",
    "a,b,c,10",
    "a,b,c,0\n",
    "a\rb,b,c,0",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    return {
        "src_customers": [
            (i, gen.maybe(NAMES), gen.maybe_moment()) for i in gen.some_ids()
        ],
        "src_products": [
            (i, *gen.product(), gen.maybe_moment()) for i in gen.some_ids()
        ],
        "src_currencies": [
            (
                i,
                gen.maybe(["EUR", "eur "]),
                "Euro",
                gen.maybe_moment(),
                gen.maybe_moment(),
            )
            for i in range(4)
        ],
        "src_orders": [(i, *gen.order(), gen.maybe_moment()) for i in gen.some_ids()],
        "src_order_items": gen.with_copies([gen.line() for _ in range(400)]),
        "src_payments": [gen.payment(index) for index in range(90)],
        "stg_products": gen.staging(lambda: (*gen.product(), gen.moment())),
        "stg_customers": gen.staging(lambda: (gen.maybe(NAMES[:3]),)),
        "stg_orders": gen.staging(gen.order),
        "catalogue_records": [(3 * index - 5, gen.record()) for index in range(150)],
        "model_scores": gen.with_copies(
            [
                (gen.id(), gen.choice("ABC"), gen.maybe([-1, 7, 8, 9, 11]))
                for _ in range(60)
            ]
        ),
        "dds_products": gen.with_copies([gen.old_version() for _ in range(250)]),
    }


class _EdgeCaseGenerator(random.Random):
    def maybe(self, choices):
        return None if self.random() < 0.15 else self.choice(choices)

    def id(self):
        """Return a skewed random id: one hot key accounts for over a third of the values."""
        return 1 if self.random() < 0.35 else self.choice(IDS)

    def some_ids(self):
        return [i for i in IDS if i == 1 or self.random() < 0.85]

    def moment(self):
        return datetime.combine(self.choice(DAYS), self.choice(TIMES))

    def maybe_moment(self):
        return self.maybe([self.moment()])

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        self.shuffle(rows)
        return rows

    def product(self):
        categories = self.maybe(CATEGORIES), self.maybe(SUB_CATEGORIES)
        return self.maybe(NAMES), *categories, self.maybe_moment()

    def order(self):
        return self.id(), self.maybe(DAYS), self.maybe(DAYS), self.maybe(SHIP_MODES)

    def line(self):
        product_id = self.choice([self.id(), self.randint(2, 5)])
        amounts = self.maybe(QUANTITIES), self.maybe(AMOUNTS)
        currency_and_discount = self.maybe([0, 1, 1, 2, 99]), self.maybe(DISCOUNTS)
        return (
            self.id(),
            product_id,
            *amounts,
            *currency_and_discount,
            self.maybe_moment(),
            self.maybe_moment(),
        )

    def payment(self, index):
        payment_id = self.choice(["P", "p", "\uff21", "\U0001d400"]) + str(index)
        order_id = self.choice([None, self.id()])
        return payment_id, self.id(), self.maybe(DAYS), order_id, self.maybe(AMOUNTS)

    def staging(self, make_attributes):
        """Generate staging rows. Rows sharing an id, slice and processing time are exact duplicates."""
        keys = {
            (self.id(), self.moment(), self.choice(SLICE_DATES)) for _ in range(200)
        }
        return self.with_copies(
            [(i, *make_attributes(), "SLS", *lineage) for i, *lineage in sorted(keys)]
        )

    def old_version(self):
        validity = self.choice(SLICE_DATES), self.maybe(SLICE_DATES)
        lineage = datetime(2022, 5, 1, 2, 0, 0, self.randrange(2)), self.choice(
            SLICE_DATES
        )
        return self.id(), self.id(), *self.product()[:3], *validity, *lineage

    def record(self):
        if self.random() < 0.25:
            return self.choice(MALFORMED_RECORDS)
        fields = [
            self.choice(choices)
            for choices in (NAMES, CATEGORIES, SUB_CATEGORIES, "01")
        ]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        return ",".join(self.choice(variants) for variants in zip(fields, quoted))
