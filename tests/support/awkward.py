"""Random tables generated from small value pools to cover ties, key collisions and nulls.

All data, including the malformed text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from shelfline.products.model import FEED_COLUMNS
from tests.support.tables import write_tables

HOT_PRODUCT = 7_000_000_001

_NAN, _INFINITY = float("nan"), float("inf")
# The last two titles sort differently by code point than by UTF-16 code unit.
_TITLES = [
    "Saw",
    "Saw",
    "Saw",
    " Saw ",
    "saw",
    "",
    "  ",
    "\tSaw",
    "\uff5e",
    "\U0001f527",
]
_DESCRIPTIONS = [None, "a", "a", "a", "b", "", 'a "b", c\\\r\nd', "NA"]
_BRANDS = ["Acme", "Acme", "Acme", " Acme", "Bolt", "Bolt", "Cog", "", " ", None]
_CURRENCIES = ["USD", "USD", "USD", "EUR", " usd ", "ß", "", None]
_AVAILABILITIES = ["InStock", "InStock", "OutOfStock", "OutOfStock", " InStock ", None]
_UNUSABLE_PRICES = [0.0, -1.0, 99999999.995, _NAN, _INFINITY, None]
_RAW_PRICES = [10.0] * 12 + [
    13.0,
    13.01,
    7.0,
    1.005,
    0.004,
    99999999.994,
    *_UNUSABLE_PRICES,
]
_PRICES = [Decimal(text) for text in ["10.00"] * 8 + ["13.00", "0.50", "0.00", "-1.00"]]
_LOADS = [
    datetime(2024, 3, day, hour)
    for day, hour in [(1, 12), (2, 6), (2, 12), (4, 12), (9, 12), (10, 2), (12, 12)]
]
_TIMESTAMPS = [
    datetime(2023, 6, 1),
    datetime(2024, 1, 1),
    datetime(2024, 1, 1, 0, 0, 0, 1),
    datetime(2024, 1, 20, 8, 30, 0, 250000),
    datetime(2024, 2, 1),
    datetime(2024, 2, 1, 12),
    datetime(2024, 2, 15),
    datetime(2024, 2, 29),
    datetime(2024, 3, 1),
    datetime(2024, 3, 2, 12),
    # Inside a daylight-saving gap.
    datetime(2024, 3, 10, 2, 30),
]
_BAD_TEXT = [
    " ",
    "$24.99",
    "1,5",
    "1e999",
    "0x10",
    "1d",
    "\t1",
    "1\n",
    "2024-02-30",
    "2024-01-01 24:00:00",
    " NA",
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Generate and write every input table, and return the data directory path."""
    generator = _RowGenerator(seed)
    invalid_load = [generator.raw_row(datetime(2024, 3, 7, 12)) | {"title": None}]
    return write_tables(
        folder,
        raw_products=generator.with_repeats(150, lambda: generator.raw_row(_LOADS[-1])),
        raw_loads=generator.with_repeats(
            700, lambda: generator.raw_row(generator.choice(_LOADS))
        )
        + invalid_load,
        product_feed=generator.with_repeats(
            300, lambda: generator.feed_record(date(2024, 3, generator.randint(9, 11)))
        ),
        feed_files=generator.files(40),
        dim_products=generator.with_repeats(180, generator.version),
        product_snapshot=generator.with_repeats(180, generator.snapshot_row),
        price_lookups=[
            {"lookup_id": lookup_id, **generator.question()} for lookup_id in range(400)
        ],
        reprice_requests=[generator.request(request_id) for request_id in range(80)],
        restore_points=[
            {
                "point_id": n - 1,
                "point_name": "p",
                "as_of": generator.choice(_TIMESTAMPS),
            }
            for n in range(6)
        ],
        events=generator.with_repeats(300, generator.event),
    )


class _RowGenerator(random.Random):
    def with_repeats(self, size: int, row_factory) -> list[dict]:
        rows = [row_factory() for _ in range(size)]
        return rows + self.choices(rows, k=size // 10)

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def product(self) -> int:
        return HOT_PRODUCT if self.random() < 1 / 3 else self.randint(-2, 60)

    def instant(self, product_id: int | None = None) -> datetime:
        if product_id == HOT_PRODUCT and self.random() < 0.8:
            return datetime(2024, 1, 1) + timedelta(days=self.randint(0, 70))
        return self.choice(_TIMESTAMPS)

    def attributes(self, product_id: int) -> dict:
        return {
            "title": self.choice(_TITLES) if self.random() < 0.4 else "Saw",
            "description": self.choice(_DESCRIPTIONS) if self.random() < 0.6 else "a",
            "brand": self.choice(_BRANDS) if self.random() < 0.4 else "Acme",
            "currency": self.choice(_CURRENCIES) if self.random() < 0.4 else "USD",
            "availability": self.choice(_AVAILABILITIES),
            "url": self.maybe("https://shop.example/p"),
            "uniq_id": self.maybe(self.choice("uuuuv")),
            "created_at": self.maybe(self.instant()),
            "updated_at": self.maybe(self.instant(product_id)),
        }

    def raw_row(self, loaded_at: datetime | None) -> dict:
        product_id = self.product()
        row = self.attributes(product_id)
        codes = [None] * 40 + [
            0.0,
            -1.0,
            _NAN,
            _INFINITY,
            2.5,
            4006381333931.0 + self.randint(0, 25),
        ]
        return row | {
            "row_index": self.maybe(self.randint(0, 200)),
            "product_id": self.maybe(product_id, 0.03),
            "title": self.maybe(row["title"], 0.03),
            "sku": self.choice(codes),
            "gtin13": self.choice(codes),
            "price": self.choice(_RAW_PRICES),
            "scraped_at": self.maybe(self.instant()),
            "loaded_at": loaded_at,
        }

    def feed_record(self, day: date) -> dict:
        row = self.raw_row(None)
        record = {
            name: (
                self.choice([None, "", "N/A", "null"])
                if row.get(name) in (None, _INFINITY)
                else str(row[name])
            )
            for name in FEED_COLUMNS
        }
        if row["product_id"] is not None:
            record["product_id"] += self.choice(["", "", ".0", ".9", "e0", " "])
        if day.day > 10 and self.random() < 0.3:
            record[
                self.choice(["row_index", "product_id", "sku", "price", "updated_at"])
            ] = self.choice(_BAD_TEXT)
        return {"feed_date": day, **record}

    def files(self, count: int) -> list[dict]:
        days = [date(2024, 3, self.randint(10, 12)) for _ in range(count)]
        files = [
            {
                "file_name": f"{self.randint(0, 30)}.csv",
                "feed_date": day,
                "csv_text": self.csv_text(day),
            }
            for day in days
        ]
        deliveries = files + self.choices(files, k=count // 4)
        return [
            {"file_id": file_id, "arrived_at": self.instant(), **file}
            for file_id, file in enumerate(deliveries)
        ]

    def csv_text(self, day: date) -> str:
        header = [
            *FEED_COLUMNS,
            *self.choice([[], [], ["rating"], ["price", "", "Title", "a,b"]]),
        ]
        if self.random() < 0.3:
            self.shuffle(header)
        if self.random() < 0.1:
            header.remove("url")
        records = [self.feed_record(day) for _ in range(self.randint(0, 8))]
        rows = [[record.get(name) or "" for name in header] for record in records]
        rows = [self.choice([row, row, row, row[:-3], [*row, ""], []]) for row in rows]
        lines = [",".join(map(self.csv_field, row)) for row in [header, *rows]]
        eol = self.choice(["\n", "\r\n"])
        text = (
            self.choice(["", "\ufeff", eol])
            + eol.join(lines)
            + self.choice(["", eol, eol, eol, f'{eol}1,"open'])
        )
        return self.choice([text] * 12 + ["", "\ufeff", eol])

    def csv_field(self, value: str) -> str:
        needs_quotes = any(character in value for character in ',"\r\n')
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or self.random() < 0.2
            else value
        )

    def interval(self, product_id: int) -> dict:
        start = self.instant(product_id)
        end = self.choice(
            [
                None,
                self.instant(product_id),
                self.instant(product_id),
                start + timedelta(days=self.randint(0, 3)),
            ]
        )
        if product_id == HOT_PRODUCT and self.random() < 0.8:
            end = start + timedelta(days=self.randint(0, 3))
        return {"valid_from": self.maybe(start), "valid_to": end}

    def version(self) -> dict:
        product_id = self.product()
        row = self.attributes(product_id) | self.interval(product_id)
        return row | {
            "surrogate_key": self.maybe(f"k{self.randint(0, 300)}"),
            "product_id": self.maybe(product_id),
            "title": self.maybe(row["title"]),
            "category": row["brand"],
            "price": self.maybe(self.choice(_PRICES)),
            "is_current": self.maybe(self.random() < 0.5),
        }

    def snapshot_row(self) -> dict:
        product_id = self.product()
        row = self.attributes(product_id) | self.interval(product_id)
        if self.random() < 0.5:
            row |= {
                "title": "Saw",
                "description": None,
                "brand": "Acme",
                "currency": "USD",
                "uniq_id": "u",
            }
        brand = row["brand"] or ""
        return row | {
            "product_id": product_id,
            "brand": brand,
            "category": brand,
            "price": self.choice(_PRICES),
            "scd_id": f"k{self.randint(0, 300)}",
            "scd_updated_at": self.maybe(row["updated_at"]),
        }

    def question(self) -> dict:
        product_id = self.product()
        return {
            "product_id": self.maybe(product_id),
            "as_of": self.maybe(
                self.instant(product_id) + timedelta(hours=self.choice([0, 5]))
            ),
        }

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "product_id": self.maybe(self.product()),
            "factor": self.maybe(
                Decimal(
                    self.choice(["1.0999", "1.1", "1.1505", "1.2345", "1.3", "1.3001"])
                )
            ),
            "retitle": self.maybe(self.random() < 0.5),
            "requested_at": self.instant(),
        }

    def event(self) -> dict:
        return {
            "event_id": self.randint(0, 5),
            "ts": self.maybe(self.instant()),
            "user_id": self.maybe(self.product() % 12),
            "event_type": self.choice(["view", "view", "buy", "", None]),
        }
