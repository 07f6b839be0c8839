"""Small raw tables for tests. All IDs, names and text are synthetic, and many values are deliberately malformed."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.sources.raw import COLUMNS, SOURCE_COLUMNS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

INVALID_TIMESTAMPS = [
    "",
    "  ",
    "05/03/2024",
    "2024-02-30",
    "2024-1-5",
    "2024-03-05 24:00:00",
    "2024-03-05 10:00",
    "2024",
    "now",
]
INVALID_NUMBERS = [
    "",
    " ",
    "12,90",
    "$ 12.90",
    "500 g",
    "n/d",
    "NaN",
    "Infinity",
    "12d",
    "0x1A",
    "1_000",
    "\t5",
    "-",
    ".",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0.0",
    "-3",
    "+7",
    " 12.90 ",
    "1.5e2",
    "5.",
    ".5",
    "1.005",
    "0.125",
    "2490.00",
]
EDGE_CASE_TEXT = [
    " padded ",
    "a, comma",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#hash",
    "🙂",
]

_STATES = ["XA", "XA", "XA", "VB", "xa", "XA ", "É", "\U0001f600", "\uffee"]
_ZIPS = ["01597", "1597", "41020", "50923", "00001", "99999", "123456", " 777", "88888"]
_CATEGORIES = [
    "livros",
    "velas",
    "mapas",
    "tintas",
    "Livros",
    "cerâmica",
    "cera\u0302mica",
    "vasos",
    "misterio",
]
_STATUSES = ["delivered"] * 5 + [
    "shipped",
    "approved",
    "canceled",
    "unavailable",
    "DELIVERED",
    "deleted",
]
_PHRASES = [
    "Não chegou",
    "NÃO CHEGOU!",
    "na\u0303o chegou",
    "ótimo produto",
    "veio trincado",
    "abc123def_ghi",
    "??",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all raw tables as Parquet. Omitted tables are written empty, and missing columns default to null."""
    for name in COLUMNS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of a raw table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in COLUMNS[table_name].items()
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with duplicate keys, frequent ties and orphaned foreign keys."""
    generator = _RandomDataGenerator(seed)
    tables = {
        "raw_orders": [generator.order() for _ in range(110)],
        "raw_order_items": [generator.item() for _ in range(500)],
        "raw_payments": [generator.payment() for _ in range(130)],
        "raw_reviews": [generator.review() for _ in range(160)],
        "raw_customers": [
            generator.party("customer", 40)
            | {"customer_unique_id": generator.id("u", 15)}
            for _ in range(60)
        ],
        "raw_products": [generator.product() for _ in range(30)],
        "raw_sellers": [generator.party("seller", 8) for _ in range(12)],
        "raw_geolocation": [generator.point() for _ in range(80)],
    }
    tables = {
        name: generator.with_nulls_and_repeats(rows) for name, rows in tables.items()
    }
    translations = [
        ("livros", "books"),
        ("livros", "books"),
        ("velas", "candles"),
        ("velas", "bougies"),
        ("mapas", "maps"),
    ]
    translations += [
        ("tintas", "paints"),
        ("cerâmica", "pottery"),
        ("vasos", None),
        (None, "sundries"),
    ]
    translations += [("misterio", "unknown")]
    tables["raw_category_translation"] = [
        dict(zip(COLUMNS["raw_category_translation"], pair)) for pair in translations
    ]
    updates = [generator.update(update_id) for update_id in range(150)]
    tables["raw_order_updates"] = generator.sample(updates + updates[:20], 170)
    tables["landing_files"] = _make_landing_files()
    return tables


class _RandomDataGenerator(random.Random):
    def id(self, prefix: str, cardinality: int) -> str:
        """Return a random ID, skewed so that about a third of the values are the same hot key."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def time(self) -> datetime:
        """Return a timestamp near a DST transition or leap day, often at midnight. Months in between stay empty."""
        start = self.choice(
            [datetime(2023, 9, 25), datetime(2024, 2, 25), datetime(2024, 9, 22)]
        )
        return start + timedelta(
            days=self.randrange(12), seconds=self.choice([0, 0, 1800, 86399, 45296.5])
        )

    def time_text(self, timestamp: datetime) -> str:
        variants = [str(timestamp)] * 6 + [
            timestamp.isoformat(),
            f" {timestamp} ",
            str(timestamp.date()),
            self.choice(INVALID_TIMESTAMPS),
        ]
        return self.choice(variants)

    def number_text(self) -> str:
        typical_value = (
            f"{self.choice([10, 10, 20, 50, 99])}.{self.choice(['00', '10', '90'])}"
        )
        return self.choice(
            [typical_value] * 6
            + [self.choice(EDGE_CASE_NUMBERS), self.choice(INVALID_NUMBERS)]
        )

    def order(self) -> dict:
        purchased_at = self.time()
        milestones = (
            purchased_at + timedelta(days=self.randint(-1, 3) + offset)
            for offset in range(4)
        )
        approved_at, shipped_at, delivered_at, estimated_delivery = milestones
        return {
            "order_id": f"o{self.randrange(80)}",
            "customer_id": self.id("c", 45),
            "order_status": self.choice(_STATUSES),
            "order_purchase_timestamp": self.time_text(purchased_at),
            "order_approved_at": approved_at,
            "order_delivered_carrier_date": shipped_at
            + timedelta(minutes=self.randrange(90)),
            "order_delivered_customer_date": self.choice(
                [self.time_text(delivered_at)] * 3 + [None]
            ),
            "order_estimated_delivery_date": self.time_text(estimated_delivery),
        }

    def item(self) -> dict:
        return {
            "order_id": self.id("o", 90),
            "order_item_id": self.randint(1, 3),
            "product_id": self.id("p", 24),
            "seller_id": self.id("s", 10),
            "shipping_limit_date": self.time(),
            "price": self.number_text(),
            "freight_value": self.number_text(),
        }

    def payment(self) -> dict:
        return {
            "order_id": self.id("o", 90),
            "payment_sequential": self.randint(1, 2),
            "payment_type": self.choice(
                ["credit_card", "voucher", "VOUCHER", "not_set"]
            ),
            "payment_installments": self.randint(0, 3),
            "payment_value": self.number_text(),
        }

    def review(self) -> dict:
        return {
            "review_id": self.id("r", 100),
            "order_id": self.id("o", 90),
            "review_score": self.choice(
                [*"1122345", " 5", "+1", "0", "10", "4/5", "4.0", "99999999999", ""]
            ),
            "review_comment_title": self.choice(EDGE_CASE_TEXT),
            "review_comment_message": " ".join(
                self.sample(_PHRASES + EDGE_CASE_TEXT, self.randrange(4))
            ),
            "review_creation_date": self.time().replace(
                hour=0, minute=0, second=0, microsecond=0
            ),
            "review_answer_timestamp": self.time(),
        }

    def party(self, entity_type: str, cardinality: int) -> dict:
        return {
            f"{entity_type}_id": f"{entity_type[0]}{self.randrange(cardinality)}",
            f"{entity_type}_zip_code_prefix": self.choice(_ZIPS),
            f"{entity_type}_city": self.choice(EDGE_CASE_TEXT),
            f"{entity_type}_state": self.choice(_STATES),
        }

    def product(self) -> dict:
        return {
            "product_id": f"p{self.randrange(20)}",
            "product_category_name": self.choice(_CATEGORIES),
            "product_photos_qty": self.randrange(3),
            "product_weight_g": self.number_text(),
        }

    def point(self) -> dict:
        zip_prefix = self.choice(_ZIPS[:-1])
        lat = -20 + 0.25 * _ZIPS.index(zip_prefix) + self.randrange(3) / 100
        lng = -50 + self.randrange(3) / 100
        outliers = [
            (0.0, 0.0),
            (0.0, lng),
            (91.0, lng),
            (lat, -181.0),
            (float("nan"), lng),
            (abs(lat), lng),
        ]
        lat, lng = self.choice([(lat, lng)] * 18 + outliers)
        return {
            "geolocation_zip_code_prefix": zip_prefix,
            "geolocation_lat": lat,
            "geolocation_lng": lng,
        }

    def update(self, update_id: int) -> dict:
        changed_at = datetime(2024, 10, 1) + timedelta(
            minutes=self.choice([0, 30, 59, 60, 1440, 4000])
        )
        order = self.order() | {
            "order_id": self.choice([self.id("o", 100)] * 15 + [None])
        }
        return {
            name: None if self.random() < 0.05 else value
            for name, value in order.items()
        } | {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": changed_at
            + timedelta(seconds=self.choice([1, 3600, 3601, 900_000])),
            "is_deleted": self.random() < 0.15,
        }

    def with_nulls_and_repeats(self, rows: list[dict]) -> list[dict]:
        rows = [
            {
                name: None if self.random() < 0.04 else value
                for name, value in row.items()
            }
            for row in rows
        ]
        rows += [*self.sample(rows, len(rows) // 8), {}, {}]
        return self.sample(rows, len(rows))


def _make_landing_files() -> list[dict]:
    reviews_header, payments_header = (
        ",".join(SOURCE_COLUMNS[source]) for source in ("reviews", "payments")
    )
    contents = [
        (
            "reviews",
            f'{reviews_header}\nr1,o1,5,"a, b","say ""hi""\nagain",2024-11-01,2024-11-01 10:00:00\n',
        ),
        (
            "reviews",
            f'\ufeff{reviews_header}\r\n\r\nr2,o2, 4 ,"","one\r\n\r\ntwo\\",2024-11-01 00:00:00,\r\n\r\nr3,o2',
        ),
        (
            "reviews",
            f'{reviews_header}\nr4,o3,1,t,m,2024-11-02,2024-11-02,surplus\n,,,,,,\n""\n \n',
        ),
        ("reviews", f'{reviews_header}\nr5,o4,1,t,"cut off'),
        ("reviews", f'{reviews_header}\nr6,o4,1,stray " quote",m,,\n'),
        ("reviews", f'{reviews_header}\nr7,o4,1,"closed" early,m,,\n'),
        (
            "reviews",
            reviews_header.replace("order_id", "Order ID")
            + ",channel\nr8,o5,2,,lone\rreturn,,,app\n",
        ),
        ("reviews", reviews_header),
        ("reviews", ""),
        ("reviews", "\ufeff\r\n\n"),
        (
            "payments",
            f"{payments_header}\no1,1,voucher,007,12.5\no1,2,voucher,3000000000,1e3\n",
        ),
        (
            "payments",
            f"{payments_header}\no1,1,voucher,007,12.5\no1,2,voucher,3000000000,1e3\n",
        ),
        (
            "payments",
            '"order_id","order_id",,"payment_value",big\n"","o8",lost,"-4",99999999999999999999\no9,o8,,,\n',
        ),
        (
            "orders",
            f"{payments_header}\no1,1,voucher,007,12.5\no1,2,voucher,3000000000,1e3\n",
        ),
        ("sellers", "seller_id,order_id\ns1,o1\ns2,o1\n"),
        ("../returns", "order_id,when\no1,2024-02-29\no2,2024-02-30\n"),
    ]
    return [
        {
            "file_name": f"file_{99 - i}.csv",
            "source_name": source,
            "landed_at": datetime(2024, 11, 1, i // 2),
            "content": content,
        }
        for i, (source, content) in enumerate(contents)
    ]
