"""Builders for small test stores. All names, dates and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.schemas import SCHEMAS


def write_rows(path: Path, table: str, rows) -> None:
    """Write tuples to a single Parquet file, padding missing trailing columns with nulls."""
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_store(folder: Path, **tables) -> Path:
    """Write every table of a store. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return folder


NOW = datetime(2024, 8, 31, 12, 30)

_NAMES = [
    "Ada",
    "ada",
    "Ada ",
    "",
    "  ",
    "NULL",
    "Zoë",
    "Zoë",
    'a,"b"\n\tc',
    "音",
    "𝄞",
    "ｚ",
]
_COUNTRIES = ["USA"] * 5 + [
    "usa",
    "USA ",
    "Norland",
    "Norland",
    "Ilmaré",
    "ILMARE",
    "Peruvia",
    "",
]
_AMOUNTS = [
    Decimal(text) for text in ("0.99", "0.99", "1.99", "0.00", "2.01", "25.00", "50.00")
]
_YEARS = [
    "2004",
    " 1999 ",
    "1900",
    "1899",
    "2023",
    "2024",
    "2004\n",
    "\t2004",
    "٢٠٠٤",
    "04",
    "",
]
# Boundary timestamps: at and around report cutoffs, month ends, and a DST transition.
_TIMESTAMPS = [
    datetime(2024, 2, 29, 12, 30),
    datetime(2024, 2, 29, 12, 29, 59),
    datetime(2024, 5, 31, 12, 30),
    datetime(2024, 5, 31, 12, 29),
    datetime(2023, 1, 31, 12),
    datetime(2023, 2, 28, 12),
    datetime(2023, 3, 1, 4),
    datetime(2023, 9, 3, 0, 30),
    datetime(2023, 12, 31, 23, 59, 59),
    *(NOW - timedelta(days=days) for days in (0, 179, 180, 181, 359, 360, 361)),
]
_BIRTH_DATES = [
    date(1999, 8, 31),
    date(1999, 9, 1),
    date(1984, 2, 29),
    date(1964, 8, 31),
]
_BIRTH_DATES += [
    date(1913, 8, 31),
    date(1913, 9, 1),
    date(2024, 8, 31),
    date(2024, 9, 1),
]


def generate_dirty_store(
    seed: int, nulls: float = 0.08, size: int = 60
) -> dict[str, list[tuple]]:
    """Generate store tables with nulls, duplicates, ties, orphaned foreign keys and hot keys.

    Customer 1, track 1 and invoice 1 each account for about a third of the referencing rows.
    """
    rng = random.Random(seed)

    def pick_or_null(values):
        return None if rng.random() < nulls else rng.choice(values)

    def pick_foreign_key(count, hot_rate=0.0):
        return 1 if rng.random() < hot_rate else pick_or_null(range(-1, count + 3))

    def pick_timestamp():
        return rng.choice(
            _TIMESTAMPS + [NOW - timedelta(hours=rng.randrange(20_000))] * 24
        )

    def make_invoice(invoice_id):
        location = (
            pick_or_null(_COUNTRIES),
            pick_or_null(["CA", "ca", None]),
            pick_or_null(_NAMES[:8]),
        )
        payment = (
            pick_or_null([*_AMOUNTS, Decimal("-30.00")]),
            pick_or_null(["card", "wallet", "Card"]),
        )
        return (
            invoice_id,
            pick_foreign_key(size, hot_rate=0.33),
            pick_or_null([pick_timestamp()]),
            *location,
            *payment,
        )

    def make_invoice_line():
        ids = (
            pick_foreign_key(5 * size, hot_rate=0.3),
            pick_foreign_key(size, hot_rate=0.33),
        )
        return (*ids, pick_or_null(_AMOUNTS), pick_or_null([1, 1, 1, 1, 2, 0, -1]))

    def make_invoice_change(change_id):
        operation = pick_or_null(["upsert"] * 4 + ["void", "VOID"])
        row = make_invoice(pick_foreign_key(6 * size, hot_rate=0.2))
        return (
            change_id,
            pick_timestamp(),
            operation,
            *(row[:1] if operation == "void" else row),
        )

    def make_customer_fields():
        return (pick_or_null(_NAMES), pick_or_null(_NAMES), pick_or_null(_COUNTRIES))

    def make_profile_update(update_id):
        key_and_timestamp = (
            pick_foreign_key(size, hot_rate=0.2),
            rng.choice(_TIMESTAMPS[:4]),
        )
        return (
            update_id,
            *key_and_timestamp,
            *make_customer_fields(),
            pick_or_null(_BIRTH_DATES),
            pick_or_null(["female", "male", "other"]),
        )

    def make_release_notice(notice_id):
        sent_at = datetime(rng.choice([2004, 2023]), 1, rng.choice([1, 2]))
        return (
            notice_id,
            pick_foreign_key(size // 3),
            sent_at,
            pick_or_null(["Ash", "ash", "Elm"]),
            pick_or_null(_YEARS),
        )

    def duplicate_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    return {
        "store_customer": [(i, *make_customer_fields()) for i in range(size)],
        "invoice": [make_invoice(i) for i in range(5 * size)],
        "invoice_line": duplicate_and_shuffle(
            [make_invoice_line() for _ in range(20 * size)]
        ),
        "track": duplicate_and_shuffle(
            [
                (
                    i,
                    pick_or_null(_NAMES),
                    pick_foreign_key(size // 3),
                    pick_foreign_key(6),
                )
                for i in range(size)
            ]
        ),
        "album": [
            (i, pick_or_null(_NAMES), pick_foreign_key(size // 6))
            for i in range(size // 3)
        ],
        "artist": [(i, pick_or_null(_NAMES)) for i in [None, *range(size // 6)]],
        "genre": list(
            enumerate(["Rock", "Metal", "Metal", "rock", None, "Jazz", "Folk", "Dub"])
        ),
        "playlist": duplicate_and_shuffle(
            [(pick_foreign_key(8), pick_or_null(_NAMES)) for _ in range(size // 2)]
        ),
        "invoice_feed": duplicate_and_shuffle(
            [make_invoice_change(i) for i in range(3 * size)]
        ),
        "profile_update": duplicate_and_shuffle(
            [make_profile_update(i) for i in range(2 * size)]
        ),
        "album_release": duplicate_and_shuffle(
            [make_release_notice(i) for i in range(size)]
        ),
        "market": [
            (country, "North", pick_or_null(range(1, 10**6)), pick_or_null(_AMOUNTS))
            for country in dict.fromkeys([*_COUNTRIES, "Nowhere"])
        ],
    }
