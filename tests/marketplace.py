"""Generate a small synthetic marketplace dataset with far more quality issues than real data.

Values are sampled from small pools, so ties, duplicates and same-day address changes are common.
Only the declared types, required columns and primary keys are guaranteed.
"""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from martwright.schema.source import STAGED_TABLES

ZIPS = ["01042", "01043", "20000", "69000", "99999", "123"]
CITIES = [
    "são paulo",
    " São Paulo ",
    "SAO PAULO",
    "sao paulo\t",
    "rio",
    "rio ",
    "riô",
    "",
]
STATES = ["SP", "sp", "RJ", "AM", "Ba", "XX", "S"]
CATEGORIES = [
    "velas",
    "VELAS ",
    " velas",
    "redes",
    "patins",
    "pincéis",
    "unknown",
    "",
    "  ",
    None,
]
STATUSES = ["delivered"] * 4 + [
    " Delivered",
    "DELIVERED ",
    "shipped",
    "canceled",
    "Unknown",
    " ",
]
PAYMENT_TYPES = ["card", " Card ", "slip", "voucher", "UNKNOWN", "", None]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "10.00", "10.00", "19.99", "250.50", "99999999.99")
]
MESSAGES = [
    "ótimo produto, chegou",
    'Péssimo\r\n"atraso" chegou 😡',
    "o\N{COMBINING ACUTE ACCENT}timo\\produto",
    '\n",\n\n',
    "12 34",
    "  ",
    None,
]
DEGREES = [-23.5, -23.5, -23.6, -22.9, -3.1, -46.6, 0.0, 21.0, math.nan, math.inf, None]

# Deliberately corrupted fields for the CSV records.
BAD_FIELDS = [
    "",
    '""',
    "NULL",
    "2.5",
    "1.234",
    "+1",
    "1e400",
    "-1e-5",
    "2147483648",
    "007",
]
BAD_FIELDS += ["2018-02-30 00:00:00", "2018-01-01", "x" * 101]
BAD_FIELDS += ['a"b', '"a"b', '"open', "a,b", "a\nb"]


def generate_edge_case_tables(
    seed: int, num_orders: int = 160
) -> dict[str, list[tuple]]:
    """Generate rows for all source tables, the incremental extracts and the raw CSV records."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_id(prefix: str, count: int) -> str:
        """Return one of `count` ids, or occasionally an orphan foreign key."""
        return f"{prefix}{rng.randrange(count) if rng.random() > 0.03 else 'gone'}"

    def maybe_null(value: object, null_rate: float = 0.1) -> object:
        return None if rng.random() < null_rate else value

    def jitter_timestamp(timestamp: datetime, *day_offsets: int) -> datetime:
        return timestamp + timedelta(
            days=choice(day_offsets), seconds=choice([0, 0, 120, 86_340])
        )

    def make_address() -> tuple:
        return choice(ZIPS), choice(CITIES), choice(STATES)

    def make_product(index: int) -> tuple:
        dimensions = [choice([0, 10, 2000, 2_147_483_647, None]) for _ in range(3)]
        weight = choice([-1, 0, 499, 500, 4999, 5000, None])
        return (
            f"p{index}",
            choice(CATEGORIES),
            maybe_null(40),
            maybe_null(300),
            maybe_null(1),
            weight,
            *dimensions,
        )

    def make_order(index: int) -> tuple:
        # Daylight saving time in São Paulo skipped the first hour of this day.
        purchased_at = jitter_timestamp(
            datetime(2017, 10, 15), -400, -30, 0, 0, 1, 29, 30, 78, 105, 198, 230, 350
        )
        milestone_offsets = [
            (-1, 0, 1),
            (0, 2),
            (-2, 0, 5, 10, 11, 15),
            (-3, 5, 10, 10, 900),
        ]
        timestamps = [
            purchased_at,
            *(jitter_timestamp(purchased_at, *days) for days in milestone_offsets),
        ]
        return (
            f"o{index}",
            sample_id("c", num_orders),
            choice(STATUSES),
            *map(maybe_null, timestamps),
        )

    def make_review(order: tuple) -> tuple:
        answered_at = jitter_timestamp(
            order[6] or datetime(2018, 1, 1), -15, -14, 0, 0, 1, 14, 14
        )
        created_at = answered_at.replace(hour=0, minute=0, second=0)
        texts = choice(["Bom", " ", None]), choice(MESSAGES)
        ids = maybe_null(sample_id("r", num_orders * 2)), maybe_null(order[0])
        return (
            *ids,
            choice([0, 1, 1, 2, 3, 5, 10, None]),
            *texts,
            maybe_null(created_at),
            maybe_null(answered_at),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    addresses = [make_address() for _ in range(6)]
    customer_unique_ids = ["u0"] * 20 + [f"u{i}" for i in range(40)]
    market_orders = [make_order(i) for i in range(num_orders)]
    products = [make_product(i) for i in range(24)]
    extract_times = [
        datetime(2018, 10, day, hour) for day in (2, 3, 9) for hour in (0, 12)
    ]
    tables = {
        "order_customers": [
            (f"c{i}", choice(customer_unique_ids), *choice(addresses))
            for i in range(num_orders)
        ],
        "sellers": [(f"s{i}", *make_address()) for i in range(8)],
        "category_translation": [
            ("velas", "candles"),
            ("Velas ", "lights"),
            ("redes", "candles"),
        ],
        "products": products,
        "market_orders": market_orders,
        "order_items": [
            (
                f"o{i}",
                line_number,
                sample_id("p", 22),
                sample_id("s", 7),
                maybe_null(choice(market_orders)[5]),
            )
            + (choice(AMOUNTS), choice(AMOUNTS))
            for i in range(num_orders + 3)
            for line_number in choice([[], [1], [1], [1, 2], [2, 3], range(1, 7)])
        ],
        "order_payments": with_duplicates(
            [
                (
                    maybe_null(sample_id("o", num_orders)),
                    choice([1, 1, 2, None]),
                    choice(PAYMENT_TYPES),
                )
                + (choice([0, 1, 3, None]), maybe_null(choice(AMOUNTS)))
                for _ in range(num_orders * 2)
            ]
        ),
        "order_reviews": with_duplicates(
            [make_review(choice(market_orders)) for _ in range(num_orders * 2)]
        ),
        "geolocation": with_duplicates(
            [
                (
                    maybe_null(choice(ZIPS[:4])),
                    choice(DEGREES),
                    choice(DEGREES),
                    maybe_null(choice(CITIES)),
                    "SP",
                )
                for _ in range(num_orders)
            ]
            + [("99999", None, 1.0, None, None)]
        ),
        "product_updates": products[:3] + [make_product(i) for i in range(12, 30)],
        "order_updates": with_duplicates(
            [
                (
                    *make_order(i)[:2],
                    choice([*STATUSES, "returned"]),
                    *make_order(i)[3:],
                    extracted_at,
                )
                for i in range(num_orders - 30, num_orders + 20)
                for extracted_at in rng.sample(extract_times, rng.randint(1, 6))
            ]
        ),
    }
    tables["csv_records"] = _csv_records(tables, rng)

    recent_orders = [
        row for row in market_orders if row[3] is None or row[3].year == 2018
    ]
    recent_orders += tables["order_updates"][-20:]
    return tables | {
        "item_updates": [
            (
                f"o{i}",
                line_number,
                sample_id("p", 30),
                sample_id("s", 7),
                None,
                choice(AMOUNTS),
                choice(AMOUNTS),
            )
            for i in range(num_orders - 40, num_orders + 22)
            for line_number in choice([[], [1], [1, 2], [7]])
        ],
        "payment_updates": with_duplicates(
            [
                (
                    maybe_null(choice(recent_orders)[0]),
                    choice([1, 2, None]),
                    choice([*PAYMENT_TYPES, "transfer"]),
                )
                + (choice([0, 1, 3, None]), maybe_null(choice(AMOUNTS)))
                for _ in range(num_orders // 2)
            ]
        ),
        "review_updates": with_duplicates(
            [make_review(choice(recent_orders)) for _ in range(num_orders // 2)]
        ),
    }


def csv_line(row: tuple, quote_all: bool = False) -> str:
    """Serialize a row in the CSV dialect of the source files."""
    return ",".join(_csv_field(value, quote_all) for value in row)


def _csv_field(value: object, force_quotes: bool) -> str:
    text = "" if value is None else str(value)
    if force_quotes or any(char in text for char in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text


def _csv_records(tables: dict[str, list[tuple]], rng: random.Random) -> list[tuple]:
    """Generate records for two CSV files per table; the second has a BOM, CRLF and full quoting."""
    records = [("ledger", "ledger.csv", 2, "of,no,known,table")]
    for spec in STAGED_TABLES:
        rows = tables[spec.name]
        if spec.name == "sellers":
            rows = rows[1:] + [(f"s{i}", "20000", "Rio", "rj") for i in (20, 21, 22)]
        for file_index, file_rows in enumerate([rows[::2], rows[1::2] + rows[:1]]):
            lines = [
                "\N{BYTE ORDER MARK}" * file_index
                + csv_line(tuple(spec.columns), bool(file_index))
            ]
            for row in file_rows:
                fields = [_csv_field(value, bool(file_index)) for value in row]
                if rng.random() < 0.15:
                    fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
                lines.append(",".join(fields))
            file_name, line_ending = f"{spec.name} {file_index}.csv", "\r" * file_index
            numbered_lines = enumerate([*lines, ""], start=1)
            records += [
                (spec.name, file_name, number, line + line_ending)
                for number, line in numbered_lines
            ]
    return [(record_id, *record) for record_id, record in enumerate(records, start=1)]
