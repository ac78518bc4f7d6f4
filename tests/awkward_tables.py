"""Small raw test tables covering edge cases. All values, including the malformed CSV text, are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from pricewright.sources.schemas import (
    CSV_LINES_SCHEMA,
    FEED_SCHEMAS,
    HEADER_NAMES,
    RECEIVED_TRANSACTIONS_SCHEMA,
    to_ddl,
)
from tests.support import make_arrow_table

SCHEMAS = {
    **FEED_SCHEMAS,
    "raw_transactions": RECEIVED_TRANSACTIONS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}

LONG_LABEL = "Slow-roasted seed and ancient grain breakfast clusters"
PRODUCT_IDS = ["P00", "", *(f"P{i:02d}" for i in range(2, 22)), "PＡ", "P\U0001f600"]
USER_IDS = ["guest", "", *(f"U{i:02d}" for i in range(30))]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables as Parquet files. Any table missing from ``tables`` is written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(to_ddl(schema), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


@cache
def awkward_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate skewed tables: one product, one customer and one competitor each get about a third of the rows."""
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    tables = {
        "raw_transactions": transactions,
        "product_metadata": _generate_products(rng),
        "consumer_insights": _generate_consumers(rng),
        "geography_occasion": _generate_geography(
            rng, [row[0] for row in transactions]
        ),
        "competitor_pricing": _generate_competitor_prices(rng),
    }
    return {**tables, "csv_lines": _generate_csv_lines(rng, tables)}


def _generate_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.06:
        # Both sides of a period boundary, and a time in the daylight saving gap.
        edge_cases = [
            datetime(2025, 7, 1),
            datetime(2025, 6, 30, 23, 59, 59, 999999),
            datetime(2025, 3, 9, 2, 30),
        ]
        return rng.choice([None, *edge_cases])
    # Leave the second half of 2024 without sales.
    day_offset = rng.choice(
        [rng.randrange(60), *(366 + rng.randrange(365) for _ in range(4))]
    )
    return datetime(2024, 1, 1) + timedelta(
        days=day_offset, microseconds=rng.randrange(86_400_000_000)
    )


def _generate_price(rng: random.Random, product_index: int) -> float | None:
    if rng.random() < 0.04:
        return rng.choice(
            [
                None,
                math.nan,
                math.inf,
                -math.inf,
                0.0,
                -12.5,
                4999.99,
                5000.0,
                123456789.12,
            ]
        )
    overrides = {
        2: 19.99,
        3: rng.choice([0.001, 0.004]),
        4: rng.choice([1.005, 2.675, 1.0049999999999997, 10.05 / 10]),
        5: rng.choice([10.0, 10.01]),
        6: rng.choice([15.0, 15.0, 25.0, 95.0]),
    }
    return overrides.get(
        product_index,
        round((18 + 3 * product_index) * rng.choice([0.7, 0.85, 0.9, 1, 1, 1, 1.2]), 2),
    )


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(2400):
        product_index = (
            0 if rng.random() < 0.3 else int(len(PRODUCT_IDS) * rng.random() ** 2.5)
        )
        price = _generate_price(rng, product_index)
        ts = _generate_timestamp(rng)
        is_discounted = price is not None and price < 18 + 3 * product_index
        quantity = (
            rng.choice([None, 0, -2, 90, 3_000_000_000])
            if rng.random() < 0.02
            else rng.randint(1, 3 + is_discounted)
        )
        order_id = rng.choices(
            [f"O{i:04d}", f"O{rng.randrange(2400):04d}", "O-resent", None],
            [86, 8, 5, 1],
        )[0]
        user_id = (
            "guest" if rng.random() < 0.3 else rng.choice([*USER_IDS, None, "stranger"])
        )
        product_id = (
            rng.choice([None, "unlisted"])
            if rng.random() < 0.02
            else PRODUCT_IDS[product_index]
        )
        channel = rng.choices(
            ["web", "app", "WEB", " web", "", None], [12, 6, 1, 1, 1, 1]
        )[0]
        received_date = (ts.date() if ts else date(2025, 12, 30)) + timedelta(
            days=rng.choice([0] * 9 + [100])
        )
        rows += [
            (order_id, user_id, product_id, price, quantity, ts, channel, received_date)
        ] * rng.choice([1] * 20 + [2])
    return rows


def _generate_products(rng: random.Random) -> list[tuple]:
    categories = ["Protein Bar"] * 6 + [
        "Protein bar ",
        "\u2003Proten Shake\u00a0",
        "Protein Shake",
        None,
        " ",
        "Açaí",
    ]
    categories += [
        "Acai",
        "Bar\t",
        'Say "hi", \\ twice\r\nor\nnot',
        LONG_LABEL,
        LONG_LABEL.replace("seed", "sead"),
    ]
    claims = [
        "HIGH PROTEIN, low-sugar",
        "ultrahigh-proteins,,Plant Based ",
        "plant\u2011based",
        None,
        " ",
        "a, A ,a",
    ]
    tags = ["oat, 抹茶, oat", "\u3000cacao", None, "", "Unknown"]
    sizes = ["1 ct", "1 ct ", "6 ct", None, " ", "#3\r"]
    return [
        (
            product_id,
            categories[i % len(categories)],
            rng.choice(claims),
            rng.choice(tags),
            rng.choice(sizes),
        )
        for i, product_id in enumerate([*PRODUCT_IDS, "never sold"])
    ]


def _generate_consumers(rng: random.Random) -> list[tuple]:
    personas = [
        "saver",
        "saver",
        "Saver",
        " saver\u00a0",
        "athlete",
        "athlete\t",
        None,
        "  ",
    ]
    user_ids = [
        *USER_IDS[:26],
        "guest",
        None,
        None,
        "absent",
        *["U03"] * 9,
        *rng.sample(USER_IDS, 4),
    ]
    return [
        (user_id, rng.choice(personas), rng.choice(["low ", "high", None]))
        for user_id in user_ids
    ]


def _generate_geography(rng: random.Random, order_ids: list[str | None]) -> list[tuple]:
    def make_location(order_id: str | None) -> tuple:
        state = rng.choice(
            ["North", "north", " North", "South", "East", "West", "São", "", None]
        )
        tier = rng.choices(
            ["Tier 1", "\u00a0Tier 2", "Tier 3", "tier 1", None], [8, 5, 3, 2, 2]
        )[0]
        return order_id, state, tier, rng.choice(["lunch", "Lunch ", "gym", " ", None])

    rows = [
        make_location(order_id)
        for order_id in [*order_ids, "no such order"]
        if rng.random() < 0.85
    ]
    return rows + [make_location(order_ids[7])] * 60


def _generate_competitor_prices(rng: random.Random) -> list[tuple]:
    timestamps = [_generate_timestamp(rng) for _ in range(150)]
    rows = []
    for _ in range(500):
        sku = 0 if rng.random() < 0.3 else rng.randrange(20)
        bad_price = rng.choice([None, math.nan, math.inf, 0.0, -1.0, 7000.005])
        price = (
            bad_price
            if rng.random() < 0.06
            else round(8 + 2.5 * sku + rng.choice([0, 0, 0, 0.01, 1.125]), 3)
        )
        rows.append(
            (None if sku == 1 else f"R{sku:02d}", price, rng.choice(timestamps))
        )
    return [
        *rows,
        ("twin a", 19.99, None),
        ("twin b", 19.99, None),
        ("unpriced", None, timestamps[0]),
    ]


def _generate_csv_lines(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    def to_csv_line(values: list, quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue()

    def corrupt_line(line: str) -> str:
        return rng.choice(
            [line[: len(line) // 2], f"{line},surplus", f'"{line}', f'"x"y,{line}', ""]
        )

    files = {}
    for name, schema in FEED_SCHEMAS.items():
        for part, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
            column_order = rng.sample(range(len(schema)), len(schema))
            header = [HEADER_NAMES.get(column, column) for column in schema]
            lines = [
                to_csv_line([row[i] for i in column_order], quoting)
                for row in [header, *tables[name][part::2]]
            ]
            files[name, f"{part}.csv"] = [
                lines[0],
                *(corrupt_line(x) if rng.random() < 0.03 else x for x in lines[1:]),
            ]
    files["raw_transactions", "forms.csv"] = [
        "quantity,price,timestamp,price,note",
        *(
            f"{text},1,,x,"
            for text in (
                "+7",
                "007",
                "9223372036854775807",
                "9223372036854775808",
                "1.0",
                "٣",
                " 1",
            )
        ),
        *(
            f"1,{text},,x,5'10\""
            for text in ("-0.0", "0", "+1.50", ".5", "5.", "1e3", "NaN", "1\n")
        ),
        *(
            f"1,1,2024-02-{text},x,"
            for text in (
                "29 23:59:59.5",
                "30 00:00:00",
                "01 24:00:00",
                "01T00:00:00",
                "01",
            )
        ),
    ]
    files["raw_transactions", "broken header.csv"] = ['"order_id,price', "O1,2"]
    files["returns", "unknown feed.csv"] = ["order_id", "O1", ""]
    files["consumer_insights", "header only.csv"] = ["user_id,,persona"]
    rows = [
        (f"{feed}/{file}", line_number, feed, line)
        for (feed, file), lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    return [
        *rows,
        ("consumer_insights/headless.csv", 2, "consumer_insights", "U1,saver,low"),
    ]
