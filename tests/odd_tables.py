"""Generate small edge-case tables for tests. All data, including malformed lines, is synthetic.

Each table is skewed: one key, file or record accounts for about a third of the rows.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
CATEGORY_TYPES = {"fuel_type": TEXT, "selling_type": TEXT, "transmission": TEXT}
SALE_TYPES = {
    "car_name": TEXT,
    "car_year": LONG,
    "selling_price": DOUBLE,
    "present_price": DOUBLE,
    "driven_kms": LONG,
    **CATEGORY_TYPES,
    "owners": LONG,
}
HEADER = "Car_Name,Year,Selling_Price,Present_Price,Driven_kms,Fuel_Type,Selling_type,Transmission,Owner"
LONG_MULTILINE_TEXT = 'One "careful" owner,\nC:\\garage\\ \U0001f697 ' * 110
NAMES = [
    *("vela gt", "Vela GT", " vela  gt", "vela\tgt", "vela\xa0gt ", "vela gt\r\n"),
    *(
        "",
        " ",
        "NA",
        "null",
        "0075",
        "75",
        '"',
        '""',
        "\\",
        "#1",
        "a,b",
        LONG_MULTILINE_TEXT,
    ),
    *("\xe9lan", "e\u0301lan", "\xc9lan", "\uff21", "\U0001f697", "झुल"),
]
FUELS = (
    ["Petrol"] * 9
    + ["Diesel"] * 5
    + ["CNG", "petrol", "Petrol ", "", "\uff21", "\U0001f50b"]
)
SELLERS = ["Dealer"] * 7 + ["Individual"] * 5 + ["o'Neil ${x}", " Individual"]
TRANSMISSIONS = ["Manual"] * 9 + ["Automatic"] * 4 + ["Automatic\xa0"]
MALFORMED_LINES = [
    *(None, "", "\r", HEADER, ",,,,,,,", ",,,,,,,,", ",,,,,,,,,"),
    '"open,2014,1,2,3,Petrol,Dealer,Manual,0',
    '17" rim,2014,1,2,3,Petrol,Dealer,Manual,0',
    '"closed"early,2014,1,2,3,Petrol,Dealer,Manual,0',
    '"say ""hi"", ok","2014.00","-1.50","NA","",N/A," Dealer",null,"0"\r',
    '"""",2014,0075,2,123456789012345,Petrol,Dealer,Manual,-0',
    '"' + 'long ""advert"", ' * 900 + '",2014,1,2,3,Petrol,Dealer,Manual,0',
    *(
        f"x,2014,1,2,{number},Petrol,Dealer,Manual,0"
        for number in (
            "3.5",
            "1e3",
            " 3",
            "3.",
            ".0",
            "+3",
            "1234567890123456",
            "٣",
            "nan",
        )
    ),
]
START = datetime(2026, 3, 1)
FIRST_ID = 2**53


def _inject_missing_values(rng: random.Random, values: list) -> tuple:
    def choose_missing_value(value):
        return rng.choice([None, math.nan]) if isinstance(value, float) else None

    return tuple(
        choose_missing_value(value) if rng.random() < 0.06 else value
        for value in values
    )


def _generate_categories(rng: random.Random) -> list[str]:
    return [rng.choice(choices) for choices in (FUELS, SELLERS, TRANSMISSIONS)]


def _generate_sale(rng: random.Random) -> tuple:
    year = rng.choice([*range(2008, 2027), 2031])
    present_price = rng.choice(
        [round(rng.lognormvariate(1.5, 0.8), 2)] * 30 + [0.0, -2.5]
    )
    selling_price = present_price * 0.9 ** (2026 - year) * rng.uniform(0.7, 1.1)
    selling_price = rng.choice(
        [round(selling_price, 1)] * 20 + [selling_price] * 9 + [-selling_price]
    )
    kms = rng.choice([rng.randrange(0, 90) * 1000] * 40 + [-1, 1_999_999])
    owners = rng.choice([0] * 12 + [1, 1, 2, 3, 10, -1])
    return _inject_missing_values(
        rng,
        [
            rng.choice(NAMES),
            year,
            selling_price,
            present_price,
            kms,
            *_generate_categories(rng),
            owners,
        ],
    )


def _generate_listings(rng: random.Random) -> list[tuple]:
    sales = [_generate_sale(rng) for _ in range(360)]
    template = ("template", 2020, 1.0, 1.0, 0, "Petrol", "Dealer", "Manual", 0)
    rare_category_sales = [
        ("rare", 2015, n + 1.0, 9.0, 5, f"fuel {n}", "Dealer", None, 0)
        for n in range(12)
    ]
    null_price_sale = ("unpriced", 2015, None, 9.0, 5, "Steam", "Dealer", "Manual", 0)
    sales += (
        [template] * 200
        + rng.choices(sales, k=30)
        + rare_category_sales
        + [null_price_sale]
    )
    sales += [(None,) * 9, (None, None, math.nan, *(None,) * 6)]
    ids = rng.sample(range(FIRST_ID, FIRST_ID + 2000), len(sales))
    return [(row_id, *sale) for row_id, sale in zip(ids, sales)]


def _generate_updates(rng: random.Random, listings: list[tuple]) -> list[tuple]:
    hot_row_id = min(row[0] for row in listings if row[1] == "template")
    rows = []
    for update_id in rng.sample(range(1, 5000), 300):
        existing_row = rng.choice(listings)
        row_id = rng.choice(
            [hot_row_id, existing_row[0], FIRST_ID + rng.randrange(-20, 80)]
        )
        values = rng.choice(
            [
                _generate_sale(rng),
                _generate_sale(rng),
                existing_row[1:],
                rng.choice(listings)[1:],
            ]
        )
        rows.append(
            (update_id, row_id, START + timedelta(days=rng.randrange(5)), *values)
        )
    return rows + rng.choices(rows, k=30)


def _generate_lines(rng: random.Random) -> list[tuple]:
    def format_csv_field(value) -> str:
        if value is None or value != value:
            return rng.choice(["", "NA", "N/A", "NaN", "NULL", "null"])
        text = str(value).replace("\n", " ").replace("\r", " ")
        if isinstance(value, int) and rng.random() < 0.1:
            text += ".0"
        must_quote = '"' in text or "," in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    sales = [_generate_sale(rng) for _ in range(90)]

    def generate_csv_line() -> str:
        return ",".join(map(format_csv_field, rng.choice(sales))) + rng.choice(
            ["", "\r"]
        )

    files = [
        ["\ufeff" + HEADER + "\r", *(generate_csv_line() for _ in range(80))],
        [HEADER, *MALFORMED_LINES],
        [HEADER],
        [HEADER, "cut,off"],
        [HEADER, "800,2014,1,2,3,Petrol,Dealer,Manual,0"],
        [None, generate_csv_line()],
        [generate_csv_line(), generate_csv_line()],
        *([HEADER, *(generate_csv_line() for _ in range(20))] for _ in range(6)),
    ]
    numbered_lines = (
        (file_id, n, text)
        for file_id, file in enumerate(files)
        for n, text in enumerate(file)
    )
    return [
        (FIRST_ID + 100 * n + file_id, file_id, text)
        for file_id, n, text in numbered_lines
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    prices = [0.0, -0.5, -0.001, 0.004, 0.125, 0.5, 2.675, 6.39356]
    prices += [25.0, 99.999, 100.0, 300.0, 1e15]
    rows = [
        (
            FIRST_ID + i,
            START
            + timedelta(hours=8 * rng.randrange(15), microseconds=-rng.randrange(2)),
            *_inject_missing_values(
                rng,
                [
                    rng.choice(prices),
                    rng.choice(
                        [0, 999, 30_000, 30_000, 300_000, 300_001, -5000, 2**40]
                    ),
                    rng.choice([0, 0, 0, 1, 3, 4, 11, -1]),
                    rng.choice([0, 1, 5, 5, 30, 31, 2017, -2]),
                    *rng.choice(
                        [_generate_categories(rng)] * 5
                        + [["Hydrogen", "", "Automatic"]]
                    ),
                ],
            ),
        )
        for i in range(200)
    ]
    rows.append((7, START, 25.0, 30_000, 0, 5, "Diesel", "Dealer", "Automatic"))
    return rows + [rows[-1]] * 100 + rng.choices(rows, k=20)


def _generate_predictions(rng: random.Random, listings: list[tuple]) -> list[tuple]:
    def generate_prediction(run_id: int, model: str) -> tuple:
        row_id = rng.choice(
            [rng.choice(listings)[0]] * 4 + [listings[0][0]] * 3 + [None, 5]
        )
        actual = round(rng.lognormvariate(1, 1), 1)
        return (
            run_id,
            model,
            row_id,
            *_inject_missing_values(rng, [actual, actual + rng.gauss(0, 1.5)]),
        )

    rows = [generate_prediction(1, "Linear") for _ in range(150)]
    rows += [
        generate_prediction(rng.randrange(1, 6), rng.choice(["Forest", "linear", ""]))
        for _ in range(250)
    ]
    rows += rng.choices(rows, k=20)
    rows += [(10, "Linear", None, 1.0, 2.0), (11, "Linear", None, 1.0, math.nan)]
    rows += [(12, model, None, 0.1, 0.1 * n) for model in ("A", "B") for n in range(3)]
    rows += [
        (13, model, None, 1.0 + n, 1.5 + n)
        for model in ("A", "B", "C")
        for n in range(7)
    ]
    rows += [(14, "Perfect", None, 1.0 + n, 1.0 + n) for n in range(3)]
    return [(FIRST_ID + 3 * i, *row) for i, row in enumerate(rows)]


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    def generate_values() -> list:
        ship_date = START + timedelta(
            seconds=rng.randrange(3), microseconds=rng.choice([0, 5, 10])
        )
        amounts = [float(rng.randrange(4)), rng.random(), 0.1, math.nan]
        return [
            rng.randrange(3),
            None,
            rng.randrange(2),
            *amounts,
            rng.choice("Aa "),
            None,
            ship_date,
        ]

    rows = [
        (2**60 + rng.randrange(9), *_inject_missing_values(rng, generate_values()))
        for _ in range(60)
    ]
    return rows + rows[:1] * 30


def _generate_events(rng: random.Random) -> list[tuple]:
    values = [("view", rng.expovariate(0.1)) for _ in range(60)]
    values += [("view", 900.0), ("view", -90.0)]
    values += [
        ("view", invalid_value)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    values += [("flat", 0.1)] * 43 + [("one", 2.0), ("two", 1.0), ("two", 2.0)]
    values += [("none", math.nan), (None, 1.0), ("", 3.0), ("View", 4.0)]
    return [(i // 2, *pair) for i, pair in enumerate(values)]


def write_edge_case_tables(output_dir: Path, seed: int = 11) -> None:
    rng = random.Random(seed)
    listings = _generate_listings(rng)
    feature_types = {
        "present_price": DOUBLE,
        "driven_kms": LONG,
        "owners": LONG,
        "car_age": LONG,
        **CATEGORY_TYPES,
    }
    prediction_types = {
        "row_id": LONG,
        "actual_price": DOUBLE,
        "predicted_price": DOUBLE,
    }
    lineitem_types = {
        **dict.fromkeys(("l_orderkey", "l_partkey", "l_suppkey"), LONG),
        "l_linenumber": pa.int32(),
        **dict.fromkeys(
            ("l_quantity", "l_extendedprice", "l_discount", "l_tax"), DOUBLE
        ),
        **dict.fromkeys(("l_returnflag", "l_linestatus"), TEXT),
        "l_shipdate": TIME,
    }

    def write_table(name: str, rows: list[tuple], **columns: pa.DataType) -> None:
        records = [
            dict(zip(columns, row, strict=True)) for row in rng.sample(rows, len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )

    write_table("listings", listings, row_id=LONG, **SALE_TYPES)
    write_table(
        "listing_updates",
        _generate_updates(rng, listings),
        update_id=LONG,
        row_id=LONG,
        sent_at=TIME,
        **SALE_TYPES,
    )
    write_table(
        "listing_lines",
        _generate_lines(rng),
        line_id=LONG,
        file_id=LONG,
        line_text=TEXT,
    )
    write_table(
        "price_requests",
        _generate_requests(rng),
        request_id=LONG,
        requested_at=TIME,
        **feature_types,
    )
    predictions = _generate_predictions(rng, listings)
    write_table(
        "run_predictions",
        predictions,
        prediction_id=LONG,
        run_id=LONG,
        model_name=TEXT,
        **prediction_types,
    )
    write_table("lineitem", _generate_order_lines(rng), **lineitem_types)
    write_table(
        "events", _generate_events(rng), event_id=LONG, event_type=TEXT, value=DOUBLE
    )
