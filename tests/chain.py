"""Test data for a small retail chain. All values, including the corrupted ones, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Collection
from datetime import date, datetime, time, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.days import DateRange
from panelcast.operators.wide import parquet_header

# The history includes a leap day, and no series has valid sales values in the last six days.
HISTORY = DateRange(date(2023, 1, 20), date(2024, 3, 10))
LAST_LABELLED = date(2024, 3, 4)
HORIZON = DateRange(date(2024, 3, 11), date(2024, 3, 13))
ALL_DAYS = DateRange(HISTORY.first, HORIZON.last)

SPECIAL_CHARS_PRODUCT = 'tea_bündle, "large"'
BASE_SALES_LEVELS = {
    ("north", "milk"): 40,
    ("north", "soap"): 8,
    ("north", SPECIAL_CHARS_PRODUCT): 15,
    ("south", "milk"): 25,
    ("South ", "soap"): 4,
    ("ørsted", "unlisted"): 60,
}
CONSTANT = ("south", "salt")
ONLY_RETURNS = ("kiosk", "returns")
TWO_DAYS = ("north", "fad")
NEVER_SOLD = ("south", "dud")
HISTORY_SERIES = [*BASE_SALES_LEVELS, CONSTANT, ONLY_RETURNS, TWO_DAYS, NEVER_SOLD]
NEW_SERIES = [("new store", "milk"), ("north", "new product"), ("south", "soap")]
FORECAST_SERIES = [*BASE_SALES_LEVELS, CONSTANT, NEVER_SOLD, *NEW_SERIES]

MODEL_NOISE = {"Fir Tree": 2.0, "elm": 3.0, "oak": 5.0, "yew": 9.0}
INVALID_VALUES = [
    "",
    " ",
    "n/a",
    "NaN",
    "inf",
    "1e999",
    "3d",
    "1,204",
    "１２",
    "7\n",
    'memo, "urgent":\nsee',
]


def write_chain(folder: Path, only: Collection[str] | None = None) -> str:
    folder.mkdir(exist_ok=True)
    for name, table in chain_tables().items():
        if only is None or name in only:
            pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@cache
def chain_tables() -> dict[str, pa.Table]:
    rng = random.Random(7)
    priced_series = [*HISTORY_SERIES[1:], *NEW_SERIES[:2]]
    weather = (
        ["Sunny"] * 6 + ["Cloudy", "Rainy", "Snowy"] * 2 + ["sunny", "Rainy ", None]
    )

    def build_signal_table(series, choices):
        return wide_table(
            series, ALL_DAYS, lambda *_: _maybe_corrupt(rng, rng.choice(choices))
        )

    return {
        "train_wide": wide_table(
            HISTORY_SERIES, HISTORY, lambda series, day: _sales_cell(rng, series, day)
        ),
        "test_wide": wide_table(
            FORECAST_SERIES, HORIZON, lambda *_: rng.choice([None, ""])
        ),
        "prices_wide": build_signal_table(
            priced_series, ["4.5", "4.50", "4.99", "3.99", "0.00", "-1"]
        ),
        "discounts_wide": build_signal_table(
            HISTORY_SERIES[:-3], ["0", "0", "0", "10", "-5", "10%"]
        ),
        "promotions_wide": wide_table(
            HISTORY_SERIES[:-2], ALL_DAYS, lambda _, day: _promotion_cell(rng, day)
        ),
        "competitor_wide": build_signal_table(
            priced_series[2:], ["4.5", "5.25", "-1.00", None]
        ),
        "weather_wide": wide_table(
            [("north",), ("south",), ("kiosk",), ("closed",)],
            ALL_DAYS,
            lambda *_: rng.choice(weather),
        ),
        "products": _dimension_table(
            "product_id",
            "category",
            {
                "milk": ["Dairy", "Dairy", "dairy", None],
                "soap": ["Home", "Bath, Body"],
                "salt": [None],
                "fad": ["Dairy "],
                SPECIAL_CHARS_PRODUCT: ["Épicerie", "Dairy"],
                "sold nowhere": ["Garden"],
            },
        ),
        "stores": _dimension_table(
            "store_id",
            "region",
            {
                "north": ["Hills", "Coast", "Coast"],
                "south": ["Coast", None],
                "ørsted": ["Île"],
            },
        ),
        "sample_submission": _submission_template(),
        "sales_feed": _feed(rng),
        "model_forecasts": _forecast_log(rng),
    }


def wide_table(series, days: DateRange, cell_fn) -> pa.Table:
    """Build a wide table from `cell_fn(key, day)`, appending two duplicates of the first row."""
    column_names = [
        *["store_id", "product_id"][: len(series[0])],
        *map(parquet_header, days),
    ]
    rows = [[*key, *(cell_fn(key, day) for day in days)] for key in series]
    columns = zip(*rows, rows[0], rows[0])
    return pa.table(
        [pa.array(column, pa.string()) for column in columns], names=column_names
    )


def _maybe_corrupt(rng: random.Random, value: str | None) -> str | None:
    return rng.choices([value, None, rng.choice(INVALID_VALUES)], weights=[95, 3, 2])[0]


def _sales_cell(rng: random.Random, series, day: date) -> str | None:
    if day > LAST_LABELLED or series == NEVER_SOLD:
        return rng.choice([None, "n/a"])
    if series == CONSTANT:
        return "6"
    if series == ONLY_RETURNS:
        return "-1"
    if series == TWO_DAYS:
        return {date(2024, 2, 28): " +3 ", date(2024, 2, 29): "1.2e+01"}.get(day)
    if series[1] == "soap" and date(2023, 6, 1) <= day <= date(2023, 9, 15):
        return None
    units = (
        BASE_SALES_LEVELS[series]
        * (1.6 if day.weekday() >= 5 else 1)
        * rng.uniform(0.8, 1.2)
    )
    return _maybe_corrupt(
        rng, str(round(units * (8 if rng.random() < 0.005 else 1) * 4) / 4)
    )


def _promotion_cell(rng: random.Random, day: date) -> str | None:
    if day.month in (4, 5):
        return None
    return rng.choice(["1", "1.0", "2", "Y"]) if day.toordinal() % 50 < 6 else "0"


def _dimension_table(
    key_col: str, label_col: str, labels_by_key: dict[str, list[str | None]]
) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {key_col: key, label_col: label}
            for key, labels in labels_by_key.items()
            for label in labels
        ]
    )


def _submission_template() -> pa.Table:
    ids = [
        f"{store}_{product}_{day}"
        for store, product in HISTORY_SERIES
        for day in HORIZON
    ]
    ids[:2] = ids[0].upper(), ids[1] + " "
    return pa.table({"id": ids, "units_sold": [0.0] * len(ids)})


def _feed(rng: random.Random) -> pa.Table:
    days = [
        *DateRange.ending(HISTORY.last, 45),
        date(2023, 3, 1),
        date(2001, 1, 1),
        HORIZON.last,
        None,
    ]
    series = [
        *list(BASE_SALES_LEVELS)[:4],
        ("new store", "milk"),
        (None, "milk"),
        ("north", None),
    ]
    reports = []
    for report_id in rng.sample(range(10_000), 700):
        (store, product), day = rng.choice(series), rng.choice(days)
        report_date = max(day or date.min, date(2024, 1, 1)) + timedelta(
            rng.choice([1, 1, 1, 2, 40])
        )
        units = rng.choices([rng.randint(40, 50), 400, -300], weights=[92, 5, 3])[0]
        reports.append(
            {
                "report_id": report_id,
                "store_id": store,
                "product_id": product,
                "sale_date": day,
                "units_sold": _maybe_corrupt(rng, str(units)),
                "reported_at": datetime.combine(
                    report_date, time(rng.choice([0, 23]), 30)
                ),
                "remark": rng.choice([None, "recount"]),
            }
        )
    reports += rng.sample(reports, 60)
    rng.shuffle(reports)
    return pa.Table.from_pylist(reports)


def _forecast_log(rng: random.Random) -> pa.Table:
    def build_row(model, series, day, prediction):
        column_names = (
            "store_id",
            "product_id",
            "sale_date",
            "model_name",
            "prediction",
        )
        return dict(zip(column_names, (*series, day, model, prediction)))

    def generate_prediction(series, noise):
        value = round((BASE_SALES_LEVELS.get(series, 3) + rng.gauss(0, noise)) * 8) / 8
        return rng.choices([value, None, math.nan, math.inf], weights=[94, 2, 2, 2])[0]

    rows = [
        build_row(model, series, day, generate_prediction(series, noise))
        for model, noise in MODEL_NOISE.items()
        for series in [*HISTORY_SERIES, *NEW_SERIES[:2]]
        for day in HORIZON.extended_back(50)
        if rng.random() < 0.85
    ]
    rows.append(build_row("broken", HISTORY_SERIES[0], HORIZON.first, math.nan))
    rows += [
        build_row("one trick", CONSTANT, day, 8.0) for day in HORIZON.extended_back(12)
    ]
    return pa.Table.from_pylist(rows + rng.sample(rows, 40))
