"""Reference linear price model in plain Python and NumPy, sharing no code with the library."""

from __future__ import annotations

import hashlib
import math
import statistics
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

NUMERIC_INPUTS = ("present_price", "driven_kms", "owners", "car_age")
CATEGORIES = ("fuel_type", "selling_type", "transmission")
DEFAULTS = dict(
    zip(NUMERIC_INPUTS + CATEGORIES, (6.0, 30000, 0, 5, "Petrol", "Dealer", "Manual"))
)
UPGRADE_OVERRIDES = {
    "present_price": 25.0,
    "fuel_type": "Diesel",
    "transmission": "Automatic",
}


def load(data_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [{name: v if v == v else None for name, v in row.items()} for row in rows]


def non_null_values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def distinct_sales(data_dir: str) -> list[dict]:
    first_by_key = {}
    for row in sorted(load(data_dir, "listings"), key=lambda row: row["row_id"]):
        age = None if row["car_year"] is None else 2026 - row["car_year"]
        first_by_key.setdefault(tuple(row.values())[1:], row | {"car_age": age})
    return list(first_by_key.values())


def load_imputed_requests(data_dir: str) -> dict[int, dict]:
    return {
        row["request_id"]: {
            name: default if row[name] is None else row[name]
            for name, default in DEFAULTS.items()
        }
        for row in load(data_dir, "price_requests")
    }


def is_valid(request: dict) -> bool:
    return (
        request["present_price"] > 0
        and min(request[name] for name in NUMERIC_INPUTS) >= 0
    )


class LeastSquares:
    def __init__(self, data_dir: str, seed: int = 42):
        self.sales = distinct_sales(data_dir)
        labelled = [row for row in self.sales if row["selling_price"] is not None]
        labelled.sort(
            key=lambda row: hashlib.md5(f"{seed}:{row['row_id']}".encode()).hexdigest()
        )
        test_size = math.ceil(len(labelled) / 5)
        self.test = labelled[:test_size]
        self.train = labelled[test_size:]

        self.fills = {
            name: statistics.median(non_null_values(self.train, name))
            for name in NUMERIC_INPUTS
        }
        self.indicators = []
        for name in CATEGORIES:
            counts = Counter(non_null_values(self.train, name))
            self.fills[name] = min(counts, key=lambda label: (-counts[label], label))
            self.indicators += [(name, label) for label in sorted(counts)]
        self.names = [
            *NUMERIC_INPUTS,
            *(f"{name}_{label}" for name, label in self.indicators),
        ]

        x = np.array([self.encode(row) for row in self.train])
        y = np.array(non_null_values(self.train, "selling_price"))
        self.weights = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-13)[
            0
        ].tolist()
        self.intercept = float(y.mean() - x.mean(0) @ self.weights)

        actual = np.array(non_null_values(self.test, "selling_price"))
        errors = actual - [self.predict(row) for row in self.test]
        self.mae = float(abs(errors).mean())
        self.worst = float(abs(errors).max())
        self.rmse = math.sqrt((errors**2).mean())
        self.r2 = float(1 - self.rmse**2 / actual.var())
        self.mae_of_mean = float(abs(actual - y.mean()).mean())

    def encode(self, row: dict) -> list[float]:
        imputed = {
            name: fill_value if row[name] is None else row[name]
            for name, fill_value in self.fills.items()
        }
        one_hot = [float(imputed[name] == label) for name, label in self.indicators]
        return [float(imputed[name]) for name in NUMERIC_INPUTS] + one_hot

    def predict(self, row: dict) -> float:
        return self.intercept + float(np.dot(self.encode(row), self.weights))

    def spread(self, feature: str) -> float:
        return (
            float(statistics.stdev(non_null_values(self.sales, feature)))
            if feature in NUMERIC_INPUTS
            else 1.0
        )
