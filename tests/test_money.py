from __future__ import annotations

import random

from pyspark.sql import functions as F

from forecourt.functions import money
from tests.compare import assert_rows


def test_format_rupees_uses_indian_digit_grouping(table):
    expected = [
        (6.39356, "₹6,39,356"),
        (300.0, "₹3,00,00,000"),
        (-0.5, "₹-50,000"),
        (-0.004, "₹-400"),
        (0.000025, "₹2"),
        (1e14, None),
        (None, None),
    ]
    prices_df = table("price double", *(price for price, _ in expected))
    assert_rows(
        prices_df.select("price", money.format_rupees(F.col("price"))), expected
    )


def test_price_label_switches_to_crore_at_100_lakh_before_rounding(table):
    expected = [
        (6.39356, "₹6.39 Lakh"),
        (99.999, "₹100.00 Lakh"),
        (100.0, "₹1.00 Crore"),
        (125_000.0, "₹1250.00 Crore"),
        (-1400.0, "₹-1400.00 Lakh"),
        (None, None),
    ]
    prices_df = table("price double", *(price for price, _ in expected))
    assert_rows(prices_df.select("price", money.price_label(F.col("price"))), expected)


def test_round_two_decimals_uses_exact_binary_value(table):
    rng = random.Random(3)
    edge_cases = [n / 200 for n in range(-400, 4000)] + [
        2.0**n + 0.375 for n in range(38, 53)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.uniform(-6, 37) for _ in range(4000)
    ]
    prices_df = table("price double", *edge_cases, *random_values)
    formatted = prices_df.select(
        "price", money.round_two_decimals(F.col("price"))
    ).collect()
    assert [
        (amount, text) for amount, text in formatted if text != f"{amount:.2f}"
    ] == []
