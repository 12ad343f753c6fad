"""Indian price formats: lakh, crore and rupees grouped as 6,39,356."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE_SIGN = "₹"
RUPEES_PER_LAKH = 100_000
LAKH_PER_CRORE = 100


def lakh_to_rupees(lakh: Column) -> Column:
    """Convert lakh to whole rupees, rounding half to even. Return null on 64-bit overflow."""
    amount = F.rint(lakh * RUPEES_PER_LAKH)
    return F.when(
        (amount >= -(2.0**63)) & (amount < 2.0**63), amount.try_cast("bigint")
    )


def format_rupees(lakh: Column, symbol: str = RUPEE_SIGN) -> Column:
    """Format as rupees with Indian digit grouping: the last three digits, then groups of two."""
    grouped = F.regexp_replace(
        lakh_to_rupees(lakh).cast("string"), r"(\d)(?=(?:\d\d)*\d{3}$)", "$1,"
    )
    return F.concat(F.lit(symbol), grouped)


def round_two_decimals(amount: Column) -> Column:
    """Format to two decimals, rounding the exact binary value half to even: 2.675 gives 2.67."""
    # format_number uses the shortest decimal representation, which loses the hundredths for large
    # doubles. Split those values into integer limbs and reassemble them as an exact decimal.
    magnitude = F.abs(amount)
    limb_base = 2.0**42
    integer_part = F.lit(0).cast("decimal(38,0)")
    for place_value in (limb_base**2, limb_base, 1.0):
        integer_part = F.try_add(
            F.try_multiply(integer_part, F.lit(int(limb_base))),
            (magnitude / place_value % limb_base).try_cast("bigint"),
        )
    hundredths = F.lpad(
        F.rint(magnitude % 1 * 100).try_cast("int").cast("string"), 2, "0"
    )
    sign = F.when(amount < 0, "-").otherwise("")
    exact_repr = F.concat(sign, integer_part.cast("string"), F.lit("."), hundredths)
    shortest_repr = F.replace(F.format_number(amount, 2), F.lit(","), F.lit(""))
    return F.coalesce(
        F.when((magnitude >= 2.0**45) & (magnitude < limb_base**3), exact_repr),
        shortest_repr,
    )


def price_label(lakh: Column, symbol: str = RUPEE_SIGN) -> Column:
    """Format as ``₹1.25 Crore`` if at least one crore, else ``₹6.39 Lakh`` (including negatives)."""
    in_crore = lakh >= LAKH_PER_CRORE
    amount = F.when(in_crore, lakh / LAKH_PER_CRORE).otherwise(lakh)
    unit = F.when(in_crore, " Crore").otherwise(" Lakh")
    return F.concat(F.lit(symbol), round_two_decimals(amount), unit)
