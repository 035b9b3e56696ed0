"""Numeric types, ratios and rounding.

Money and quantities are exact decimals. Ratios are doubles, and all rounding is half-to-even.
Operands are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,3)"
PRICE = "decimal(18,4)"
COUNT = "bigint"


def ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null for a null operand or a zero denominator."""
    return F.expr(
        f"try_divide(try_cast({numerator} as double), try_cast({denominator} as double))"
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning 0 for a null operand or a zero denominator."""
    return F.zeroifnull(ratio(numerator, denominator))


def ratio_if_positive(
    numerator: str, denominator: str, default: float | None = None
) -> Column:
    """Divide as doubles if the denominator is positive, otherwise return ``default``."""
    return F.when(
        F.expr(f"{denominator} > 0"), ratio(numerator, denominator)
    ).otherwise(default)


def round_double(value: Column, decimal_places: int) -> Column:
    """Round a double by its binary value, not its shortest decimal form: 1.015 gives 1.01."""
    scale = float(10**decimal_places)
    # Adding zero turns -0.0 into 0.0.
    return F.rint(value * scale) / scale + 0.0


def to_cents(amount: str) -> Column:
    """Round a decimal half-to-even to ``MONEY``. A plain cast would round ties away from zero."""
    return F.expr(f"cast(bround({amount}, 2) as {MONEY})")
