"""Parsing of manually entered amounts into the money type, tolerating malformed input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.numbers import MONEY

# Capture groups: sign, integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"\A *([+-]?)([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
_CENT_DIGITS = 18

# Round the digits as a string. A cast would first round long fractions half-up, which changes
# tie-breaking, and would expand arbitrarily large exponents. Null represents 0 until the last step.
_ROUNDING_STEPS = {
    "_digits": "trim(leading '0' from _whole || _fraction)",
    "_cut": "try_cast(if(_exponent = '', '0', _exponent) as int)"
    " + bigint(length(_digits) - length(_fraction) + 2)",
    "_cents": f"if(_cut between 0 and {_CENT_DIGITS},"
    " bigint('0' || rpad(_digits, int(_cut), '0')), null)",
    "_rest": "nvl2(_cents, trim(trailing '0' from substr(_digits, int(_cut) + 1)), null)",
    "_rounded": "_cents + if(_rest > '5' or _rest = '5' and _cents % 2 = 1, 1, 0)",
}


def clean_amounts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` as exact decimals rounded half-even to cents, skipping missing columns.

    Null, NaN, infinities, decimal commas, other malformed values and amounts that overflow the
    money type become 0.
    """
    for column in columns:
        if column in df.columns:
            df = _clean_amount(df, column)
    return df


def _clean_amount(df: DataFrame, column: str) -> DataFrame:
    text = F.col(column).cast("string")
    parts = {
        part: F.regexp_extract(text, _NUMBER_PATTERN, group)
        for group, part in enumerate(
            ["_sign", "_whole", "_fraction", "_exponent"], start=1
        )
    }
    df = df.withColumns(parts)
    for name, step in _ROUNDING_STEPS.items():
        df = df.withColumn(name, F.expr(step))
    amount = f"try_cast(if(_sign = '-', -_rounded, _rounded) * 0.01 as {MONEY})"
    return df.withColumn(column, F.expr(f"zeroifnull({amount})")).drop(
        *parts, *_ROUNDING_STEPS
    )
