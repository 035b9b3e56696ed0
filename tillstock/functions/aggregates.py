"""Deterministic aggregates that do not depend on partitioning or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstock.functions.numbers import MONEY, QUANTITY

# Factors that scale each decimal type to an integer. Summing integers is about twice as fast as
# summing wide decimals, and any total that fits the type also fits a 64-bit integer once scaled.
_SCALE_FACTORS = {MONEY: 100, QUANTITY: 1000}


def total(
    expr: str, data_type: str, name: str | None = None, where: str | None = None
) -> Column:
    """Sum a SQL expression over the rows matching ``where``, returning 0 if there are none.

    ``expr`` must have no more decimal places than ``data_type``.
    """
    filtered_expr = f"if({where}, {expr}, null)" if where else f"({expr})"
    return F.expr(f"{total_sql(filtered_expr, data_type)} as `{name or expr}`")


def total_sql(expr: str, data_type: str) -> str:
    """Return the SQL for :func:`total`, for use inside a larger expression."""
    factor = _SCALE_FACTORS.get(data_type)
    sum_expr = (
        f"sum(bigint({expr} * {factor})) * {1 / factor}" if factor else f"sum({expr})"
    )
    return f"cast(zeroifnull({sum_expr}) as {data_type})"


def first_known(column: str, name: str | None = None, order: str = "seq") -> Column:
    """Return the non-null value of ``column`` with the lowest ``order``."""
    return F.expr(
        f"min_by({column}, nvl2({column}, {order}, null)) as `{name or column}`"
    )


def last_known(column: str, name: str | None = None, order: str = "seq") -> Column:
    """Return the non-null value of ``column`` with the highest ``order``."""
    return F.expr(
        f"max_by({column}, nvl2({column}, {order}, null)) as `{name or column}`"
    )
