"""Detect credit withdrawals whose order has been cancelled."""

from pyspark.sql import DataFrame

from tillstock.reports.ledger import normalise_ledger
from tillstock.reports.outflow import cancelled_order_numbers
from tillstock.streaming.feeds import LiveTable, start

SALTS = 32
# Salt count multiplier for null order numbers, which are all treated as a single order.
_UNNUMBERED_FACTOR = 64


def find_cancelled_withdrawals(ledger: DataFrame, salts: int = SALTS) -> DataFrame:
    """Return one row per withdrawal of a cancelled order, from a streaming or static ledger.

    Unlike a batch shuffle, streaming state is not rebalanced for skew, so an order's withdrawals
    are salted across ``salts`` join keys and its cancellation is replicated to each. The join on
    order number is null-safe.
    """
    order_key_exprs = [
        "order_number is null as unnumbered",
        "zeroifnull(order_number) as number",
    ]
    n_salts = f"nvl2(order_number, {salts}, {salts * _UNNUMBERED_FACTOR})"
    postings = normalise_ledger(ledger)
    withdrawals = postings.where("is_withdrawal and not is_cancellation").selectExpr(
        "*", *order_key_exprs, f"int(pmod(xxhash64(seq), {n_salts})) as salt"
    )
    all_salts_expr = f"explode(sequence(0, {n_salts} - 1)) as salt"
    cancelled_orders = cancelled_order_numbers(postings).selectExpr(
        *order_key_exprs, all_salts_expr
    )
    return withdrawals.join(
        cancelled_orders, ["unnumbered", "number", "salt"]
    ).selectExpr("seq", "order_number", "product", "day", "units_out as quantity")


def stream_cancelled_withdrawals(
    ledger: DataFrame, folder: str, salts: int = SALTS, every: str | None = None
) -> LiveTable:
    """Append each cancelled withdrawal to ``folder/table`` once, when both join sides have arrived.

    The streaming state depends on ``salts``, so it cannot be changed for an existing folder.
    """
    withdrawals = find_cancelled_withdrawals(ledger, salts)
    path = f"{folder}/table"
    query = start(
        withdrawals.writeStream.format("parquet").option("path", path), folder, every
    )
    return LiveTable(
        query, lambda: ledger.sparkSession.read.schema(withdrawals.schema).parquet(path)
    )
