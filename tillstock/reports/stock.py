"""Units on hand and stock value per variant, aggregated over the full ledger and all stores."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import first_known, last_known, total, total_sql
from tillstock.functions.numbers import QUANTITY
from tillstock.operators.joins import null_safe_join
from tillstock.reports.catalogue import enrich_with_product, price_or_zero
from tillstock.reports.ledger import normalise_ledger
from tillstock.runtime.scratch import materialise
from tillstock.runtime.slices import subdivide_splits, is_large, summarise_ranges
from tillstock.vocabulary import PLACEHOLDER

STOCK_COLUMNS = (
    "store product variant description unit group_name subgroup brand unit_cost unit_price "
    "balance cost_value retail_value colour size last_user last_day last_time"
).split()

# Variant attributes taken from the first or last movement with a non-null value.
FIRST_VALUES = ("store", "product", "description", "colour", "size")
LAST_VALUES = {"user_name": "last_user", "time_of_day": "last_time"}
ATTRIBUTES = (*FIRST_VALUES, *LAST_VALUES)

MOVEMENT_COLUMNS = ("seq", "store", "product", "variant", "day")
OPENING_KEY = ("posted_under", "can_be_superseded")
PART_KEY = ("variant", *OPENING_KEY)

HAS_MOVEMENT = "(units_in > 0 or units_out > 0)"
AFFECTS_STOCK = f"(not is_stock_count and {HAS_MOVEMENT} is true)"
CAN_BE_SUPERSEDED = "(opens_product and product is not null)"
DELTA = f"cast(zeroifnull(units_in) - zeroifnull(units_out) as {QUANTITY})"
IS_PLACEHOLDER = f"contains(variant, '{PLACEHOLDER}')"


def drop_stock_counts(rows: DataFrame) -> DataFrame:
    """Drop stock count postings, which restate a balance without moving stock."""
    return rows.where("not is_stock_count")


def filter_quantity_movements(rows: DataFrame) -> DataFrame:
    """Keep postings with a positive quantity in or out, and add the net change as ``delta``."""
    return rows.where(HAS_MOVEMENT).withColumn("delta", F.expr(DELTA))


def get_quantity_movements(ledger: DataFrame) -> DataFrame:
    """Return postings that move stock, including any superseded opening entries."""
    return filter_quantity_movements(drop_stock_counts(normalise_ledger(ledger)))


def drop_superseded_openings(
    rows: DataFrame, openings: DataFrame | None = None
) -> DataFrame:
    """Drop product-level opening entries where variant-level ones exist, to avoid double counting.

    Only opening entries are joined, so the rest of the ledger is not shuffled. They are
    materialised in one pass, unless ``openings`` provides a materialised table with all of them.
    """
    if openings is None:
        openings = materialise(rows.where("opens_product or opens_variant"))
    superseded_products_df = (
        openings.where("opens_variant").select("product").distinct()
    )
    valid_openings_df = null_safe_join(
        openings.where(CAN_BE_SUPERSEDED),
        superseded_products_df,
        ["product"],
        "left_anti",
    )
    return rows.where(f"not {CAN_BE_SUPERSEDED}").unionByName(valid_openings_df)


def stock_movements(
    ledger: DataFrame, columns: Sequence[str] = MOVEMENT_COLUMNS
) -> DataFrame:
    """Select ``product``, ``delta`` and the SQL ``columns`` from postings that affect stock."""
    required_cols = dict.fromkeys(
        [*columns, "product", "delta", "opens_product", "opens_variant"]
    )
    movements_df = drop_superseded_openings(
        get_quantity_movements(ledger).selectExpr(*required_cols)
    )
    return movements_df.drop("opens_product", "opens_variant")


def floored_balance() -> Column:
    """Return the sum of ``delta``, floored at 0 and aliased as ``balance``."""
    return F.expr(f"greatest({total_sql('delta', QUANTITY)}, 0) as balance")


def compute_stock_partials(
    ledger: DataFrame, attributes: Collection[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the partial aggregates for stock balances in one pass over the ledger.

    A variant has one partial per product code it was posted under. Product-level opening entries
    are grouped separately because they may be superseded. Each partial holds its total and its
    first and last ``attributes`` with their sequence numbers. Postings that do not affect stock
    form one partial with a null variant and attributes, so the audit needs no separate scan.

    Each task sorts its input split, so rows are first projected to a narrow schema: one product
    column, one quantity and a bitmask of flags.
    """
    return _aggregate_partials(_project_postings(ledger, attributes), attributes)


def materialise_stock_partials(
    ledger: DataFrame,
    attributes: Collection[str] = ATTRIBUTES,
    folder: str | None = None,
) -> DataFrame:
    """Materialise the result of :func:`compute_stock_partials` in a scratch folder.

    Each split of a large ledger has few postings per variant, so map-side aggregation would widen
    the rows while barely reducing their count. Large ledgers are instead aggregated by range from
    sorted files. A key that spans ranges, as hot keys do, then has one row per range.
    """
    if not is_large(ledger):
        return materialise(compute_stock_partials(ledger, attributes), folder)
    postings_df = _project_postings(
        subdivide_splits(ledger, "codigo_produto", ledger), attributes
    )
    aggregate_fn = partial(_aggregate_partials, attributes=attributes)
    return summarise_ranges(postings_df, ("variant", "seq"), aggregate_fn, folder)


def _split_first_last_attributes(
    attributes: Collection[str],
) -> tuple[dict[str, str], list[str]]:
    first_cols = {
        c: "posted_under" if c == "product" else c
        for c in FIRST_VALUES
        if c in attributes
    }
    return first_cols, [column for column in LAST_VALUES if column in attributes]


def _project_postings(ledger: DataFrame, attributes: Collection[str]) -> DataFrame:
    first_cols, last_cols = _split_first_last_attributes(attributes)
    key_exprs = {
        "variant": "variant",
        "posted_under": "product",
        "can_be_superseded": CAN_BE_SUPERSEDED,
    }
    column_exprs = {
        column: column for column in [*first_cols.values(), *last_cols]
    } | key_exprs
    masked_exprs = [
        f"if({AFFECTS_STOCK}, {sql}, null) as {name}"
        for name, sql in column_exprs.items()
    ]
    flags_sql = (
        "int(opens_variant) + 2 * int(is_stock_count) + 4 * int(lacks_variant) as flags"
    )
    return normalise_ledger(ledger).selectExpr(
        "seq", "day", f"{DELTA} as delta", flags_sql, *masked_exprs
    )


def _aggregate_partials(rows: DataFrame, attributes: Collection[str]) -> DataFrame:
    first_cols, last_cols = _split_first_last_attributes(attributes)
    return rows.groupBy(*PART_KEY).agg(
        total("delta", QUANTITY),
        F.expr("max(day) as day"),
        F.expr("bool_or((flags & 1) > 0) as opens_variant"),
        F.expr("count(*) as postings"),
        # count_if would add its condition to the sorted rows as an extra column.
        F.expr("count(if((flags & 2) > 0, 1, null)) as stock_counts"),
        F.expr("count(if((flags & 4) > 0, 1, null)) as filled_keys"),
        *[first_known(column, name) for name, column in first_cols.items()],
        *map(last_known, last_cols),
        *[
            F.expr(f"min(nvl2({c}, seq, null)) as {name}_seq")
            for name, c in first_cols.items()
        ],
        *[
            F.expr(f"max(nvl2({column}, seq, null)) as {column}_seq")
            for column in last_cols
        ],
    )


def get_superseded_keys(partials: DataFrame) -> DataFrame:
    """Return the join keys of product-level openings superseded by variant-level openings."""
    variant_openings_df = partials.where("opens_variant and posted_under is not null")
    return variant_openings_df.selectExpr(
        "posted_under", "true as can_be_superseded"
    ).distinct()


def compute_stock_balance(partials: DataFrame, superseded_keys: DataFrame) -> DataFrame:
    """Merge non-superseded partials into each variant's balance and first/last non-null values."""
    valid_openings_df = null_safe_join(
        partials.where("can_be_superseded"), superseded_keys, OPENING_KEY, "left_anti"
    )
    available_cols = partials.columns
    return (
        valid_openings_df.unionByName(partials.where("not can_be_superseded"))
        .groupBy("variant")
        .agg(
            floored_balance(),
            *[
                first_known(c, order=f"{c}_seq")
                for c in FIRST_VALUES
                if c in available_cols
            ],
            *[
                last_known(c, name, f"{c}_seq")
                for c, name in LAST_VALUES.items()
                if c in available_cols
            ],
            F.expr("max(day) as last_day"),
        )
    )


def drop_empty_placeholders(balances: DataFrame) -> DataFrame:
    """Drop placeholder variants without stock. Real variants with a zero balance are kept."""
    return balances.where(f"balance > 0 or not {IS_PLACEHOLDER}")


def variants_on_hand(partials: DataFrame) -> DataFrame:
    """Return one row per stock report variant, given the full set of materialised partials."""
    return drop_empty_placeholders(
        compute_stock_balance(partials, get_superseded_keys(partials))
    )


def value_stock(balances: DataFrame, dimension: DataFrame | None) -> DataFrame:
    """Add catalogue attributes and unrounded stock values, then select the report columns."""
    enriched_df = enrich_with_product(balances, dimension)
    valued_df = enriched_df.selectExpr(
        "*",
        f"balance * {price_or_zero(enriched_df, 'unit_cost')} as cost_value",
        f"balance * {price_or_zero(enriched_df, 'unit_price')} as retail_value",
    )
    return valued_df.selectExpr(
        *[column for column in STOCK_COLUMNS if column in valued_df.columns]
    )


def stock_by_variant(
    ledger: DataFrame, dimension: DataFrame | None = None
) -> DataFrame:
    """Build the stock report, omitting attributes missing from the dimension table."""
    return value_stock(variants_on_hand(materialise_stock_partials(ledger)), dimension)


def stock_summary(stock: DataFrame) -> DataFrame:
    """Aggregate a stock report into a single row of summary counts."""
    return stock.agg(
        F.expr("count(*) as variants"),
        F.expr(f"count_if(not {IS_PLACEHOLDER}) as real_variants"),
        F.expr(f"count_if({IS_PLACEHOLDER}) as placeholder_variants"),
        F.expr("count_if(balance > 0) as in_stock"),
        F.expr("count_if(balance = 0) as zero_stock"),
        total("balance", QUANTITY, "units"),
    )


def stock_by_store(movements: DataFrame) -> DataFrame:
    """Compute stock per store and variant, exposing negative stock hidden by all-store totals."""
    store_totals_df = movements.groupBy("store", "variant").agg(
        total("delta", QUANTITY, "net_units")
    )
    store_totals_df = materialise(store_totals_df)
    variant_totals_df = store_totals_df.groupBy("variant").agg(
        F.expr(f"greatest({total_sql('net_units', QUANTITY)}, 0) as pooled_balance")
    )
    store_balances_df = store_totals_df.selectExpr(
        "*", "greatest(net_units, 0) as balance"
    )
    return null_safe_join(store_balances_df, variant_totals_df, ["variant"], "inner")
