"""The denormalised product dimension and stock valuation derived from the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.numbers import PRICE, ratio, round_double
from tillstock.functions.text import code_text
from tillstock.operators.joins import join_by_file, null_safe_join
from tillstock.runtime.slices import read_partition_per_file
from tillstock.sources import Source
from tillstock.sources.schemas import CATALOGUE
from tillstock.vocabulary import BATCH_PREFIX, CARRIED_STOCK, PURCHASED

_VALUATION_COLUMNS = (
    "code product name unit quantity unit_cost unit_price cost_value retail_value "
    "registered_on status level"
).split()


def rename_product_columns(products: DataFrame) -> DataFrame:
    """Rename the catalogue columns to the names used in reports."""
    return products.withColumnsRenamed(
        {
            "codigo": "code",
            "referencia": "product",
            "nome": "name",
            "unidade": "unit",
            "preco_cust": "unit_cost",
            "preco_vend": "unit_price",
            "vr_estoque_total": "cost_value",
            "data_cadastro": "registered_on",
        }
    )


def product_dimension(
    products: DataFrame,
    groups: DataFrame | None = None,
    brands: DataFrame | None = None,
    subgroups: DataFrame | None = None,
) -> DataFrame:
    """Build the product dimension by left-joining names from the given lookup tables.

    Unmatched codes leave the name null. Duplicate lookup keys duplicate the product row.
    """
    dimension = rename_product_columns(products)
    columns = ["code", "product", "unit", "unit_cost", "unit_price"]
    for lookup, join_key, source_column, output_column in [
        (groups, "grupo", "nome_grupo", "group_name"),
        (subgroups, "sub_grupo", "descricao", "subgroup"),
        (brands, "marca", "nome_marca", "brand"),
    ]:
        if lookup is not None:
            names = lookup.selectExpr(
                f"codigo as {join_key}", f"{source_column} as {output_column}"
            )
            dimension = dimension.join(names, join_key, "left")
            columns.append(output_column)
    return dimension.selectExpr(*columns)


def read_dimension(source: Source) -> DataFrame | None:
    """Build the product dimension from the source's available catalogue tables.

    Return None if the products table is missing.
    """
    source.check(optional=CATALOGUE)
    products, groups, brands, subgroups = map(source.read_if_present, CATALOGUE)
    return (
        None
        if products is None
        else product_dimension(products, groups, brands, subgroups)
    )


def enrich_with_product(fact: DataFrame, dimension: DataFrame | None) -> DataFrame:
    """Left-join the dimension, if any, on ``product``. Duplicate keys fan out the fact rows."""
    if dimension is None:
        return fact
    return null_safe_join(
        fact, dimension.where("product is not null"), ["product"], "left"
    )


def enrich_by_file(fact: DataFrame, dimension: DataFrame | None) -> DataFrame:
    """Enrich a whole Parquet table as :func:`enrich_with_product` does.

    Runs one task per file, without a shuffle.
    """
    if dimension is None:
        return read_partition_per_file(fact)
    return join_by_file(fact, dimension.where("product is not null"), ["product"])


def deduplicate_products(products: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on non-null ``product``, keeping values from the row with the lowest ``code``."""
    return (
        products.where("product is not null")
        .groupBy("product")
        .agg(*[F.expr(f"min_by({column}, code) as {column}") for column in columns])
    )


def price_or_zero(enriched: DataFrame, column: str) -> str:
    """Return SQL for a unit cost or price, defaulting to 0 if null or there is no catalogue."""
    return (
        f"zeroifnull({column})" if column in enriched.columns else f"cast(0 as {PRICE})"
    )


def implied_stock(products: DataFrame) -> DataFrame:
    """Add the ``quantity`` implied by each product's stock value, and its ``retail_value``."""
    quantity = ratio("cost_value", "unit_cost")
    return products.withColumns(
        {
            "quantity": round_double(quantity, 3),
            "retail_value": round_double(F.expr("double(unit_price)") * quantity, 2),
        }
    )


def tag_product_name(products: DataFrame) -> DataFrame:
    """Parse ``status`` and purchase batch ``level`` from the suffix buyers add to product names."""
    name = code_text("name")
    is_carried_stock = name.rlike(rf"(\A| ){CARRIED_STOCK}\z")
    batch = F.nullif(F.regexp_extract(name, r"[0-9X]{4}\z", 0), F.lit(""))
    return products.withColumns(
        {
            "status": F.when(is_carried_stock, CARRIED_STOCK).when(
                batch.isNotNull(), PURCHASED
            ),
            "level": F.concat(F.lit(BATCH_PREFIX), batch),
        }
    )


def product_valuation(products: DataFrame) -> DataFrame:
    """Return each product's implied quantity, retail value and the status parsed from its name."""
    valuation = tag_product_name(implied_stock(rename_product_columns(products)))
    return valuation.selectExpr(*_VALUATION_COLUMNS)
