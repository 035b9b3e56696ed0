"""Bill of materials reports for kits: products assembled from others, nested to any depth."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.operators.graph import expand_to_leaves, shortest_distances
from tillstock.operators.joins import null_safe_join
from tillstock.reports.catalogue import rename_product_columns
from tillstock.reports.stock import floored_balance


@dataclass(frozen=True)
class KitExplosion:
    """Exploded ``(kit, leaf, quantity, depth)`` rows and the kits excluded because of a cycle."""

    parts: DataFrame
    circular_kits: DataFrame


def kit_edges(kit_lines: DataFrame) -> DataFrame:
    """Build kit-to-component edges weighted by quantity, ignoring incomplete lines."""
    return (
        kit_lines.where("codigo_kit is not null and codigo_componente is not null")
        .where("quantidade > 0")
        .groupBy(F.expr("codigo_kit as src"), F.expr("codigo_componente as dst"))
        .agg(F.expr("double(sum(quantidade)) as weight"))
    )


def kit_explosion(kit_lines: DataFrame) -> KitExplosion:
    """Explode each kit into its leaf components and their required quantities."""
    parts, circular_kits = expand_to_leaves(kit_edges(kit_lines))
    return KitExplosion(
        parts.selectExpr("src as kit", "dst as leaf", "weight as quantity", "depth"),
        circular_kits.toDF("kit"),
    )


def kit_where_used(kit_lines: DataFrame) -> DataFrame:
    """List the kits that contain each component at any depth. A circular kit contains itself."""
    distances = shortest_distances(kit_edges(kit_lines))
    return distances.selectExpr("dst as component", "src as kit", "distance")


def kit_cost_and_availability(
    parts: DataFrame, products: DataFrame, movements: DataFrame
) -> DataFrame:
    """Compute each kit's rolled-up component cost and the quantity buildable from stock on hand."""
    on_hand = (
        movements.where("product is not null").groupBy("product").agg(floored_balance())
    )
    components = null_safe_join(
        rename_product_columns(products), on_hand, ["product"], "left"
    ).selectExpr(
        "code as leaf", "if(unit_cost > 0, double(unit_cost), null) as cost", "balance"
    )
    return (
        parts.join(components, "leaf", "left")
        .groupBy("kit")
        .agg(
            F.expr("count(*) as leaves"),
            F.expr("count_if(cost is null) as unpriced_leaves"),
            F.expr("zeroifnull(sum(quantity * cost)) as rolled_cost"),
            F.expr(
                "min(try_divide(double(zeroifnull(balance)), quantity)) as buildable"
            ),
        )
    )
