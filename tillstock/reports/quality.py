"""Faults in the ERP's data that would distort the reports without any error being raised."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.dates import is_time_of_day, month_start
from tillstock.functions.numbers import QUANTITY
from tillstock.operators.graph import connected_components
from tillstock.operators.joins import null_safe_join, union_by_name
from tillstock.operators.running import (
    running_min,
    running_rank,
    with_running_aggregates,
)
from tillstock.reports.ledger import normalise_ledger
from tillstock.reports.outflow import exclude_cancelled
from tillstock.runtime.scratch import materialise

# Classes of the days from a movement to its posting.
_DELAY_BUCKETS = {
    "undated": "delay is null",
    "ahead": "delay < 0",
    "same_day": "delay = 0",
    "next_day": "delay = 1",
    "within_week": "delay between 2 and 7",
    "later": "delay > 7",
}

# Reasons that a person reads one way and the outflow's exact keywords read another.
_MISCLASSIFICATION_RULES = {
    "missed_return": r"not is_return and reason rlike r'DEVOLU[CÇ]\p{M}?[AÃ]\p{M}?O'",
    "missed_sale": r"not is_till_sale and reason rlike r'VENDA[^\p{L}]*PDV'",
    "false_cancellation": r"is_cancellation and reason not rlike r'(^|\P{L})CANC'",
}


def unknown_products(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct product codes in the ledger that the catalogue does not have.

    Grouping, unlike an anti join, always reduces a popular code's rows before they are shuffled.
    """
    known = products.selectExpr("referencia as codigo_produto", "true as is_known")
    return (
        union_by_name(ledger.select("codigo_produto"), known)
        .where("codigo_produto is not null")
        .groupBy("codigo_produto")
        .agg(F.expr("count(is_known) as definitions"))
        .where("definitions = 0")
        .drop("definitions")
    )


def flag_problems(ledger: DataFrame, unknown: DataFrame) -> DataFrame:
    """Add each row's ``problems`` and whether it ``is_sound``, given :func:`unknown_products`."""
    marked = null_safe_join(
        ledger, unknown.selectExpr("*", "true as unknown"), ["codigo_produto"], "left"
    )
    checks = {
        "no_day": F.expr("data_movimento is null"),
        "no_user": F.expr("nome_usuario is null"),
        "no_product": F.expr("codigo_produto is null"),
        "unknown_product": F.col("unknown"),
        "negative_quantity": F.expr("qtde_entrada < 0 or qtde_saida < 0"),
        "bad_time": ~is_time_of_day("hora_movimento"),
    }
    problems = F.array_compact(
        F.array(*[F.when(fails, name) for name, fails in checks.items()])
    )
    is_sound = ~F.coalesce(reduce(or_, checks.values()), F.lit(False))
    return marked.withColumns({"problems": problems, "is_sound": is_sound}).drop(
        "unknown"
    )


def late_posting_profile(ledger: DataFrame) -> DataFrame:
    """Per store, how many rows were posted how long after their day."""
    delays = normalise_ledger(ledger).selectExpr(
        "store", "datediff(date(posted_at), day) as delay"
    )
    return delays.groupBy("store").agg(
        F.expr("count(*) as row_count"),
        *[
            F.expr(f"count_if({condition}) as {name}")
            for name, condition in _DELAY_BUCKETS.items()
        ],
        F.expr("max(delay) as max_delay_days"),
    )


def misread_reasons(ledger: DataFrame) -> DataFrame:
    """Per month, the rows that the outflow misreads because of how their reason is spelled.

    Returns typed without accents and oddly spaced till sales are missed, and a word such as
    ALCANCE cancels an order. A return of a cancelled order would be voided however it were
    spelled, and is not counted. ``first_seq`` points to an example.
    """
    rules = {**_MISCLASSIFICATION_RULES, "cancellation": "is_cancellation"}
    findings = ", ".join(f"if({rule}, '{name}', null)" for name, rule in rules.items())
    columns = "seq day order_number units_in units_out".split()
    explained = normalise_ledger(ledger).selectExpr(
        *columns, f"explode(array({findings})) as finding"
    )
    found = materialise(explained.where("finding is not null"))
    cancelled = (
        found.where("finding = 'cancellation'").select("order_number").distinct()
    )
    return (
        exclude_cancelled(found.where("finding = 'missed_return'"), cancelled)
        .unionByName(found.where("finding not in ('missed_return', 'cancellation')"))
        .groupBy("finding", month_start())
        .agg(
            F.expr("count(*) as row_count"),
            total("units_in", QUANTITY),
            total("units_out", QUANTITY),
            F.expr("min(seq) as first_seq"),
        )
    )


def duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Rows equal to an earlier one in everything but their number and their time of posting.

    A hash of all but the long texts picks out the few rows that may have copies, and only those
    are compared in full.
    """
    content = [
        column for column in ledger.columns if column not in ("seq", "gravado_em")
    ]
    short = ", ".join(
        column for column in content if column not in ("descricao", "historico")
    )
    hashed = ledger.selectExpr("seq", *content, f"xxhash64({short}) as digest")
    # Once stored, the repeated hashes are seen to be few, and the ledger's rows are not shuffled.
    repeated = materialise(
        hashed.groupBy("digest").count().where("count > 1").drop("count")
    )
    numbered = with_running_aggregates(
        materialise(null_safe_join(hashed, repeated, ["digest"], "left_semi")),
        keys=["digest", *content],
        order_by=["seq"],
        original_seq=running_min("seq"),
        copy_number=running_rank(),
    )
    return numbered.where("copy_number > 1").selectExpr(
        "seq",
        "original_seq",
        "copy_number",
        "codigo_produto as product",
        "data_movimento as day",
    )


def catalogue_key_check(
    products: DataFrame, groups: DataFrame, brands: DataFrame, subgroups: DataFrame
) -> DataFrame:
    """Keys defined more than once, which repeat report rows, and codes that are never defined."""
    defined = [
        lookup.selectExpr(
            f"'{name}' as subject", "string(codigo) as key_value", "true as defines"
        )
        for name, lookup in [
            ("group", groups),
            ("brand", brands),
            ("subgroup", subgroups),
        ]
    ]
    of_products = products.selectExpr(
        """stack(4, 'reference', referencia, true,
                    'group', string(grupo), false,
                    'brand', string(marca), false,
                    'subgroup', string(sub_grupo), false) as (subject, key_value, defines)"""
    )
    return (
        union_by_name(of_products, *defined)
        .where("key_value is not null")
        .groupBy("subject", "key_value")
        .agg(
            F.expr("count_if(defines) as definitions"),
            F.expr("count_if(not defines) as uses"),
        )
        .where("definitions <> 1")
        .selectExpr(
            "if(definitions = 0, 'unknown_', 'repeated_') || subject as problem",
            "key_value",
            "if(definitions = 0, uses, definitions) as row_count",
        )
    )


def product_code_families(ledger: DataFrame) -> DataFrame:
    """Product codes tied together by shared variants, whose units the stock report mixes."""
    uses = (
        normalise_ledger(ledger)
        .where("product is not null and not lacks_variant")
        .select("variant", "product")
        .distinct()
    )
    # Linking a variant's codes to the least of them connects them without forming all pairs.
    least = uses.groupBy("variant").agg(
        F.expr("min(product) as dst"), F.expr("count(*) as codes")
    )
    edges = null_safe_join(uses, least.where("codes > 1"), ["variant"], "inner")
    members = connected_components(edges.selectExpr("product as src", "dst"))
    sizes = members.groupBy("component").count()
    return null_safe_join(members, sizes, ["component"], "inner").toDF(
        "product", "family", "family_size"
    )
