"""The stock ledger in the reports' terms."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock import vocabulary as words
from tillstock.functions.text import is_blank, reason_contains, reason_text, variant_key

_COLUMN_RENAMES = {
    "loja": "store",
    "codigo_produto": "product",
    "descricao": "description",
    "qtde_entrada": "units_in",
    "qtde_saida": "units_out",
    "cod_grade_cor": "colour",
    "cod_grade_tamanho": "size",
    "nome_usuario": "user_name",
    "data_movimento": "day",
    "hora_movimento": "time_of_day",
    "numero_pedido": "order_number",
    "gravado_em": "posted_at",
}

# A reason can hold several keywords, so these flags are not exclusive.
_REASON_KEYWORDS = {
    "is_stock_count": (words.STOCK_COUNT,),
    "is_till_sale": (words.TILL_SALE,),
    "is_withdrawal": (words.WITHDRAWAL,),
    "is_return": (words.GOODS_RETURN,),
    "is_cancellation": (words.CANCELLATION,),
    "opens_product": words.PRODUCT_OPENING,
    "opens_variant": words.VARIANT_OPENING,
}


def normalise_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with English names, their ``variant`` key and a flag per kind of reason.

    Flags are never null, and those that a report does not use cost nothing.
    """
    # As a generated column the reason is upper-cased once per row. As a plain one it would be
    # copied into every condition that uses it.
    searchable = ledger.withColumn(
        "reason", F.explode(F.array(reason_text("historico")))
    )
    derived = {
        flag: reason_contains("reason", *keywords)
        for flag, keywords in _REASON_KEYWORDS.items()
    }
    derived["variant"] = variant_key("cod_grade", "codigo_produto")
    derived["lacks_variant"] = is_blank("cod_grade")
    return searchable.withColumns(derived).withColumnsRenamed(_COLUMN_RENAMES)


def ledger_as_of(ledger: DataFrame, day: date) -> DataFrame:
    """The ledger without the rows dated after ``day``. Undated rows stay."""
    return ledger.where(f"data_movimento is null or data_movimento <= date'{day}'")
