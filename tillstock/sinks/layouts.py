"""Spreadsheet export layouts for each report: column headers, sort order and number format."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.numbers import COUNT, MONEY, PRICE, QUANTITY


@dataclass(frozen=True)
class Layout:
    """The columns and formatting of an export.

    ``labels`` maps columns to headers, in output order. A leading ``-`` in ``order_by`` sorts
    descending. ``guarded`` columns get an apostrophe so that spreadsheets treat them as text.
    ``types`` maps each non-string type to its space-separated column names.
    """

    labels: Mapping[str, str]
    order_by: tuple[str, ...] = ()
    guarded: tuple[str, ...] = ()
    decimals: int | None = None
    bom: bool = False
    types: Mapping[str, str] = field(default_factory=dict)

    def type_of(self, column: str) -> str:
        """Return the column's data type before export."""
        return next(
            (dtype for dtype, names in self.types.items() if column in names.split()),
            "string",
        )


def order_report(df: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """Sort rows in report order, with nulls last."""
    sort_keys = [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in order_by
    ]
    return df.orderBy(*sort_keys) if sort_keys else df


def apply_layout(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select the labelled columns and rename them to their headers, skipping missing columns."""
    columns = [column for column in labels if column in df.columns]
    return df.selectExpr(*columns).toDF(*[labels[column] for column in columns])


# The headers that report users expect, in output order.
_SALES_LABELS = {
    "day": "Data",
    "weekday": "Dia da Semana",
    "net": "Total Líquido (A)",
    "items": "Qtde. Produtos (B)",
    "orders": "Qtde. Pedidos (C)",
    "avg_item": "Vl. Médio Produto (D)",
    "avg_order": "Vl. Médio Pedido (E)",
    "discount": "Desconto",
    "surcharge": "Acréscimo",
    "gross": "Tot. Bruto",
    "returns": "Devoluções Venda",
    "credit": "Crédito Cliente",
}
_TOTALS_LABELS = {
    "sales": "Venda Bruta",
    "returns": "Devoluções Venda",
    "net_sales": "Venda Líquida",
}
_SELLER_LABELS = {"day": "Data", "seller": "Vendedor", "net_sales": "Venda Líquida"}
_STOCK_LABELS = {
    "store": "LOJA",
    "product": "CODIGO_PRODUTO",
    "variant": "COD_GRADE",
    "description": "DESCRICAO",
    "unit": "UNIDADE",
    "group_name": "GRUPO",
    "subgroup": "SUBGRUPO",
    "brand": "MARCA",
    "unit_cost": "PRECO_CUST",
    "unit_price": "PRECO_VEND",
    "balance": "SALDO_GRADE",
    "cost_value": "Custo($)_Grade",
    "retail_value": "Venda($)_Grade",
    "colour": "COD_GRADE_COR",
    "size": "COD_GRADE_TAMANHO",
    "last_user": "ULTIMA_MOVIMENTACAO_USUARIO",
    "last_day": "ULTIMA_MOVIMENTACAO_DATA",
    "last_time": "ULTIMA_MOVIMENTACAO_HORA",
}
_OUTFLOW_LABELS = {
    "store": "LOJA",
    "day": "DATA_MOVIMENTO",
    "first_time": "HORA_MOVIMENTO",
    "user_name": "NOME_USUARIO",
    "product": "CODIGO_PRODUTO",
    "variant": "COD_GRADE",
    "description": "DESCRICAO",
    "colour": "COR",
    "size": "TAMANHO",
    "unit": "UNIDADE",
    "group_name": "GRUPO",
    "subgroup": "SUBGRUPO",
    "brand": "MARCA",
    "quantity": "QTD_SAIDA",
    "unit_cost": "PRECO_CUSTO",
    "unit_price": "PRECO_VENDA",
    "markup": "MKP",
    "revenue": "FATURAMENTO",
    "cost": "CUSTO_TOTAL",
    "profit": "LUCRO_BRUTO",
    "margin_ratio": "MARGEM_BRUTA",
    "kind": "TIPO_MOV",
}
_VALUATION_LABELS = {
    "code": "CODIGO",
    "product": "REFERENCIA",
    "name": "NOME",
    "unit": "UNIDADE",
    "quantity": "QUANTIDADE_PRODUTO",
    "unit_cost": "PRECO_CUSTO",
    "unit_price": "PRECO_VAREJO",
    "cost_value": "Tot. Custo",
    "retail_value": "Tot. Varejo",
    "registered_on": "DATA_CADASTRO",
    "status": "STATUS",
    "level": "NIVEL",
}
_WEEKDAY_COLUMNS = "weekday net items orders discount surcharge returns credit avg_item avg_order gross".split()

_SALES_TYPES = {
    "date": "day start_day end_day",
    COUNT: "orders total",
    QUANTITY: "items",
    MONEY: "net avg_item avg_order discount surcharge gross returns credit sales net_sales",
}
_STOCK_TYPES = {
    "date": "last_day",
    COUNT: "store",
    QUANTITY: "balance",
    PRICE: "unit_cost unit_price",
    "decimal(37,7)": "cost_value retail_value",
}
_OUTFLOW_TYPES = {
    "date": "day",
    COUNT: "store",
    QUANTITY: "quantity",
    PRICE: "unit_cost unit_price",
    MONEY: "revenue cost profit",
    "double": "markup margin_ratio",
}
_VALUATION_TYPES = {
    "date": "registered_on",
    COUNT: "code",
    PRICE: "unit_cost unit_price",
    MONEY: "cost_value",
    "double": "quantity retail_value",
}


def _sales_layout(labels: Mapping[str, str], *order_by: str) -> Layout:
    return Layout(labels, order_by, decimals=2, bom=True, types=_SALES_TYPES)


DAILY_SALES = _sales_layout(_SALES_LABELS, "day")
SELLER_DAILY = _sales_layout(_SELLER_LABELS, "day", "seller")
STOCK = Layout(
    _STOCK_LABELS, order_by=("variant",), guarded=("size",), types=_STOCK_TYPES
)
OUTFLOW = Layout(
    _OUTFLOW_LABELS,
    ("variant", "day", "user_name", "kind"),
    ("size",),
    types=_OUTFLOW_TYPES,
)
VALUATION = Layout(
    _VALUATION_LABELS, order_by=("code",), bom=True, types=_VALUATION_TYPES
)

PERIOD_SECTIONS = {
    "parameters": _sales_layout(
        {
            "start_day": "Data Inicial",
            "end_day": "Data Final",
            "sale_statuses": "Situações consideradas (A/B/C)",
        }
    ),
    "daily_detail": DAILY_SALES,
    "weekday_summary": _sales_layout(
        {c: _SALES_LABELS[c] for c in _WEEKDAY_COLUMNS}, "position"
    ),
    "period_totals": _sales_layout({"line": "Totais", **_TOTALS_LABELS}, "position"),
    "payment_split": _sales_layout(
        {"line": "Tipo de Pagamento", **_TOTALS_LABELS}, "position"
    ),
    "order_counters": _sales_layout({"metric": "Métrica", "total": "Qtde"}, "position"),
    "seller_ranking": _sales_layout(_SELLER_LABELS, "-net_sales", "seller"),
}


def layout_with(headers: Collection[str]) -> Layout:
    """Return the first report layout containing all ``headers``, or an all-string fallback."""
    layouts = [STOCK, OUTFLOW, VALUATION, *PERIOD_SECTIONS.values()]
    matches = (
        layout for layout in layouts if set(headers) <= set(layout.labels.values())
    )
    return next(matches, Layout({header: header for header in headers}))
