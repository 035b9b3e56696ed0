"""Sample data for a fictional shop, small enough to calculate the expected reports by hand."""

from pyspark.sql import DataFrame, SparkSession

from tests.support import erp_table
from tillstock.sources import FrameSource


def orders(spark: SparkSession) -> DataFrame:
    return erp_table(
        spark,
        "pedidos",
        "data_venda situacao valor_final vl_bruto desconto_total outras_despesas quant_transp "
        "pseq_item nome_vendedor",
        ("2025-01-06 00:00:00", "VENDA SEPD", 100, 110, 10, 0, 2, 9, "Ana"),
        ("2025-01-06 11:00:00", " pedido de venda ", 205, 200, None, 5, 9, 3, " Ana "),
        ("2025-01-06 12:00:00", "TROCA_MERC", 28, 30, 3, 1, 1, 1, "Ana"),
        ("2025-01-07 10:00:00", "CANCELADO", 999, 1006, 7, 0, 5, 5, "Ana"),
        ("2025-01-07 11:00:00", "TROCA_MERC", 20, 20, 0, 0, 1, 1, "Ana"),
        ("2025-01-13 10:00:00", "TROCA_MERC", 10, 10, 0, 0, 1, 1, "Bia"),
        ("2025-01-13 23:59:59", "VDA HOMOLOG", 55, 55, 0, None, 9, 1, " "),
        ("2025-01-14 00:00:00", "VENDA SEPD", 500, 500, 0, 0, 1, 1, "Bia"),
    )


def sample_cash_entries(spark: SparkSession) -> DataFrame:
    return erp_table(
        spark,
        "movcaixa",
        "data_hora documento valor_aprazo",
        ("2025-01-06 10:00:00", " venda ", 40),
        ("2025-01-06 18:00:00", "SANGRIA", 99),
        ("2025-01-08 10:00:00", "VENDA", 70),
        ("2025-01-13 10:00:00", "VENDA", None),
    )


def ledger(spark: SparkSession) -> DataFrame:
    return erp_table(
        spark,
        "kardex",
        "seq loja codigo_produto cod_grade historico qtde_entrada qtde_saida nome_usuario "
        "data_movimento numero_pedido",
        (1, 1, "A", None, "Inclusão de produto", 10, 0, "u1", "2025-01-05", None),
        (2, 1, "A", "A-P", "INCLUSAO DE GRADE", 10, 0, "u1", "2025-01-05", None),
        (3, 1, "A", "A-P", "BALANÇO", 99, 0, "u1", "2025-01-05", None),
        (4, 2, "A", "A-P", "Venda PDV", 0, 2, "u1", "2025-01-06", 100),
        (5, 1, "A", "A-P", "RETIRADA", 0, 1, "u1", "2025-01-06", 101),
        (6, 1, "A", "A-P", "RETIRADA", 0, 3, "u2", "2025-01-06", 102),
        (7, 1, "A", "A-P", "CANC. RETIRADA", 3, 0, "u2", "2025-01-09", 102),
        (8, 1, "A", "A-P", "DEVOLUÇÃO VENDA PDV", 1, 0, "u1", "2025-01-07", 103),
        (9, 1, "A", "A-P", "VENDA PDV", 0, 1, None, "2025-01-07", 104),
        (10, 1, "B", "", "INCLUSÃO DE PRODUTO", 5, 0, "u1", "2025-01-05", None),
        (11, 1, "B", " ", "DEVOLUCAO", 1, 0, "u1", "2025-01-07", 105),
        (12, 1, "B", None, None, 0, 2, "u2", "2025-01-07", None),
        (13, 1, "C", None, "VENDA PDV", 0, 4, "u1", "2025-01-09", 102),
        (14, 1, "D", "D-M", "RETIRADA", None, 2, "u1", "2025-01-09", None),
        (15, 1, "D", "D-M", "CANCELAMENTO", 0, 0, "u2", "2025-01-09", None),
    )


def sample_products(spark: SparkSession) -> DataFrame:
    return erp_table(
        spark,
        "produtos",
        "codigo referencia nome preco_cust preco_vend vr_estoque_total grupo marca",
        (1, "A", "Vestido 12x4", 8, 17, 100, 1, 7),
        (2, "B", "meia estoque ", 0, 5, 30, 2, None),
        (3, "D", "REESTOQUE", 3, 1000, 10, None, None),
        (4, "E", "123", None, None, None, None, None),
    )


def sample_source(spark: SparkSession, **overrides: DataFrame | None) -> FrameSource:
    """Build a source from the sample tables. Overrides add or replace a table; None removes it."""
    tables = {
        "pedidos": orders(spark),
        "movcaixa": sample_cash_entries(spark),
        "kardex": ledger(spark),
        "produtos": sample_products(spark),
        **overrides,
    }
    return FrameSource(
        spark, {name: df for name, df in tables.items() if df is not None}
    )
