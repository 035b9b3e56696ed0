"""ERP table names and their declared schemas. Types are never inferred from the data."""

LEDGER = "kardex"
ORDERS = "pedidos"
CASH = "movcaixa"
PRODUCTS = "produtos"
GROUPS = "grupos"
BRANDS = "marcas"
SUBGROUPS = "produtos_sub_grupo"
KIT_LINES = "produtos_composicao"
SELLER_SHEET = "planilha_vendedor"
LEGACY_LEDGER = "kardex_legado"
COLUMN_LISTING = "schema_columns"

CATALOGUE = (PRODUCTS, GROUPS, BRANDS, SUBGROUPS)

SCHEMAS = {
    LEDGER: """
        seq bigint, loja bigint, codigo_produto string, cod_grade string, descricao string,
        historico string, tipo string, qtde_entrada decimal(18,3), qtde_saida decimal(18,3),
        cod_grade_cor string, cod_grade_tamanho string, nome_usuario string, data_movimento date,
        hora_movimento string, numero_pedido bigint, gravado_em timestamp_ntz
    """,
    ORDERS: """
        numero_pedido bigint, data_venda timestamp_ntz, situacao string,
        valor_final decimal(18,2), vl_bruto decimal(18,2), desconto_total decimal(18,2),
        outras_despesas decimal(18,2), quant_transp decimal(18,3), pseq_item int,
        nome_vendedor string
    """,
    CASH: "data_hora timestamp_ntz, documento string, valor_aprazo decimal(18,2)",
    PRODUCTS: """
        codigo bigint, referencia string, nome string, unidade string, preco_cust decimal(18,4),
        preco_vend decimal(18,4), vr_estoque_total decimal(18,2), grupo bigint, marca bigint,
        sub_grupo bigint, segmento string, data_cadastro date
    """,
    GROUPS: "codigo bigint, nome_grupo string",
    BRANDS: "codigo bigint, nome_marca string",
    SUBGROUPS: "codigo bigint, descricao string",
    KIT_LINES: "codigo_kit bigint, codigo_componente bigint, quantidade decimal(18,3)",
    SELLER_SHEET: "linha bigint, data_texto string, vendedor string, valor_texto string",
    LEGACY_LEDGER: """
        registro bigint, extracao string, charset_preferido string,
        descricao binary, historico binary, nome_usuario binary
    """,
    COLUMN_LISTING: "table_name string, column_name string, is_view boolean, system_flag int",
}

# The event date column of each fact table.
DAY_COLUMNS = {LEDGER: "data_movimento", ORDERS: "data_venda", CASH: "data_hora"}
