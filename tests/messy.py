"""Synthetic ERP tables sampled from small pools of edge cases, so business rules often overlap."""

import random
import unicodedata
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstock.sources.schemas import SCHEMAS


def _decimals(text: str) -> list:
    return [None, *map(Decimal, text.split())]


_EDGE_DAYS = (
    "2023-11-30 2024-01-01 2024-01-31 2024-02-01 2024-02-29 2024-03-10 2025-03-09 2025-03-10 "
    "2025-06-30 2025-07-01 2025-07-04 2025-10-01 2025-10-02 2025-10-03 2025-11-30 2025-12-01 "
    "2025-12-31 2026-01-02"
).split()
_DAYS = [
    *map(date.fromisoformat, _EDGE_DAYS),
    *[date(2025, 11, day) for day in range(1, 15)],
]
_TIMES_OF_DAY = [time.min, time(2, 30), time(15), time.max]
_TIMESTAMPS = [None] * 4 + [
    datetime.combine(day, time_of_day) for day in _DAYS for time_of_day in _TIMES_OF_DAY
]
_PRODUCTS = [
    None,
    "",
    "007",
    "7",
    "7 ",
    "A",
    "a",
    "B",
    "C",
    "D",
    "É",
    "\U0001f381",
    "Ａ",
]
_MONEY = _decimals("0 0.01 -3.50 9.99 20 150.05 1000")
_UNITS = _decimals("0 0 1 1 2 0.125 0.5 -1 7")
_PRICES = _decimals("0 -2 0.005 0.125 1.015 8 17 29.995")
_CODES = [None, 1, 2, 3, 99]
_SELLERS = [None, "", " ", "Ana", " Ana ", "ana", "Bia\t", 'Zé, "o" Tal']
_REASONS = [
    None,
    "",
    "VENDA PDV",
    "venda pdv\nbalcão",
    "Venda PDV",
    "RETIRADA",
    "retirada crediário",
    "DEVOLUÇÃO",
    "devolução de retirada",
    "DEVOLUÇÃO VENDA PDV",
    "DEVOLUCAO",
    unicodedata.normalize("NFD", "DEVOLUÇÃO"),
    "ENTRADA NF",
    "ENTRADA NF",
    "Balanço",
    "INCLUSÃO DE PRODUTO",
    "inclusao de produto",
    "INCLUSÃO DE GRADE POR BALANÇO",
] * 8 + ["CANC. RETIRADA", "CANC. VENDA PDV", "fora de alcance", "INCLUSAO DE GRADE"]
_REASONS.append("INCLUSÃO DE PRODUTO / INCLUSÃO DE GRADE")
_VARIANTS = [
    None,
    "",
    " ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "A_UNICO",
    "X_UNICO_2",
    " V1",
    "v1",
]
_TIME_STRINGS = [None, "", "09:00:00", "23:59:59", "24:00:00", "9:00:00", "09:00:00\n"]
_NAMES = [
    None,
    "",
    "estoque",
    "Meia Estoque ",
    "REESTOQUE",
    "Saia 24xx",
    "2401\n",
    "X12",
]
_DATE_STRINGS = [
    None,
    "",
    "2024-01-01",
    " 2024-02-29T18:30:00 ",
    "2023-02-29",
    "01/02/2024",
]
_AMOUNT_STRINGS = [
    None,
    "",
    "1.005",
    "-1.015",
    " 2e2 ",
    "1,5",
    "NaN",
    "12d",
    ".5",
    "1e400",
]
_TABLE_NAMES = [
    None,
    "KARDEX  ",
    "KARDEX",
    "kardex",
    "KARDEX_LOG",
    "CATALOGO",
    "PRODUTOS",
]
_RAW_TEXTS = [
    None,
    b"\xef\xbb\xbfmarked",
    b"nul\x00",
    b"a",
    b"b",
    b"\x81",
    b"\xed\xa0\x80",
]

# Table name -> (row count, value pool per column). Unlisted columns default to the row index.
_TABLES = {
    "kardex": (
        900,
        {
            "loja": [None, 1, 1, 2],
            "codigo_produto": _PRODUCTS,
            "cod_grade": _VARIANTS + [f"V{n}" for n in range(40)],
            "descricao": [None, "", 'a,"b"\\', " x\r\ny "],
            "historico": _REASONS,
            "tipo": [None, "E"],
            "qtde_entrada": _UNITS,
            "qtde_saida": _UNITS,
            "cod_grade_cor": [None, "001"],
            "cod_grade_tamanho": [None, "", "02", "2", "3-6", "''P"],
            "nome_usuario": [None, "", "u1", "U1", "u1 "],
            "data_movimento": [None, None, *_DAYS],
            "hora_movimento": _TIME_STRINGS,
            "numero_pedido": [None] * 5 + list(range(60)),
            "gravado_em": _TIMESTAMPS[4:],
        },
    ),
    "pedidos": (
        700,
        {
            "numero_pedido": [None, *range(20, 200)],
            "data_venda": _TIMESTAMPS,
            "situacao": [None, "VENDA SEPD\t", "CANCELADO", " troca_merc"]
            + ["VENDA SEPD", " pedido de venda ", "VDA HOMOLOG"] * 3,
            "valor_final": _MONEY,
            "vl_bruto": _MONEY,
            "desconto_total": _MONEY,
            "outras_despesas": _MONEY,
            "quant_transp": _UNITS,
            "pseq_item": [None, 0, 1, 3],
            "nome_vendedor": _SELLERS,
        },
    ),
    "movcaixa": (
        200,
        {
            "data_hora": _TIMESTAMPS + [datetime(2025, 5, 5, 10)] * 6,
            "documento": [None, "VENDA", " venda ", "VENDA CANCELADA"],
            "valor_aprazo": _MONEY,
        },
    ),
    "produtos": (
        16,
        {
            "referencia": _PRODUCTS,
            "nome": _NAMES,
            "unidade": [None, "UN"],
            "preco_cust": _PRICES,
            "preco_vend": _PRICES,
            "vr_estoque_total": _MONEY,
            **dict.fromkeys(["grupo", "marca", "sub_grupo"], _CODES),
            "segmento": [None],
            "data_cadastro": [None, *_DAYS[:14]],
        },
    ),
    "grupos": (4, {"codigo": _CODES[:-1], "nome_grupo": [None, "G1", "G2"]}),
    "marcas": (5, {"codigo": _CODES[:-1], "nome_marca": [None, "M1", "M1 "]}),
    "produtos_sub_grupo": (3, {"codigo": _CODES[:-1], "descricao": [None, "S1"]}),
    "produtos_composicao": (
        45,
        {
            "codigo_kit": [None, *range(14)],
            "codigo_componente": [None, *range(24)],
            "quantidade": _UNITS,
        },
    ),
    "planilha_vendedor": (
        150,
        {
            "data_texto": _DATE_STRINGS,
            "vendedor": _SELLERS,
            "valor_texto": _AMOUNT_STRINGS,
        },
    ),
    "kardex_legado": (
        60,
        {
            "extracao": [None, *map(str, range(25))],
            "charset_preferido": [
                None,
                "UTF8",
                "WIN1252",
                "ISO8859_1",
                "DOS850",
                "utf8",
            ],
            "descricao": [
                None,
                b"",
                b"plain",
                "ação".encode(),
                "ação €".encode("cp1252"),
            ],
            "historico": _RAW_TEXTS,
            "nome_usuario": [None, b"u", "Í".encode()],
        },
    ),
    "schema_columns": (
        60,
        {
            "table_name": _TABLE_NAMES,
            "column_name": [None, "C"],
            "is_view": [None, False, False, True],
            "system_flag": [None, 0, 0, 1],
        },
    ),
}


def write_messy_tables(output_dir: Path, seed: int, empty: bool = False) -> str:
    """Write every ERP table to ``output_dir``. About 10% of rows reuse an earlier row's values."""
    rng = random.Random(seed)
    for table, (n_rows, pools) in _TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        sampled_rows: list[dict] = []
        for _ in range(0 if empty else n_rows):
            new_row = {column: rng.choice(pool) for column, pool in pools.items()}
            sampled_rows.append(
                rng.choice(sampled_rows)
                if sampled_rows and rng.random() < 0.1
                else new_row
            )
        rows = [
            dict.fromkeys(schema.names, row_index) | row
            for row_index, row in enumerate(sampled_rows)
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
