"""Synthetic tables with enough sales to distribute the outflow computation across several tasks."""

import shutil
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import erp_table
from tillstock.sources import ParquetSource


def write_large_tables(spark: SparkSession, data_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``data_dir``, adding 40,000 POS sales from May to July 2025."""
    shutil.copytree(
        data_dir, output_dir, ignore=shutil.ignore_patterns("kardex.parquet")
    )
    template_df = erp_table(spark, "kardex", "historico qtde_saida", ("VENDA PDV", 1))
    sales_df = (
        spark.range(40_000, numPartitions=2)
        .crossJoin(template_df)
        .withColumns(
            {
                "seq": F.expr("-1 - id"),
                "cod_grade": F.expr("if(id % 2 = 0, 'bag', md5(string(id % 997)))"),
                "nome_usuario": F.expr("string(id % 1009)"),
                "data_movimento": F.expr("date'2025-05-01' + int(id % 67)"),
                "gravado_em": F.expr(
                    "cast(date'2025-05-01' + int(id % 67) as timestamp_ntz)"
                ),
            }
        )
    )
    ledger_df = (
        ParquetSource(spark, data_dir).read("kardex").unionByName(sales_df.drop("id"))
    )
    ledger_df.write.parquet(f"{output_dir}/kardex.parquet")
    return str(output_dir)
