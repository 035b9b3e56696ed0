"""Tests for the JDBC source, using the Derby database embedded in Spark's JVM."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_frames_equal, collect_rows
from tillstock.jobs.period_report import run_period_report
from tillstock.reports.sales import ORDER_INPUTS, daily_detail, sales_measures
from tillstock.reports.stock import stock_by_variant
from tillstock.sources import JdbcSource, ParquetSource

TABLES = ["grupos", "kardex", "movcaixa", "pedidos"]


@pytest.fixture(scope="module")
def files(spark, small_dir):
    return ParquetSource(spark, small_dir)


@pytest.fixture(scope="module")
def url(spark, files):
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    jdbc_url = f"jdbc:derby:memory:erp{uuid.uuid4().hex};create=true"
    for table in TABLES:
        df = files.read(table)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(jdbc_url, table)
    # Spark writes strings as CLOBs, which Derby cannot group by, so use VARCHAR for the orders.
    connection = spark._jvm.java.sql.DriverManager.getConnection(jdbc_url)
    for column in ORDER_INPUTS[0]:
        for statement in [
            "alter table pedidos add column short varchar(200)",
            f"update pedidos set short = cast({column} as varchar(200))",
            f"alter table pedidos drop column {column}",
            f"rename column pedidos.short to {column}",
        ]:
            connection.createStatement().execute(statement)
    connection.close()
    return jdbc_url


def test_only_user_tables_are_listed(spark, url):
    assert JdbcSource(spark, url).table_names() == TABLES


@pytest.mark.parametrize("table", ["kardex", "movcaixa", "pedidos"])
def test_partitioned_read_returns_each_row_once(spark, url, files, table):
    jdbc_source = JdbcSource(spark, url, connections=5)
    jdbc_source.check(table)
    df = jdbc_source.read(table)
    assert df.select(F.spark_partition_id()).distinct().count() == 5
    assert_frames_equal(df, files.read(table))


def test_read_is_partitioned_without_configured_split_column(spark, url, files):
    df = JdbcSource(spark, url, connections=3, split_columns={}).read_stored("kardex")
    assert df.select(F.spark_partition_id()).distinct().count() == 3
    assert df.count() == files.read("kardex").count()


def test_jdbc_report_matches_parquet_report(spark, url, files):
    def build_daily_detail(source):
        orders_df = source.read("pedidos")
        cash_df = source.read("movcaixa")
        return daily_detail(
            sales_measures(orders_df, cash_df, "2025-01-01", "2025-03-31")
        )

    assert_frames_equal(
        build_daily_detail(JdbcSource(spark, url)), build_daily_detail(files)
    )


def test_query_is_pushed_down_to_database(spark, url, files):
    count_df = JdbcSource(spark, url).query("select count(*) as total from kardex")
    assert collect_rows(count_df, "total") == [(files.read("kardex").count(),)]


def test_query_prefix_is_prepended_to_statement(spark, url):
    # Derby has no common table expressions, so the prefix here is the first half of a union.
    df = JdbcSource(spark, url).query(
        "select 2 n from sysibm.sysdummy1", "values 1 union all "
    )
    assert df.count() == 2


def test_outlier_key_does_not_skew_partitions(spark, url):
    jdbc_url = f"jdbc:derby:memory:stray{uuid.uuid4().hex};create=true"
    spark.range(2001).selectExpr("if(id = 0, 9e17, id)::bigint as N").write.jdbc(
        jdbc_url, "t"
    )
    df = JdbcSource(spark, jdbc_url, connections=8).read("t")
    spark.sql("select 900000000000000001 as N").write.jdbc(jdbc_url, "t", "append")
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (8, 2001)
    assert max(partition_sizes) < 1.3 * 2001 / 8


def test_sales_report_pushes_down_aggregation_when_supported(
    spark, url, files, tmp_path
):
    jdbc_source = JdbcSource(spark, url)
    period = (date(2024, 3, 10), date(2025, 3, 9))
    aggregated_df = jdbc_source.read_by_day("pedidos", *ORDER_INPUTS, *period)
    n_fetched, n_orders = aggregated_df.agg(F.count("*"), F.sum("n_rows")).first()
    assert n_fetched < n_orders == files.read("pedidos", *period).count()
    actual, expected = (
        run_period_report(source, f"{tmp_path}/{name}", *period, export=False)
        for name, source in [("database", jdbc_source), ("files", files)]
    )
    for section in expected:
        assert_frames_equal(actual[section], expected[section])


class CharsetSensitiveDatabase(JdbcSource):
    """JDBC source that raises a simulated error on ledger reads unless the charset is ISO8859_1."""

    message = "Cannot transliterate character between character sets"
    charset = None

    def with_charset(self, charset):
        self.charset = charset
        return self

    def _open(self, table, ranges):
        return self._fussy(table, super()._open(table, ranges))

    def _catalog_table(self, table):
        return self._fussy(table, super()._catalog_table(table))

    def _fussy(self, table, df):
        is_readable = table != "kardex" or self.charset == "ISO8859_1"
        return df if is_readable else df.where(F.raise_error(self.message).isNull())
