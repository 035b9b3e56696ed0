"""Tests for profiling an outflow serving table exported by multiple tasks."""

from tests.bulky import write_large_tables
from tests.support import collect_rows, plans_written_by
from tillstock.plans.erp import ErpSource
from tillstock.plans.extracts import serving_table_profile


def test_outflow_export_avoids_shuffle_and_serves_all_rows(spark, messy_dir, tmp_path):
    data_dir = write_large_tables(spark, messy_dir, tmp_path / "erp")
    with plans_written_by("csv") as plans:
        profile_df = serving_table_profile(spark, data_dir)
    assert ["Exchange" in plan for plan in plans if "QTD_SAIDA" in plan] == [False]
    kind_stats_df = profile_df.where("column_name = 'TIPO_MOV'")
    assert collect_rows(kind_stats_df, "filled") == [
        (ErpSource(spark, data_dir).outflow().count(),)
    ]
