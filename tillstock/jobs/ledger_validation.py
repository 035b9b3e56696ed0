"""Job that validates the ledger and quarantines rows the reports would drop or misvalue."""

from pyspark.sql import DataFrame

from tillstock.reports.quality import flag_problems, unknown_products
from tillstock.runtime.scratch import materialise, passing_folder
from tillstock.runtime.threads import run_concurrently
from tillstock.sinks.tables import overwrite_table, write_table
from tillstock.sources import Source
from tillstock.sources.schemas import LEDGER, PRODUCTS


def run_ledger_validation(source: Source, dest: str) -> DataFrame:
    """Split the ledger into accepted and quarantine tables and return the quarantine table."""
    source.check(LEDGER, PRODUCTS)
    ledger_df = source.read(LEDGER)
    with passing_folder(source.spark, "unknown-products") as temp_dir:
        # Materialise so the planner knows this side is small and avoids shuffling the ledger.
        unknown_products_df = materialise(
            unknown_products(ledger_df, source.read(PRODUCTS)), temp_dir
        )
        flagged_df = flag_problems(ledger_df, unknown_products_df)
        valid_df = flagged_df.where("is_sound").drop("is_sound", "problems")
        invalid_df = flagged_df.where("not is_sound").drop("is_sound")
        _, quarantine_df = run_concurrently(
            source.spark,
            [
                lambda: write_table(valid_df, f"{dest}/ledger_accepted"),
                lambda: overwrite_table(invalid_df, f"{dest}/ledger_quarantine"),
            ],
        )
    return quarantine_df
