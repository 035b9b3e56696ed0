"""Job that writes a repaired copy of the ledger for reports to use instead of the ERP's."""

from pyspark.sql import DataFrame

from tillstock.jobs.dumps import export_tables
from tillstock.reports.quality import duplicate_postings
from tillstock.reports.repairs import code_corrections, repair_log, repair_ledger
from tillstock.runtime.scratch import materialise, released_scratch
from tillstock.runtime.threads import run_concurrently
from tillstock.sinks.tables import overwrite_table
from tillstock.sources import DecodedSource, FrameSource, Source
from tillstock.sources.schemas import CATALOGUE, LEDGER, PRODUCTS


def run_ledger_repair(source: Source, dest: str) -> DataFrame:
    """Overwrite the repaired ledger under ``dest`` and return the repair log table.

    Duplicate postings are removed, mistyped product codes are corrected, and missing dates are
    filled from the posting date. The catalogue is also copied, so ``dest`` is a complete source
    for the stock and outflow jobs. The original source is never modified.
    """
    source = DecodedSource.of(source)
    if source.is_kept_in(dest):
        raise FileExistsError(
            f"the repaired ledger in {dest} would replace the original"
        )
    source.check(LEDGER, PRODUCTS, optional=CATALOGUE)
    spark = source.spark
    ledger_df = source.read(LEDGER)
    with released_scratch(spark):
        # Materialise both so the planner knows they are small and avoids shuffling the ledger.
        repair_dfs = run_concurrently(
            spark,
            [
                lambda: materialise(duplicate_postings(ledger_df).select("seq")),
                lambda: materialise(code_corrections(ledger_df, source.read(PRODUCTS))),
            ],
        )
        output_dfs = {
            table: source.read(table) for table in CATALOGUE if source.has(table)
        }
        output_dfs[LEDGER] = repair_ledger(ledger_df, *repair_dfs)
        export_tables(FrameSource(spark, output_dfs), dest)
        return overwrite_table(
            repair_log(ledger_df, *repair_dfs), f"{dest}/ledger_repairs"
        )
