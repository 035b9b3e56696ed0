"""Read CSV records in parallel, even from a single large file with quoted line breaks.

Spark's built-in reader uses one task for such a file, because a split cannot tell whether it starts
inside quotes. However, a line break is quoted exactly when an odd number of quotes precede it. This
module splits files into lines as usual, pairs up the few lines with an odd quote count, and merges
only the lines from the start to the end of each pair.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstock.operators.running import running_rank, with_running_aggregates
from tillstock.runtime.scratch import (
    COMPRESSION_OPTIONS,
    materialise,
    materialise_with_metrics,
)

# A record spanning more lines than this is assumed to be caused by an unmatched quote.
MAX_RECORD_LINES = 100_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, line, record``: each record's text and its 1-based starting line number.

    Records end with LF or CRLF. Blank lines between records are skipped. An unclosed quote raises
    an error.
    """
    lines, has_multiline_records = _read_numbered_lines(spark, path)
    records = _merge_multiline_records(lines) if has_multiline_records else lines
    strip_cr_sql = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    return records.selectExpr("file", "line", f"{strip_cr_sql} as record").where(
        "record <> ''"
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
    """Return ``file, line, text, is_odd`` and whether any line has an odd quote count.

    The lines are materialised to keep their order stable.
    """
    lines, metrics = materialise_with_metrics(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path as file",
            "_metadata.file_block_start as split",
            "monotonically_increasing_id() as place",
            "value as text",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 as is_odd""",
        ),
        F.expr("bool_or(is_odd) as any_odd"),
        options=COMPRESSION_OPTIONS,
    )
    window = Window.partitionBy("file").orderBy("split")
    split_offsets = (
        lines.groupBy("file", "split")
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last"))
        .select(
            "file",
            "split",
            (F.sum("n_lines").over(window) - F.col("last")).alias("shift"),
        )
    )
    joined_df = lines.join(materialise(split_offsets), ["file", "split"])
    return (
        joined_df.selectExpr("file", "place + shift as line", "text", "is_odd"),
        metrics["any_odd"],
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    odd_quote_lines = lines.where("is_odd").select("file", "line")
    spans, metrics = materialise_with_metrics(
        with_running_aggregates(odd_quote_lines, ["file"], ["line"], nth=running_rank())
        .groupBy("file", F.expr("(nth + 1) div 2 as pair"))
        .agg(F.min("line").alias("opens"), F.max("line").alias("closes")),
        F.expr(
            f"min(if(closes - opens between 1 and {MAX_RECORD_LINES}, null, file || ':' || opens)) as bad"
        ),
    )
    if metrics["bad"]:
        raise ValueError(f"the quote at {metrics['bad']} is not closed")
    span_lines = spans.selectExpr(
        "file", "opens", "explode(sequence(opens, closes)) as line"
    )
    span_lines = materialise(span_lines)
    record_text = F.expr(
        r"array_join(sort_array(collect_list(struct(line, text))).text, '\n')"
    )
    merged_df = (
        lines.join(span_lines, ["file", "line"])
        .groupBy("file", "opens")
        .agg(record_text)
    )
    return (
        lines.join(span_lines, ["file", "line"], "left_anti")
        .drop("is_odd")
        .union(merged_df)
    )
