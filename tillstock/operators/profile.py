"""Column profiling: the summary statistics a dashboard would show for a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField

from tillstock.operators.joins import union_by_name
from tillstock.runtime.literals import create_literal_df


def _type_category(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "number"
    return "date" if isinstance(field.dataType, DateType) else "text"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its non-empty count, exact distinct count and range.

    Runs in a single pass, ignoring nulls and empty strings. Numeric columns also get a sum, and
    dates are reported as strings.
    """
    column_types = [
        (i, field.name, _type_category(field)) for i, field in enumerate(df.schema)
    ]
    cells = [
        F.struct(
            F.when(
                F.lit(category == "number"), df[i].cast("string").cast("double")
            ).alias("number"),
            df[i].cast("string").alias("text"),
        )
        for i, _, category in column_types
    ]
    value_counts = (
        df.select(F.posexplode(F.array(*cells)).alias("place", "cell"))
        .where("cell.text <> ''")
        .groupBy("place", "cell.text", "cell.number")
        .agg(F.expr("count(*) as cells"))
    )
    metadata = create_literal_df(
        df.sparkSession, column_types, "place int, name string, kind string"
    )
    agg_exprs = [
        "max(name) as column_name",
        "max(kind) as value_kind",
        "zeroifnull(sum(cells)) as filled",
        "count(cells) as distinct_values",
        "min(number) as min_number",
        "max(number) as max_number",
        "sum(number * cells) as total",
        "min(if(number is null, text, null)) as min_text",
        "max(if(number is null, text, null)) as max_text",
    ]
    return (
        union_by_name(value_counts, metadata)
        .groupBy("place")
        .agg(*map(F.expr, agg_exprs))
        .drop("place")
    )
