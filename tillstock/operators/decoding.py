"""Decoding of extracts whose text is stored as bytes in an unknown charset."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.functions.charsets import decode_as, is_valid_in
from tillstock.operators.joins import null_safe_join
from tillstock.vocabulary import CHARSETS


def detect_charsets(
    df: DataFrame, columns: Sequence[str], extract: str, preferred: str, order_by: str
) -> DataFrame:
    """Return one ``charset`` per extract: the first in which all of its values are valid.

    The charset in the ``preferred`` column of the extract's first row is tried first.
    """
    checks = [
        F.bool_and(reduce(and_, [is_valid_in(column, charset) for column in columns]))
        for charset in CHARSETS
    ]
    # Aggregate the preferred charset as a fixed-width index to avoid a sort-based aggregation.
    preferred_idx = F.min_by(
        F.array_position(F.lit(list(CHARSETS)), F.col(preferred)), order_by
    )
    candidates = list(enumerate(zip(CHARSETS, checks), start=1))
    detected_charset = F.coalesce(
        *[
            F.when(is_valid & (preferred_idx == i), charset)
            for i, (charset, is_valid) in candidates
        ],
        *[F.when(is_valid, charset) for _, (charset, is_valid) in candidates],
    )
    return df.groupBy(extract).agg(detected_charset.alias("charset"))


def decode_legacy_text(
    df: DataFrame, columns: Sequence[str], extract: str, preferred: str, order_by: str
) -> DataFrame:
    """Decode binary ``columns`` with their extract's charset, which is added as ``charset``."""
    charsets = detect_charsets(df, columns, extract, preferred, order_by)
    with_charset = null_safe_join(df, charsets, [extract], "left")
    return with_charset.withColumns(
        {column: _decode_column(column) for column in columns}
    )


def _decode_column(column: str) -> Column:
    return F.coalesce(
        *[
            F.when(F.expr(f"charset = '{name}'"), decode_as(column, name))
            for name in CHARSETS
        ]
    )
