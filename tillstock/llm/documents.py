"""Document keys, and helpers that apply operator results to the input rows.

A document table has an integer ``doc_id`` and a string ``text``. All operators follow these rules:

- A null text is treated as empty, and texts are never truncated.
- A document is a distinct pair of id and text. Rows with the same id, or null ids, but different
  texts are separate documents. Operators that compare documents treat rows with the same id and
  text as one document. Toxicity, packing, the source audit and search do not deduplicate rows.
- Documents are ordered by id, nulls first, and then by a hash of the text.
- Other columns are never read, so they may have any name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.llm.storage import stored
from tillstock.operators.joins import null_safe_join

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_key: bigint>"

# Maximum number of 64-bit rows in the bitmap prefilter, regardless of corpus size.
PREFILTER_ROWS = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a row's document key, of type :data:`DOCUMENT_KEY_TYPE`."""
    key = F.struct(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    return key.cast(DOCUMENT_KEY_TYPE)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(document, text)`` for each row."""
    return docs.select(document_key().alias("document"), text_or_empty().alias("text"))


def with_texts(targets: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto ``targets``, a materialised table with one row per ``document``.

    Returns one row per matching row of ``docs``. A fixed-size bitmap filters out most non-matching
    texts before the join shuffles them. Its false positive rate rises as it fills up, which affects
    performance but not the result.
    """
    key_hash = F.xxhash64("document")
    bucket = F.pmod(F.shiftright(key_hash, 6), F.lit(PREFILTER_ROWS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = targets.groupBy(bucket.alias("row")).agg(F.bit_or(mask).alias("bits"))
    may_match = (bucket == F.col("row")) & (mask.bitwiseAND(F.col("bits")) != 0)
    return (
        keyed_texts(docs)
        .join(F.broadcast(bitmap), may_match, "left_semi")
        .join(targets, "document")
    )


def drop_documents(docs: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``document`` key is not in ``to_drop``.

    The keys are materialised first so that Spark knows their size and, if they are small enough,
    broadcasts them instead of shuffling the texts.
    """
    key_col = _unused_column_name(docs)
    drop_keys = stored(to_drop.select(F.col("document").alias(key_col)))
    return (
        docs.withColumn(key_col, document_key())
        .join(drop_keys, key_col, "left_anti")
        .drop(key_col)
    )


def deduplicate_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document that :func:`describe_groups` flags as ``kept``.

    Only documents with duplicate rows are shuffled to select a single row.
    """
    key_col = _unused_column_name(docs)
    unique_rows = drop_documents(docs, groups.where("not kept or rows > 1"))
    duplicate_keys = groups.where("kept and rows > 1").select(
        F.col("document").alias(key_col)
    )
    if duplicate_keys.isEmpty():
        return unique_rows
    duplicate_rows = docs.withColumn(key_col, document_key()).join(
        stored(duplicate_keys), key_col, "left_semi"
    )
    return unique_rows.union(duplicate_rows.dropDuplicates([key_col]).drop(key_col))


def _unused_column_name(docs: DataFrame) -> str:
    candidate = "_document"
    while candidate in {name.lower() for name in docs.columns}:
        candidate += "_"
    return candidate


def describe_groups(
    documents: DataFrame, assignments: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the deduplication report: ``doc_id, keep_id, group_size, kept, document, rows``.

    ``documents`` lists each ``document`` with its input row count, ``rows``, and any ``extra_cols``
    to pass through. ``assignments`` maps a ``document`` to its group's canonical document,
    ``keeper``; an unassigned document maps to itself.
    """
    members = documents.select("document", "rows", *extra_cols).join(
        assignments, "document", "left"
    )
    members = members.withColumn("keeper", F.coalesce("keeper", "document"))
    group_sizes = members.groupBy("keeper").agg(F.sum("rows").alias("group_size"))
    return null_safe_join(members, group_sizes, ["keeper"], "inner").selectExpr(
        "document.doc_id",
        "keeper.doc_id as keep_id",
        "group_size",
        "document = keeper as kept",
        "document",
        "rows",
        *extra_cols,
    )
