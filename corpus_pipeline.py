"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes
the full output of the previous stage. The four filter stages preserve all input columns, regardless
of their names. Null texts are treated as empty, duplicate rows are collapsed by the second stage,
and every stage accepts an empty DataFrame; see :mod:`tillstock.llm.documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    queries,
    toxicity,
)
from tillstock.llm.storage import stored, workspace
from tillstock.llm.tokenizer import resolve_tokenizer_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled corpus."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words of one."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, checksum and packed position."""
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    capacity = queries.SEQUENCE_TOKENS
    pieces_df = packing.split_into_pieces(
        docs, tokenizer_path, capacity, queries.END_OF_DOCUMENT
    )
    return packing.pack_pieces(pieces_df, capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    *filter_stages, (_, pack_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus-pipeline") as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(pack_stage(spark, docs, sf_dir))
