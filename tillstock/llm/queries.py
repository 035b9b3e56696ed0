"""Queries that take ``(spark, data_dir)`` and run the corpus operators with production settings.

``data_dir`` holds ``<table>.parquet`` for ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    html_extraction,
    lexical_search,
    line_dedup,
    near_dedup,
    packing,
    pseudo_likelihood,
    source_divergence,
    toxicity,
    url_filter,
)
from tillstock.llm.token_counts import count_tokens
from tillstock.llm.tokenizer import resolve_tokenizer_path
from tillstock.runtime.literals import create_literal_df

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
NUM_FOLDS = 5

URL_RULES = [
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(TOKENIZER), CONTEXT_TOKENS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as transcripts and return round-trip digests."""
    messages = turns.withColumn("parts", chat_format.text_parts(F.col("text")))
    return chat_format.transcript_digests(chat_format.format_conversations(messages))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching URL rule and verdict."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, url_filter.build_index(rules)).drop("url")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout fold, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on labelled documents, excluding the :func:`held_out` fold."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token IDs."""
    chunks = packing.split_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the :func:`packing_manifest` for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, with a digest of the normalised text."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.exact_duplicates(docs, digests=True).drop("document", "rows")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.train_masked_language_model(docs)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its canonical document."""
    clusters = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr(
        "doc_id", "keep_id as class_id", "group_size as class_size", "kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that duplicate earlier lines in the corpus."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language and its overrepresented terms."""
    return source_divergence.compute_source_divergence(
        read_table(spark, data_dir, "documents")
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(docs, items)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages)
