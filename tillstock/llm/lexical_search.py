"""Batch BM25 retrieval over a corpus, using exact integer arithmetic.

The corpus is sharded by document, so postings are never shuffled and frequent terms cause no task
skew. Spark aggregates the corpus statistics, each task searches its own documents (see
:mod:`tillstock.llm.interval_search`), and Spark merges the per-task top-k results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm.documents import text_or_empty
from tillstock.llm.interval_search import PostingLists, search_top_k
from tillstock.llm.ragged import from_binary, segment_ids, reduce_segments, to_binary
from tillstock.llm.storage import stored, workspace
from tillstock.llm.words import Words
from tillstock.llm.workers import (
    Batches,
    slices_by_weight,
    coalesce_batches,
    map_batches,
    split_batches,
)
from tillstock.operators.joins import null_safe_join
from tillstock.operators.running import running_sum, with_running_aggregates
from tillstock.runtime.literals import create_empty_df

_POSTING_DTYPE = np.dtype([("term", "i4"), ("frequency", "i4")])
_POSTINGS_PER_BATCH = 1 << 21
_BYTES_PER_QUERY_ROW = 64
_MERGE_GROUPS = 256


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 parameters: ``k1`` is scaled by 10 and ``b`` by 100."""

    k1: int = 20
    b: int = 50

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency (IDF), scaled by 1,000."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_factors(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return length normalization factors, scaled so an average-length document gets 100."""
        relative_lengths = lengths.astype(object) * (self.b * n_documents) // n_terms
        return 100 - self.b + relative_lengths.astype(np.int64)

    def saturation(
        self, term_freq: np.ndarray, length_factor: np.ndarray
    ) -> np.ndarray:
        """Return the term frequency saturation factor, scaled by 1,000,000."""
        term_freq = term_freq.astype(np.int64)
        return 1_000_000_000 * term_freq // (1000 * term_freq + self.k1 * length_factor)


@dataclass(frozen=True)
class _Queries:
    """A dictionary-encoded block of queries.

    Query ``i`` has ID ``ids[i]`` and segment ``i`` of ``terms``, which indexes into ``vocabulary``.
    """

    ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "_Queries":
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        words = Words.of(items["text"].combine_chunks())
        terms = words.spellings().dictionary_encode()
        query = ids.indices.to_numpy().astype(np.int64)[segment_ids(words.bounds)]
        pairs = np.unique(query << 32 | terms.indices.to_numpy())
        offsets = (pairs >> 32).searchsorted(np.arange(len(ids.dictionary) + 1))
        return cls(ids.dictionary, terms.dictionary, pairs & 0xFFFFFFFF, offsets)


@dataclass(frozen=True)
class _CorpusStats:
    """The number of documents with any terms, total term count, and IDF of each query term."""

    n_documents: int
    n_terms: int
    weights: np.ndarray


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 1 << 22,
    shard_bytes: int = 1 << 23,
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``item_id, rank, doc_id, score``.

    ``items`` holds the queries as ``item_id, text``. Texts are tokenized in full by
    :mod:`tillstock.llm.words`. A document's score is the sum of IDF times saturation over the
    query's distinct terms. Only positive scores are returned, with ties broken by ascending
    ``doc_id``, nulls last.

    Null or empty queries and documents never match, and an empty input returns no rows. ``docs`` is
    not deduplicated, so duplicate rows are counted and returned separately. Rows with the same
    ``item_id``, including null, are merged into one query. Other columns are ignored.

    Queries are broadcast in blocks of ``block_bytes``, exceeded by at most one query, and each
    block requires one corpus scan. A task indexes ``shard_bytes`` of postings at a time. Neither
    setting affects the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    items = items.select("item_id", text_or_empty().alias("text")).distinct()
    id_ddl = f"item_id {items.schema[0].dataType.simpleString()}"
    results = [create_empty_df(spark, f"{id_ddl}, rank int, doc_id long, score long")]
    with workspace(spark, "search-items") as store:
        items = store(_assign_blocks(items, block_bytes))
        for (block,) in items.select("block").distinct().toLocalIterator():
            queries = _Queries.of(items.where(F.col("block") == block).toArrow())
            results.append(
                _search_block(texts, queries, id_ddl, k, scoring, shard_bytes)
            )
    return reduce(DataFrame.union, results)


def _assign_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    size = F.sum(F.octet_length("text") + _BYTES_PER_QUERY_ROW).alias("size")
    sizes = items.groupBy("item_id").agg(size)
    sizes = with_running_aggregates(sizes, [], ["item_id"], so_far=running_sum("size"))
    blocks = sizes.selectExpr("item_id", f"(so_far - size) div {block_bytes} as block")
    return null_safe_join(items, blocks, ["item_id"], "inner")


def _search_block(
    texts: DataFrame,
    queries: _Queries,
    id_ddl: str,
    k: int,
    scoring: Bm25,
    shard_bytes: int,
) -> DataFrame:
    spark = texts.sparkSession
    queries_bc = spark.sparkContext.broadcast(queries)
    with workspace(spark, "search-postings") as store:
        schema = "doc_id long, length long, postings binary"
        postings = store(map_batches(texts, _find_postings, schema, queries_bc))
        stats_bc = spark.sparkContext.broadcast(
            _compute_corpus_stats(postings, len(queries.vocabulary), scoring)
        )
        schema = f"{id_ddl}, doc_id long, score long"
        candidates = postings.where("length(postings) > 0")
        hits = map_batches(
            candidates,
            _search_shards,
            schema,
            queries_bc,
            stats_bc,
            k,
            scoring,
            shard_bytes,
        )

        # Merge the top k in two stages so that no single task reads every shard's hits for a query.
        hits = hits.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        for keys in (["item_id", "group"], ["item_id"]):
            window = Window.partitionBy(*keys).orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
            hits = hits.withColumn("rank", F.row_number().over(window)).where(
                F.col("rank") <= k
            )
        ranked = stored(hits.select("item_id", "rank", "doc_id", "score"))
    queries_bc.destroy()
    stats_bc.destroy()
    return ranked


def _find_postings(batches: Batches, asked: Broadcast) -> Iterator[dict]:
    """Yield each document's length and its term frequencies for the query vocabulary."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        term = (
            pc.index_in(words.spellings(), asked.value.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        occurrences = (segment_ids(words.bounds) << 32 | term)[term >= 0]
        pairs, term_freq = np.unique(occurrences, return_counts=True)
        postings = np.rec.fromarrays([pairs & 0xFFFFFFFF, term_freq], _POSTING_DTYPE)
        offsets = (pairs >> 32).searchsorted(np.arange(batch.num_rows + 1))
        yield {
            "doc_id": batch["doc_id"],
            "length": np.diff(words.bounds),
            "postings": to_binary(postings, offsets),
        }


def _compute_corpus_stats(
    postings: DataFrame, n_asked: int, scoring: Bm25
) -> _CorpusStats:
    n_documents, n_terms = postings.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    partial_counts = map_batches(
        postings, _count_document_frequencies, "term long, holders long", n_asked
    )
    doc_freqs = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    weights = np.zeros(n_asked, np.int64)
    weights[doc_freqs["term"].to_numpy()] = [
        scoring.weight(doc_freq, n_documents)
        for doc_freq in doc_freqs["holders"].to_pylist()
    ]
    return _CorpusStats(n_documents, n_terms, weights)


def _count_document_frequencies(batches: Batches, n_asked: int) -> Iterator[dict]:
    doc_freqs = np.zeros(n_asked, np.int64)
    for batch in batches:
        postings, _ = from_binary(batch["postings"], _POSTING_DTYPE)
        doc_freqs += np.bincount(postings["term"], minlength=n_asked)
    yield {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}


def _search_shards(
    batches: Batches,
    asked: Broadcast,
    corpus: Broadcast,
    k: int,
    scoring: Bm25,
    shard_bytes: int,
) -> Iterator[dict]:
    queries = asked.value
    min_scores = np.ones(len(queries.ids), np.int64)
    for shard in coalesce_batches(batches, "postings", shard_bytes):
        shard = shard.sort_by("doc_id")
        index = _build_inverted_index(shard, corpus.value, scoring)
        n_postings = reduce_segments(
            np.add, np.diff(index.bounds)[queries.terms], queries.bounds
        )
        for query_slice in slices_by_weight(n_postings, _POSTINGS_PER_BATCH):
            offsets = queries.bounds[query_slice.start : query_slice.stop + 1]
            terms = queries.terms[offsets[0] : offsets[-1]]
            hits = search_top_k(
                index, terms, offsets - offsets[0], k, min_scores[query_slice]
            )
            yield {
                "item_id": queries.ids.take(hits.query + query_slice.start),
                "doc_id": shard["doc_id"].take(hits.document),
                "score": hits.score,
            }


def _build_inverted_index(
    shard: pa.RecordBatch, corpus: _CorpusStats, scoring: Bm25
) -> PostingLists:
    postings, offsets = from_binary(shard["postings"], _POSTING_DTYPE)
    document = segment_ids(offsets)
    term = postings["term"]
    factors = scoring.length_factors(
        shard["length"].to_numpy(), corpus.n_documents, corpus.n_terms
    )
    impact = corpus.weights[term] * scoring.saturation(
        postings["frequency"], factors[document]
    )
    positive = impact > 0
    return PostingLists(
        term[positive], document[positive], impact[positive], len(corpus.weights)
    )
