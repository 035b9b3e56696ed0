"""Remove duplicate and near-duplicate lines using an exact set-similarity join."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm import prefix_filter, tiles
from tillstock.llm.documents import DOCUMENT_KEY_TYPE, keyed_texts, with_texts
from tillstock.llm.ragged import offsets_from_sizes, segment_ids, to_binary, to_lists
from tillstock.llm.storage import Store, stored, workspace
from tillstock.llm.word_counts import count_words
from tillstock.llm.words import SET_DIGEST_TYPE, Words, set_digests, words_above_cutoff
from tillstock.llm.workers import Batches, map_batches, split_batches

THRESHOLD = 0.8
RANKED_WORDS = 1 << 19

_BATCH_BYTES = 1 << 23
_LINE_KEY_TYPE = f"struct<document: {DOCUMENT_KEY_TYPE}, line: int>"
_LINE_SCHEMA = f"place {_LINE_KEY_TYPE}, digest {SET_DIGEST_TYPE}, is_copy boolean, {prefix_filter.SKETCH_SCHEMA}"
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_lines int, n_removed int, removed_lines array<int>"
)


def dedup_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Remove the lines reported by :func:`find_duplicate_lines` from each row of ``docs``.

    Returns ``doc_id, text, n_lines, n_removed, removed_lines``, where ``removed_lines`` holds
    zero-based line numbers. Null text is returned as empty, and empty text counts as one blank
    line. Duplicate rows are treated as one document and each receives the same result; see
    :mod:`tillstock.llm.documents`.
    """
    duplicates = find_duplicate_lines(docs, threshold).groupBy("document")
    duplicates = duplicates.agg(F.sort_array(F.collect_set("line")).alias("removed"))
    joined = keyed_texts(docs).join(duplicates.hint("shuffle_hash"), "document", "left")
    joined = joined.selectExpr(
        "document.doc_id", "text", "nvl(removed, array()) as removed"
    )
    return map_batches(joined, _remove_lines, _CLEANED_SCHEMA)


def _remove_lines(batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches):
        lines = pc.split_pattern(batch["text"].cast(pa.string()), "\n")
        offsets = lines.offsets.to_numpy()
        n_removed = batch["removed"].value_lengths().to_numpy()
        keep_mask = np.ones(offsets[-1], bool)
        keep_mask[
            np.repeat(offsets[:-1], n_removed) + batch["removed"].flatten().to_numpy()
        ] = False
        remaining = to_lists(
            lines.values.filter(keep_mask), offsets - offsets_from_sizes(n_removed)
        )
        yield {
            "doc_id": batch["doc_id"],
            "text": pc.binary_join(remaining, "\n"),
            "n_lines": np.diff(offsets),
            "n_removed": n_removed,
            "removed_lines": batch["removed"],
        }


def find_duplicate_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    ranked_words: int = RANKED_WORDS,
    block_postings: int = prefix_filter.BLOCK_POSTINGS,
    block_items: int = tiles.BLOCK_ITEMS,
) -> DataFrame:
    """Return ``document, line`` for each line that matches an earlier line.

    Lines are newline-delimited and ordered by document, then line number. Two lines match if their
    word sets have a Jaccard similarity of at least ``threshold``. The earlier line may itself be a
    duplicate. Lines with no words never match.

    Words are ordered by corpus frequency. Counts are broadcast for at most the ``ranked_words``
    most frequent words, and all others tie for rarest. This setting and the two block sizes affect
    performance only, not the result.
    """
    spark = docs.sparkSession
    exact_threshold = tiles.exact_threshold(threshold)
    with workspace(spark, "line-dedup") as store:
        texts = keyed_texts(docs)
        frequent_words = words_above_cutoff(store(count_words(texts)), ranked_words)
        counts_bc = spark.sparkContext.broadcast(frequent_words)
        lines = store(
            _mark_exact_duplicates(
                map_batches(
                    texts, _sketch_lines, _LINE_SCHEMA, counts_bc, exact_threshold
                )
            )
        )

        # Only the first occurrence of each word set goes into the similarity join.
        unique_lines = lines.where("not is_copy")
        candidates = prefix_filter.find_candidate_postings(
            unique_lines, exact_threshold, store, block_postings
        )
        postings = unique_lines.join(candidates.hint("shuffle_hash"), "item")
        postings = store(
            postings.selectExpr("token as bucket", "place as item", "size")
        )
        near_duplicates = _find_near_duplicates(
            postings, docs, exact_threshold, block_items, store
        )

        exact_duplicates = lines.where("is_copy").select("place.*")
        return stored(
            exact_duplicates.union(near_duplicates.select("item.*")).distinct()
        )


def _mark_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Set ``is_copy`` on each line that has the same word set as an earlier line.

    Duplicates already flagged within their batch are salted to avoid skew, so even a very common
    line has at most one row per batch in its window partition.
    """
    salt = F.expr("if(is_copy, xxhash64(place), 0)")
    window = Window.partitionBy("digest.high", "digest.low", salt).orderBy("place")
    is_duplicate = F.col("is_copy") | (F.rank().over(window) > 1)
    return lines.withColumns(
        {"is_copy": is_duplicate, "item": F.col("digest.high")}
    ).drop("digest")


def _find_near_duplicates(
    postings: DataFrame,
    docs: DataFrame,
    threshold: Fraction,
    block_items: int,
    store: Store,
) -> DataFrame:
    """Return each candidate ``item`` whose full word set matches that of an earlier candidate."""
    members = store(tiles.group_by_leader(postings, block_items))
    candidate_lines = members.groupBy("item.document").agg(
        F.collect_set("item.line").alias("numbers")
    )
    texts = (
        with_texts(candidate_lines, docs)
        .select("document", "numbers", F.split("text", "\n").alias("lines"))
        .select("document", "lines", F.explode("numbers").alias("line"))
        .selectExpr("struct(document, line) as item", "lines[line] as text")
    )
    word_sets = store(
        map_batches(
            texts.distinct(), _word_sets, f"item {_LINE_KEY_TYPE}, elements binary"
        )
    )

    def find_matches(tiled: DataFrame) -> DataFrame:
        return store(
            tiles.link_in_tiles(tiled, word_sets, threshold, _first_match_index)
            .select("item")
            .distinct()
        )

    matched = find_matches(tiles.leader_tiles(members))
    residual = tiles.residual_candidates(members, word_sets, threshold)
    if residual is None:
        return matched
    residual = residual.join(matched.withColumn("open", F.lit(False)), "item", "left")
    residual = store(residual.fillna(True, "open"))
    if residual.where("open").isEmpty():
        return matched
    return matched.union(find_matches(tiles.remaining_tiles(residual, block_items)))


def _first_match_index(similar: np.ndarray) -> np.ndarray:
    return similar.argmax(axis=1)


def _distinct_pairs(
    line_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (line ID, word code) pairs in sorted order."""
    pairs = np.sort(line_ids << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sketch_lines(
    batches: Batches, counts: Broadcast, threshold: Fraction
) -> Iterator[dict]:
    """Sketch lines with words, deduplicating by line key and flagging exact duplicates per batch."""
    for batch in split_batches(batches, limit=_BATCH_BYTES):
        ranked = batch.append_column(
            "rank", pa.array(_document_ranks(batch["document"]))
        )
        slices = _sketch_slices(ranked, counts.value, threshold)
        lines = pa.concat_batches([*map(pa.record_batch, slices)])
        high, low = (half.to_numpy() for half in lines["digest"].flatten())
        _, order = np.unique(lines["rank"].to_numpy(), return_index=True)
        is_duplicate = pd.DataFrame(
            {"high": high[order], "low": low[order]}
        ).duplicated()
        lines = lines.drop_columns("rank").take(order)
        yield {
            "is_copy": is_duplicate.to_numpy(),
            **{name: lines[name] for name in lines.column_names},
        }


def _document_ranks(documents: pa.StructArray) -> np.ndarray:
    """Return the dense rank of each document key, following Spark's sort order."""
    ids, text_keys = documents.flatten()
    keys = np.column_stack([ids.is_valid(), ids.fill_null(0), text_keys])
    return np.unique(keys, axis=0, return_inverse=True)[1].ravel()


def _sketch_slices(
    docs: pa.RecordBatch, counts: pd.Series, threshold: Fraction
) -> Iterator[dict]:
    vocabulary = counts.index
    frequencies = np.r_[counts.to_numpy(), 0]
    for batch in split_batches([docs]):
        words = Words.of(batch["text"])
        codes, unique_hashes = pd.factorize(words.hashes())
        rarest_first = np.lexsort(
            (unique_hashes, frequencies[vocabulary.get_indexer(unique_hashes)])
        )
        rank = np.empty_like(rarest_first)
        rank[rarest_first] = np.arange(len(rank))

        line_ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        word_to_line = segment_ids(np.r_[0, words.start.searchsorted(line_ends)])
        line_ids, word_ranks = _distinct_pairs(word_to_line, rank[codes])
        offsets = np.r_[np.flatnonzero(np.diff(line_ids, prepend=-1)), len(line_ids)]
        elements = unique_hashes[rarest_first][word_ranks]
        line = line_ids[offsets[:-1]]

        first_lines = line_ends.searchsorted(words.origins)
        row = first_lines.searchsorted(line, "right") - 1
        line_key = [
            batch["document"].take(row),
            (line - first_lines[row]).astype(np.int32),
        ]
        yield {
            "place": pa.StructArray.from_arrays(line_key, ["document", "line"]),
            "rank": batch["rank"].to_numpy()[row] << 32 | line_key[1],
            "digest": set_digests(elements, offsets),
            **prefix_filter.build_sketches(elements, offsets, threshold),
        }


def _word_sets(batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        codes, unique_hashes = pd.factorize(words.hashes())
        line_ids, word_codes = _distinct_pairs(segment_ids(words.bounds), codes)
        offsets = line_ids.searchsorted(np.arange(batch.num_rows + 1))
        yield {
            "item": batch["item"],
            "elements": to_binary(unique_hashes[word_codes], offsets),
        }
