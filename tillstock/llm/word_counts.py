"""Exact word counts for a corpus, pre-aggregated within tasks and shuffled as packed records."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstock.llm.cells import (
    BUNDLE_SCHEMA,
    group_by_cell,
    choose_cell_count,
    map_cells,
)
from tillstock.llm.ragged import from_binary, to_binary
from tillstock.llm.words import Words
from tillstock.llm.workers import Batches, map_batches, split_batches

KeyFunction = Callable[[Words], np.ndarray]

_PARTIAL_COUNT_DTYPE = np.dtype([("word", "i8"), ("count", "i4")])
_WORDS_PER_PARTIAL_COUNT = 1 << 22

# Estimated number of partial counts per text. Only used to choose the cell count.
_COUNTS_PER_TEXT = 64


def count_words(texts: DataFrame, keys: KeyFunction = Words.hashes) -> DataFrame:
    """Return ``(word, occurrences)`` for the ``text`` column, where ``word`` is the word's key."""
    n_cells = choose_cell_count(texts.count() * _COUNTS_PER_TEXT)
    partials = map_batches(
        texts.select("text"), _partial_counts, BUNDLE_SCHEMA, keys, n_cells
    )
    return map_cells(partials, _sum_counts, "word long, occurrences long")


def _partial_counts(
    batches: Batches, keys: KeyFunction, n_cells: int
) -> Iterator[dict]:
    def count_keys(buffer: list[np.ndarray]) -> dict:
        words, counts = np.unique(
            np.concatenate(buffer).view(np.int64), return_counts=True
        )
        cells, order, offsets = group_by_cell(words, n_cells)
        records = np.rec.fromarrays([words[order], counts[order]], _PARTIAL_COUNT_DTYPE)
        return {"cell": cells, "records": to_binary(records, offsets)}

    buffer = []
    for batch in split_batches(batches):
        buffer.append(keys(Words.of(batch["text"])))
        if sum(map(len, buffer)) >= _WORDS_PER_PARTIAL_COUNT:
            yield count_keys(buffer)
            buffer = []
    if buffer:
        yield count_keys(buffer)


def _sum_counts(batch: pa.RecordBatch) -> dict:
    records, _ = from_binary(batch["records"], _PARTIAL_COUNT_DTYPE)
    codes, words = pd.factorize(records["word"].copy())
    return {
        "word": words,
        "occurrences": np.bincount(codes, records["count"]).astype(np.int64),
    }
