from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, words
from tillstock.llm.documents import keyed_texts
from tillstock.llm.word_counts import count_words
from tillstock.llm.words import Words, words_above_cutoff


def test_returns_one_count_per_word(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, generate_text(doc_id, 300)) for doc_id in range(40)],
    ]
    expected = Counter(word for _, text in rows for word in words(text))
    hashes = Words.of(pa.array(list(expected))).hashes().view(np.int64).tolist()
    actual = count_words(keyed_texts(make_documents(spark, rows, 5))).collect()
    assert sorted(map(tuple, actual)) == sorted(
        zip(hashes, expected.values(), strict=True)
    )


def test_texts_without_words_return_no_counts(spark):
    assert count_words(keyed_texts(make_documents(spark, EDGE_CASE_ROWS[:4]))).isEmpty()


@pytest.mark.parametrize(
    ("limit", "n_kept"),
    [(0, 0), (1, 1), (3, 1), (4, 4), (5, 5), (7, 5), (8, 8), (100, 8)],
)
def test_cutoff_keeps_most_frequent_words_without_splitting_ties(spark, limit, n_kept):
    rows = list(enumerate([2**63 - 1, 900, 900, 900, 2, 1, 1, 1]))
    counts_df = spark.createDataFrame(rows, "word long, occurrences long")
    assert words_above_cutoff(counts_df, limit).to_dict() == dict(rows[:n_kept])


def test_cutoff_returns_no_words_for_empty_counts(spark):
    assert words_above_cutoff(
        spark.range(0).selectExpr("id as word", "id as occurrences"), 5
    ).empty
