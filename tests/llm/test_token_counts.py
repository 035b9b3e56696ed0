from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support import assert_rows
from tillstock.llm import queries
from tillstock.llm.token_counts import count_tokens
from tillstock.llm.tokenizer import StretchTokenizer, resolve_tokenizer_path

EDGE_CASE_TEXTS = [
    *[
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|",
        "it's",
        "'LL",
        "Word.",
        "été,",
        "...",
    ],
    *[
        "J\u030c",
        "e\u0301",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "ª",
        "2024",
        "文字",
        "🙂",
        "\x00",
    ],
    *[" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u200b"],
]


@cache
def both_tokenizers(name: str) -> tuple[Tokenizer, StretchTokenizer]:
    definition = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(definition), StretchTokenizer(definition)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_segmented_tokenization_matches_full_text_tokenization(name, texts):
    reference_tokenizer, tokenizer = both_tokenizers(name)
    ids, bounds = tokenizer.ids(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


@pytest.mark.parametrize("broadcast_rows", [2, 1000])
def test_counts_match_reference_tokenizer(
    spark, tokenizer_path, encode, broadcast_rows
):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "".join(EDGE_CASE_TEXTS)),
        (21, " ".join(EDGE_CASE_TEXTS)),
        (22, "a " * 5),
        (23, "a " * 6),
    ]
    counts_df = count_tokens(
        make_documents(spark, rows), tokenizer_path, 5, broadcast_rows
    )
    sizes = [
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text in set(rows)
    ]
    assert_rows(counts_df, None, [(*size, size[2] > 5) for size in sizes])


def test_empty_input_returns_no_counts(spark, tokenizer_path):
    assert count_tokens(make_documents(spark, []), tokenizer_path).isEmpty()


def test_token_counts_query_matches_reference_tokenizer(spark, small_dir, encode):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    expected = [
        (doc.doc_id, len(encode(doc.text)), len(encode(doc.text)) > 2048)
        for doc in docs
    ]
    assert_rows(
        queries.token_counts(spark, small_dir), "doc_id n_tokens over_limit", expected
    )
