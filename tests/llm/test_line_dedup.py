from fractions import Fraction

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import assert_rows
from tillstock.llm import queries
from tillstock.llm.line_dedup import dedup_lines, find_duplicate_lines

SMALL_BLOCKS = {"ranked_words": 5, "block_postings": 3, "block_items": 2}


def brute_force_duplicate_lines(
    texts: dict[int, str], threshold: Fraction
) -> list[tuple[int, int]]:
    def meets_jaccard_threshold(left: set, right: set) -> bool:
        intersection = len(left & right)
        return (
            intersection * threshold.denominator
            >= (len(left) + len(right) - intersection) * threshold.numerator
        )

    seen, duplicates = [], []
    for doc_id in sorted(texts):
        for line_number, line in enumerate(texts[doc_id].split("\n")):
            if line_words := set(words(line)):
                if any(
                    meets_jaccard_threshold(line_words, seen_words)
                    for seen_words in seen
                ):
                    duplicates.append((doc_id, line_number))
                seen.append(line_words)
    return duplicates


@pytest.mark.parametrize(
    ("threshold", "settings"), [("0.8", {}), ("0.8", SMALL_BLOCKS), ("0.45", {})]
)
def test_duplicate_lines_match_brute_force(spark, threshold, settings):
    def generate_lines(seed: int) -> list[str]:
        return [
            generate_text(seed, 1 + seed % 15, vocabulary=14),
            replace_random_words(generate_text(1, 40), seed, 6 - seed % 6),
            "",
            replace_random_words(generate_text(2, 80 + seed % 25), seed, seed % 11),
            replace_random_words(
                generate_text(3, 500 + 3 * seed), seed, 20 + seed % 20
            ),
            generate_text(1000 + seed, 30),
        ]

    texts = {seed * 37 % 101: "\n".join(generate_lines(seed)) for seed in range(100)}
    actual_df = find_duplicate_lines(
        make_documents(spark, texts.items()), float(threshold), **settings
    )
    assert_rows(
        actual_df,
        "document.doc_id line",
        brute_force_duplicate_lines(texts, Fraction(threshold)),
    )


def test_keeps_first_occurrence_and_threshold_is_inclusive(spark):
    rows = [
        (2, "a b c d e\n\n--\nA b c d e f\nx\n"),
        (1, "d c b a\n--\na b c\n\nd, c, b, a, a"),
    ]
    deduped_rows = dedup_lines(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert list(map(tuple, deduped_rows)) == [
        (1, "d c b a\n--\na b c\n", 5, 1, [4]),
        (2, "\n--\nx\n", 6, 2, [0, 3]),
    ]


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (9, replace_random_words(EDGE_CASE_ROWS[-2][1], 1, 100)),
        (10, "said twice over: one row"),
        (11, "z\n" * 30_000),
    ]
    expected = [
        *[(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
        (9, ""),
        (10, ""),
        (11, "z\n"),
    ]
    assert_rows(
        dedup_lines(make_documents(spark, [*EDGE_CASE_ROWS, *extra_rows])),
        "doc_id text",
        expected,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_common_line_is_kept_in_every_copy_of_first_document(spark, partitions):
    doc_ids = [*range(150, -150, -1), None, None, None]
    rows = [
        (doc_id, f"Read on\nonly{doc_id and doc_id + 1000}\non, read")
        for doc_id in doc_ids
    ]
    deduped_df = dedup_lines(make_documents(spark, rows, partitions))
    assert_rows(
        deduped_df,
        "doc_id n_removed",
        [(doc_id, 1 if doc_id is None else 2) for doc_id in doc_ids],
    )


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()


def test_full_table_matches_brute_force(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual_df = queries.deduplicated_lines(spark, small_dir).selectExpr(
        "doc_id", "explode(removed_lines)"
    )
    assert_rows(actual_df, None, brute_force_duplicate_lines(texts, Fraction(4, 5)))
