import re
from hashlib import sha256

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, words
from tests.support import assert_matches_sql, assert_rows
from tillstock.llm import queries, sql
from tillstock.llm.decontamination import drop_contaminated, find_contamination
from tillstock.runtime.literals import create_literal_df

BENCHMARK_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def brute_force_contamination(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(doc_words) if item_words else 0):
            if tuple(doc_words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        ",".join(map(str, sorted(matched_ids - {None}))),
        bool(hit_positions),
    )


@pytest.mark.parametrize("broadcast_shingles", [0, 1000])
def test_contamination_matches_brute_force(spark, broadcast_shingles):
    # A vocabulary of two or three words yields repeated, overlapping n-grams and many near matches.
    items = [
        (item_id, generate_text(item_id, 4 + item_id, vocabulary=3))
        for item_id in range(12)
    ]
    items += [
        (20, BENCHMARK_TEXT),
        (20, BENCHMARK_TEXT),
        (21, BENCHMARK_TEXT.upper()),
        (None, "no id"),
        (22, None),
        (23, "?"),
    ]
    items += [(24, "Ünïcödé"), (25, "ünïcödé"), (26, "said twice")]
    rows = [
        *EDGE_CASE_ROWS,
        *[(100 + n, generate_text(100 + n, 3 * n, vocabulary=4)) for n in range(40)],
    ]
    rows += [
        (200, BENCHMARK_TEXT.replace(" ", "_\n")),
        (201, BENCHMARK_TEXT[:44]),
        (202, BENCHMARK_TEXT[:48]),
        (203, f"x{BENCHMARK_TEXT}x"),
    ]

    report_df = find_contamination(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        10,
        broadcast_shingles,
    )
    actual_df = report_df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert_rows(
        actual_df,
        None,
        [
            (doc_id, *brute_force_contamination(text, items))
            for doc_id, text in set(rows)
        ],
    )


def test_merges_overlapping_and_adjacent_spans(spark):
    docs = make_documents(
        spark, [(1, f"a {BENCHMARK_TEXT} {BENCHMARK_TEXT} b c {BENCHMARK_TEXT[:48]}")]
    )
    row = find_contamination(docs, make_benchmark(spark, [(1, BENCHMARK_TEXT)])).first()
    assert (list(map(tuple, row.spans)), row.n_hit) == ([(1, 25), (27, 37)], 34)


def test_filter_keeps_clean_rows_without_python_udfs_or_cross_joins(
    spark, written_plans
):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (None, BENCHMARK_TEXT), (6, BENCHMARK_TEXT)]
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark, [(1, BENCHMARK_TEXT)]))
    assert clean_df.columns == docs.columns
    assert_rows(clean_df, "doc_id text", EDGE_CASE_ROWS)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_handles_empty_input(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, BENCHMARK_TEXT)])
    ).isEmpty()
    report_df = find_contamination(
        make_documents(spark, [(1, BENCHMARK_TEXT)]), make_benchmark(spark, [])
    )
    assert_rows(report_df, "n_words n_hit contaminated", [(12, 0, False)])


def test_digest_sorts_item_ids_lexicographically(spark, tmp_path):
    make_documents(spark, [(1, BENCHMARK_TEXT), (2, "clean")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_benchmark(spark, [(9, BENCHMARK_TEXT), (10, BENCHMARK_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    expected = [(1, sha256(b"10,9").hexdigest()), (2, sha256().hexdigest())]
    assert_rows(
        queries.benchmark_overlap(spark, str(tmp_path)), "doc_id items_sha256", expected
    )


def test_full_table_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, small_dir), small_dir, sql.BENCHMARK_OVERLAP
    )
