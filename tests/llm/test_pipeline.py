import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows
from tillstock.llm.queries import read_table
from tillstock.llm.storage import stored


def test_each_stage_removes_only_expected_rows(spark, medium_dir, encode):
    benchmark_text = read_table(spark, medium_dir, "benchmark").first().text
    # The insults are synthetic test data.
    removed_by_stage = {
        "toxicity": [(20, "the idiot and the stupid clown, pathetic worthless trash")],
        "exact_dedup": [
            (1, None),
            EDGE_CASE_ROWS[4],
            (21, generate_text(1, 300).upper()),
        ],
        "near_dedup": [(31, replace_random_words(generate_text(1, 300), 1, 2))],
        "decontamination": [(22, f"{generate_text(2, 300)} {benchmark_text}")],
    }
    rows = [*EDGE_CASE_ROWS, (30, generate_text(1, 300))]
    rows += [
        row for cases in removed_by_stage.values() for row in cases if row not in rows
    ]
    docs = input_df = make_documents(spark, rows)

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = stored(stage(spark, docs, medium_dir))
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert docs.columns == input_df.columns
        assert_rows(docs, "doc_id text", rows)
    n_packed_tokens = (
        pack_stage(spark, docs, medium_dir).selectExpr("sum(length)").first()[0]
    )
    assert n_packed_tokens == sum(len(encode(text)) + 1 for _, text in rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, small_dir, name):
    assert stored(
        dict(corpus_pipeline.STAGES)[name](spark, make_documents(spark, []), small_dir)
    ).isEmpty()


def test_run_packs_most_documents_without_duplicates(spark, small_dir):
    packed_df = corpus_pipeline.run(spark, small_dir).where("piece = 0")
    docs = read_table(spark, small_dir, "documents")
    texts = [row.text for row in docs.join(packed_df, "doc_id").collect()]
    assert docs.count() / 2 < len(texts) == len(set(texts))


def test_run_handles_empty_input(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
