"""Tests for the named corpus queries on stored tables and the pipeline on synthetic cases."""

from collections import Counter
from zlib import crc32

import duckdb
import pytest
from corpora import EDGE_CASE_TEXTS, SCHEMA, replace_random_words, random_text
from support import assert_same_rows, column, records

import corpus_pipeline
from claimscope.llm import queries, statements
from claimscope.session import run_concurrently
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import table_path

LEADING_COLUMNS = {
    queries.language_model_scores: "held_out n_tokens n_known train_tokens base_score score",
    queries.predicted_languages: "held_out lang_pred score",
    queries.repeated_substrings: "n_bytes n_removed n_spans kept_sha256",
    queries.personal_data: "n_email n_ip n_card n_phone base_sha256 spans",
    queries.repetition_verdicts: (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    ),
    queries.quality_scores: "held_out score predicted",
    queries.source_mix: "size source_size target taken",
}


@pytest.fixture(scope="module")
def results(spark, small_dir):
    jobs = [
        lambda query=query: materialize(query(spark, small_dir))
        for query in LEADING_COLUMNS
    ]
    return dict(zip(LEADING_COLUMNS, run_concurrently(spark, *jobs)))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_leaks, statements.BENCHMARK_LEAKS_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["benchmark_leaks", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(small_dir, name)}'")
    assert_same_rows(
        query(spark, small_dir).toArrow(), conn.sql(statement).to_arrow_table()
    )


def test_queries_return_expected_columns_for_every_document(spark, small_dir, results):
    doc_ids = column(queries.read_corpus_table(spark, small_dir), "doc_id", "doc_id")
    for query, column_names in LEADING_COLUMNS.items():
        assert " ".join(results[query].columns).startswith(f"doc_id {column_names}")
        assert column(results[query], "doc_id", "doc_id") == doc_ids
    packed_ids = column(queries.packed_sequences(spark, small_dir), "doc_ids")
    assert {doc_id for sequence in packed_ids for doc_id in sequence} == set(doc_ids)


def test_models_generalize_to_held_out_documents(spark, small_dir, results):
    for query, table_name, match_expr in [
        (queries.predicted_languages, "documents", "lang = lang_pred"),
        (queries.quality_scores, "labels", "quality = predicted"),
    ]:
        labeled_df = results[query].join(
            queries.read_corpus_table(spark, small_dir, table_name), "doc_id"
        )
        assert (
            labeled_df.filter("held_out")
            .selectExpr(f"avg(int({match_expr}))")
            .first()[0]
            > 0.9
        )
    for row in records(results[queries.language_model_scores]):
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 10 == 0)
        assert row["held_out"] or row["base_score"] < row["score"] < 0


def test_each_pipeline_stage_takes_effect_and_keeps_clean_documents(
    spark, documents, small_dir
):
    benchmark_text = (
        queries.read_corpus_table(spark, small_dir, "benchmark").first().text
    )
    clean = [random_text(seed, 120) for seed in range(40)] + [
        random_text(40, 20_000, vocabulary=10**6)
    ]
    texts = [
        *clean,
        f"{random_text(41, 90)} {benchmark_text}",
        clean[0],
        replace_random_words(clean[1], 1, 1),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        {"doc_id": i, "text": text, "source": [None, "web"][i % 2]}
        for i, text in enumerate(texts)
    ]
    docs = documents([*rows, rows[2]], f"{SCHEMA}, kept int, row int, size int")
    schema, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.dtypes == schema
        ids_by_stage.append(column(docs, "doc_id", "doc_id"))
    assert ids_by_stage[:3] == [
        sorted([*range(44), 2]),
        list(range(42)),
        list(range(41)),
    ]
    assert max(Counter(ids_by_stage[3]).values()) == 2

    packed = corpus_pipeline.token_packing(spark, docs, small_dir).collect()
    packed_ids = [
        doc_id
        for row in packed
        for doc_id, offset in zip(row.doc_ids, row.doc_offsets)
        if offset == 0
    ]
    assert sorted(packed_ids) == ids_by_stage[3]


def test_pipeline_handles_empty_tables(spark, documents, table, tmp_path):
    documents([]).write.parquet(table_path(str(tmp_path), "documents"))
    table("item_id long, text string", []).write.parquet(
        table_path(str(tmp_path), "benchmark")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
