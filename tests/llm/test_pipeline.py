"""End-to-end tests for the corpus pipeline. All documents and credentials are synthetic."""

import pytest

import corpus_pipeline
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.texts import DOCUMENT_SCHEMA, random_text


def text(n_words, seed):
    return random_text(n_words, seed, "aeknst")


def write_inputs(folder, rows):
    docs = make_df(DOCUMENT_SCHEMA, *rows).selectExpr(
        "*", "0 AS score", "0 AS key", "0 AS ids"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df("item_id long, text string", (0, text(30, 999)), (1, None)).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return docs


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    docs = write_inputs(tmp_path, [])
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert not any(result.collect() for result in results)


EDGE_CASE_ROWS = {
    "null": (0, None, None, None, None),
    "empty": (1, "", "north", "web", 0),
    "unnamed": (None, text(200, 2), None, None, None),
    "long": (3, text(30_000, 3), "north", "web", 1),
    "twin": (4, text(200, 4), "north", "web", 2),
}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", ["unnamed", "long", "twin", "twin"]),
        ("ngram_jaccard_join", [*EDGE_CASE_ROWS]),
        ("benchmark_decontamination", [*EDGE_CASE_ROWS, "twin"]),
        ("secret_scan", [*EDGE_CASE_ROWS, "twin"]),
    ],
)
def test_stage_retains_expected_edge_case_rows(spark, tmp_path, name, kept):
    docs = write_inputs(tmp_path, [*EDGE_CASE_ROWS.values(), EDGE_CASE_ROWS["twin"]])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert result.dtypes == docs.dtypes
    assert collect_sorted(result) == sort_rows(
        (*EDGE_CASE_ROWS[label], 0, 0, 0) for label in kept
    )


def test_tokenize_retains_all_edge_case_rows(spark, tmp_path):
    docs = write_inputs(tmp_path, [*EDGE_CASE_ROWS.values(), EDGE_CASE_ROWS["twin"]])
    result = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    assert collect_sorted(result.filter("round_trip"), "doc_id") == collect_sorted(
        docs, "doc_id"
    )
    assert collect_sorted(result.filter("n_tokens = 0"), "doc_id", "ids") == [
        (0, None),
        (1, []),
    ]


def test_language_filter_retains_texts_with_letters_in_unlabelled_corpus(
    spark, tmp_path
):
    docs = write_inputs(
        tmp_path,
        [
            (i, body, None, None, None)
            for i, body in enumerate([text(50, 0), "12 ?!", None])
        ],
    )
    assert collect_sorted(
        corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)), "doc_id"
    ) == [(0,)]
