"""Test the corpus pipeline stage by stage and end to end."""

import pytest

import corpus_pipeline
from hazeline.llm import bpe, jobs
from hazeline.llm.vocabularies import vocabulary_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    perturb_text,
    generate_text,
    sort_canonically,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")
LEAKED_BENCHMARK_TEXT = generate_text("benchmark", 30)


@pytest.fixture
def corpus(frame, tmp_path):
    """Return a function that writes the input tables, labelling uppercase texts as low quality."""

    def write_corpus(rows):
        docs_df = frame(rows, "doc_id long, text string")
        metadata_exprs = (
            "'xx' AS lang",
            "string(NULL) AS source",
            "bigint(length(text)) AS n_chars",
        )
        labels = [
            (doc_id, int(not text.isupper()), 0)
            for doc_id, text in rows
            if text and doc_id in range(100)
        ]
        tables = {
            "documents": docs_df.selectExpr("*", *metadata_exprs),
            "labels": frame(labels, "doc_id long, quality int, toxic int"),
            "benchmark": frame(
                [(1, LEAKED_BENCHMARK_TEXT)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, corpus, work_dir
):
    clean = {n: generate_text(n, 150) for n in range(120) if n % 6}
    low_quality = {n: generate_text(n, 150).upper() for n in range(0, 120, 6)}
    duplicates = {200: clean[1], 201: perturb_text(clean[2], 0, 1)}
    contaminated = {202: f"{generate_text(202, 100)} {LEAKED_BENCHMARK_TEXT}"}
    # Dummy password, not a real credential.
    with_secret = {203: f"{generate_text(203, 150)} password=0a1b2c3d4e5f6a7b8c"}
    data_dir = corpus(
        [*(clean | low_quality | duplicates | contaminated | with_secret).items()]
    )
    tokens_df = corpus_pipeline.run(spark, data_dir, work_dir)

    input_df = jobs.read(spark, data_dir, "documents")
    for (stage_name, _), expected_dropped in zip(
        corpus_pipeline.STAGES, [low_quality, duplicates, contaminated, {}]
    ):
        output_df = spark.read.parquet(f"{work_dir}/{stage_name}")
        assert output_df.dtypes == input_df.dtypes
        dropped_rows = input_df.join(output_df, "doc_id", "anti").collect()
        assert {row.doc_id for row in dropped_rows} == set(expected_dropped)
        input_df = output_df
    assert input_df.filter("n_chars != length(text)").isEmpty()
    assert tokens_df.filter("NOT round_trips").isEmpty()
    decoded_df = bpe.decode(tokens_df, vocabulary_path(jobs.BPE_RANKS))
    assert dict(decoded_df.collect()) == {
        **clean,
        203: f"{generate_text(203, 150)} [SECRET]",
    }


def test_pipeline_preserves_edge_case_rows_and_removes_exact_duplicates(spark, corpus):
    tokens_df = corpus_pipeline.run(spark, corpus(EDGE_CASE_ROWS))
    decoded_rows = bpe.decode(tokens_df, vocabulary_path(jobs.BPE_RANKS)).collect()
    assert sort_canonically(decoded_rows) == sort_canonically(
        (doc_id, text or "") for doc_id, text in set(EDGE_CASE_ROWS)
    )


def test_empty_corpus_returns_no_tokens(spark, corpus):
    tokens_df = corpus_pipeline.run(spark, corpus([]))
    assert (
        tokens_df.columns == ["doc_id", "n_tokens", "token_ids", "round_trips"]
        and tokens_df.isEmpty()
    )
