"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from unittest.mock import patch

import pytest

import corpus_pipeline
from blotter.workspace import create_local_dataframe
from tests.llm.support import sort_by_repr, corpus, make_edge_case_rows, generate_text
from tests.support import collect_dicts, simulate_executor_loss

LEAK = generate_text("leak", 15)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 60 + 3 * doc_id) for doc_id in range(40)}
# Deliberately corrupted texts.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 3 * doc_id - 60).replace(" ", " $$$ ").upper()
    for doc_id in range(40, 80)
}
INJECTED_DOCS = {
    100: CLEAN_DOCS[3],
    101: CLEAN_DOCS[30].replace(" ", "\n", 1).capitalize(),
    102: f"{generate_text(102, 50)} {PASSAGE}",
    103: f"{PASSAGE} {generate_text(103, 50)}",
    104: f"{generate_text(104, 50)} {LEAK} {generate_text(-104, 50)}",
    105: PASSAGE,
}


def write_corpus(spark, data_dir, rows):
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(0, 80, 2)]
    corpus(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_local_dataframe(
        spark, [(0, LEAK)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the pipeline, simulating executor loss after every table write, and return each stage's output rows."""
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [
            *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
            *make_edge_case_rows(),
        ],
    )
    writer_cls = type(spark.range(0).write)
    stage_dfs = {}
    original_write = writer_cls.parquet
    original_materialize = corpus_pipeline.materialize

    def write_with_executor_loss(*args):
        original_write(*args)
        simulate_executor_loss(spark)

    def capture_stage(df, name):
        return stage_dfs.setdefault(name, original_materialize(df, name))

    with patch.object(writer_cls, "parquet", write_with_executor_loss), patch.object(
        corpus_pipeline, "materialize", capture_stage
    ):
        corpus_pipeline.run(spark, data_dir)
    return [collect_dicts(stage_dfs[name]) for name, _ in corpus_pipeline.STAGES]


def test_each_stage_drops_only_expected_documents(outputs):
    stage_ids = [
        set(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS),
        *({row["doc_id"] for row in rows} & set(range(900)) for rows in outputs),
    ]
    assert [before - after for before, after in zip(stage_ids, stage_ids[1:])] == [
        set(LOW_QUALITY_DOCS),
        {100, 101},
        {105},
        {104},
        set(),
    ]


def test_removes_duplicate_passage_from_later_document_only(outputs):
    decoded = {row["doc_id"]: row["decoded"] for row in outputs[-1]}
    assert (
        CLEAN_DOCS | {102: INJECTED_DOCS[102], 103: generate_text(103, 50)}
    ).items() <= decoded.items()
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[2])


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, outputs):
    assert all(list(rows[0]) == corpus(spark, []).columns for rows in outputs[:-1])
    edge_case_ids = [
        row["doc_id"]
        for row in outputs[-1]
        if row["doc_id"] in (900, 901, 902, 906, 907, None)
    ]
    assert sort_by_repr(edge_case_ids) == [906, 907, 907, None]


def test_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (tokens_df.columns, tokens_df.count()) == (
        ["doc_id", "n_tokens", "token_ids", "decoded"],
        0,
    )
