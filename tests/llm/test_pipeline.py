"""End-to-end pipeline tests with synthetic low-quality documents, duplicates and benchmark contamination."""

import pytest

import corpus_pipeline
from climasift.frames import create_local_dataframe, with_columns
from climasift.llm.tables import materialize
from tests.llm.made_up import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ITEM = generate_text(5000, 40)
PASSAGE = generate_text(5001, 60)
CLEAN_DOCS = {i: generate_text(i, 100 + 5 * i) for i in range(60)}
LOW_QUALITY_DOCS = {
    i: generate_text(i, 150).replace(" ", "!!! ").upper() for i in range(60, 90)
}
INJECTED_DOCS = {
    100: CLEAN_DOCS[3],
    101: CLEAN_DOCS[59] + " more",
    102: f"{generate_text(102, 100)} {PASSAGE}",
    103: f"{generate_text(103, 100)} {PASSAGE}",
    104: f"{generate_text(104, 100)} {ITEM}",
}


@pytest.fixture
def folder(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def table(spark, rows):
    derived_columns = {
        "source": "string(doc_id % 2)",
        "n_chars": "bigint(length(text))",
    }
    return with_conflicting_columns(
        with_columns(
            create_local_dataframe(spark, rows, "doc_id long, text string"),
            derived_columns,
        )
    )


def test_each_stage_removes_only_expected_content(spark, folder):
    docs = table(
        spark,
        [
            *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
            *make_edge_case_documents(),
        ],
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.where("NOT n_chars <=> length(text)").isEmpty()
        stage_outputs.append(
            dict(
                docs.where("doc_id BETWEEN 0 AND 899")
                .select("doc_id", "text")
                .collect()
            )
        )

    filtered, deduplicated, stripped, decontaminated, mixed = stage_outputs
    assert filtered == CLEAN_DOCS | INJECTED_DOCS
    assert set(filtered) - set(deduplicated) == {100, 101}
    assert stripped == deduplicated | {103: generate_text(103, 100)}
    assert set(stripped) - set(decontaminated) == {104}
    assert mixed
    assert all(
        decontaminated[doc_id].startswith(text) for doc_id, text in mixed.items()
    )


def test_empty_corpus_returns_empty_mix(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
