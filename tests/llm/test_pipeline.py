import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from furrow.llm import jobs
from furrow.workspace import store
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

PASSAGE, ITEM = prose(1001, 60), prose(1002, 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 80) for doc_id in range(200)}
# Nonsense words stand in for toxic terms.
TOXIC_DOCS = {
    doc_id: prose(doc_id, 80) + " grobnak muckling" for doc_id in range(200, 230)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[2] + " more",
    302: f"{prose(302, 80)} {PASSAGE}",
    303: f"{PASSAGE}\n{prose(303, 80)}",
    304: f"{prose(304, 80)} {ITEM}",
}


def write_tables(spark, output_dir, rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(0, 230, 2)] + [
        (None, 1),
        (1, None),
    ]
    tables = {
        "documents": with_conflicting_columns(docs_df, "score", "key", "cut", "ids"),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), *make_edge_case_rows()],
    )


def test_each_stage_removes_expected_content(spark, data_dir):
    docs_df = jobs.read_table(spark, data_dir, "documents")
    expected_removals = [set(TOXIC_DOCS), {300, 301, 902}, set(), {304}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, expected_removals):
        output_df = store(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, output_df)
        )
        assert input_ids - output_ids == removed_ids
        docs_df = output_df

    texts = {
        row.doc_id: row.text
        for row in docs_df.where(F.col("n_chars") == F.length("text")).collect()
    }
    assert CLEAN_DOCS.items() <= texts.items()
    assert (texts[302], texts[303]) == (
        INJECTED_DOCS[302],
        INJECTED_DOCS[303].removeprefix(PASSAGE),
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(packed_df.collect(), key=str) == sorted(
        corpus_pipeline.pack(spark, docs_df, data_dir).collect(), key=str
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
