import pytest

import corpus_pipeline
from spindlecast.llm import queries, simhash
from spindlecast.llm.staging import materialize_parquet
from spindlecast.sources.tables import load, table_path
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def collect_doc_ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_transforms_previous_stage_output(spark, fleet):
    stage_dfs = [load(spark, fleet, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_parquet(stage(spark, stage_dfs[-1], fleet)))
    raw_df, clean_df, deduped_df, mixed_df, packed_df = stage_dfs
    assert raw_df.dtypes == clean_df.dtypes == deduped_df.dtypes == mixed_df.dtypes
    assert (
        collect_doc_ids(raw_df)
        > collect_doc_ids(clean_df)
        > collect_doc_ids(deduped_df)
        > collect_doc_ids(mixed_df)
        == collect_doc_ids(packed_df)
    )
    assert collect_doc_ids(clean_df) == collect_doc_ids(
        queries.toxicity_scores(spark, fleet).filter("predicted = 0")
    )
    assert collect_doc_ids(deduped_df) == {
        r.component_id for r in simhash.near_duplicates(clean_df).collect()
    }
    assert mixed_df.exceptAll(raw_df).isEmpty()
    assert sorted(corpus_pipeline.run(spark, fleet).collect()) == sorted(
        packed_df.collect()
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_every_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, is_empty):
    texts = (
        []
        if is_empty
        else [
            *make_edge_case_texts(),
            *(generate_text(seed, 80) for seed in range(20)),
            "x",
            "y",
        ]
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts, texts and [*range(len(texts) - 2), 3, None])
    )
    spark.range(9).selectExpr("id AS doc_id", "nullif(0, id) AS toxic").write.parquet(
        table_path(str(tmp_path), "labels")
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_parquet(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.isEmpty() == is_empty
