"""Run every named query against stored tables of edge cases. All rows are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spindlecast.llm import queries
from spindlecast.sources.tables import load, table_path
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, documents, generate_text

IDS = [-(2**63), 2**63 - 1, -1, 0, 7, 7, 7, None, None, 11, 12, 13]

QUERY_INPUT_TABLES = {
    queries.url_verdicts: "pages",
    queries.embedding_duplicates: "embeddings",
    queries.language_model_scores: "documents",
    queries.token_counts: "documents",
    queries.simhash_duplicates: "documents",
    queries.mixed_sample: "documents",
    queries.packed_pieces: "documents",
    queries.toxicity_scores: "documents",
    queries.license_report: "documents",
}


def with_edge_case_columns(df):
    """Add nested columns and column names that collide only case-insensitively."""
    names = [
        *CONFLICTING_COLUMN_NAMES,
        "n_tokens",
        "keep_probability",
        "held_out",
        "_salt",
        "row",
    ]
    extra_columns = [name.upper() for name in names if name not in df.columns]
    return df.select(
        "*",
        *(F.create_map(F.lit("k"), F.lit(1)).alias(name) for name in extra_columns),
        F.expr("named_struct('text', 'inner', 'at', TIMESTAMP '2020-01-01')").alias(
            "origin"
        ),
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    duplicate = generate_text(1, 200)
    long_token = "語x" * 150_000
    texts = [
        duplicate,
        duplicate,
        long_token,
        "." * 9000,
        "a",
        "a",
        "b",
        None,
        "",
        "\n" * 9000,
        "\0",
        "?",
    ]
    # These bytes are deliberately invalid UTF-8.
    corrupt_text = F.expr(
        "if(doc_id = 13, CAST(X'41C2202E20E280FF20F09F' AS string), text)"
    )
    urls = [
        None,
        "",
        "://",
        "x://a/",
        "x://a/",
        "x://a/",
        "x://./",
        "x://org//",
        *"abcd",
    ]
    vectors = [[1.0, 2.0]] * 6 + [None, [], [None], [0.0], [3.0] * 4000, [-1.0, -2.0]]
    tables = {
        "documents": documents(spark, texts, IDS).withColumn("text", corrupt_text),
        "pages": spark.createDataFrame(zip(IDS, urls), "page_id long, url string"),
        "labels": spark.createDataFrame(
            zip(IDS, [0, 0, None] * 4), "doc_id long, toxic int"
        ),
        "embeddings": spark.createDataFrame(
            zip(IDS, vectors), "vec_id long, embedding array<float>"
        ),
    }
    path = str(tmp_path_factory.mktemp("awkward"))
    for name, df in tables.items():
        with_edge_case_columns(df).write.parquet(table_path(path, name))
    return path


@pytest.mark.parametrize("query", QUERY_INPUT_TABLES, ids=lambda query: query.__name__)
def test_returns_one_result_per_input_row(spark, folder, query):
    rows = query(spark, folder).collect()
    result_counts = Counter(row[0] for row in rows if not row.asDict().get("piece"))
    input_df = load(spark, folder, QUERY_INPUT_TABLES[query])
    assert result_counts == Counter(
        row[0] for row in input_df.select(input_df.columns[0]).collect()
    )


def test_pipeline_keeps_lowest_id_for_duplicates_with_extreme_ids(spark, folder):
    deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, load(spark, folder, "documents"), folder
    )
    deduped_ids = {row.doc_id for row in deduped_df.select("doc_id").collect()}
    assert IDS[0] in deduped_ids and IDS[1] not in deduped_ids
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert packed_ids and packed_ids <= deduped_ids
