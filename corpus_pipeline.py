"""From raw documents to packed training sequences: detoxify, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. All but the last preserve the input schema,
including extra columns with any name. Texts are never truncated, and empty input produces empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.llm import queries, simhash, toxicity
from spindlecast.llm.staging import materialize_parquet
from spindlecast.sources.tables import claim_output_path, load, write_parquet
from spindlecast.sources.workspace import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels table and drop documents that score 0.3 or higher.

    Null and empty texts have no sentences to score and are treated like any non-toxic text. Scores
    depend only on the text, so duplicate rows get the same result and other columns may be null.
    """
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, load(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping only the smallest ID in each SimHash cluster.

    Null and empty texts form one cluster. Rows with the same ID are kept or dropped together, and
    rows with a null ID are always kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions.

    Null is a separate category, and a null or empty text counts as one token. Duplicate rows are
    kept or dropped together.
    """
    wrapped_df = docs.select(
        "doc_id", "text", "source", "lang", F.struct("*").alias("original")
    )
    return queries.mix_documents(wrapped_df).filter("sampled").select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and offset.

    A null or empty text becomes one end token. Duplicate rows and rows with a null ID are all packed.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet on shared storage.

    Empty input produces an empty result.
    """
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "corpus") as staging_dir:
        for _, stage in filter_stages:
            docs = materialize_parquet(stage(spark, docs, sf_dir), staging_dir)
        return materialize_parquet(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="Parquet folder for the layout of the sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    claim_output_path(spark, args.output)
    write_parquet(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
