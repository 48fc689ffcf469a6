"""Named queries over a folder of corpus tables, configured with production parameters.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url), each as ``<name>.parquet``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.llm import (
    embedding_dedup,
    language_model,
    licenses,
    mixing,
    packing,
    simhash,
    toxicity,
    url_filter,
)
from spindlecast.llm.staging import materialize_parquet
from spindlecast.llm.token_counts import count_tokens
from spindlecast.llm.tokenizing import resolve_tokenizer_path
from spindlecast.llm.topics import classify_topic
from spindlecast.llm.url_filter import Rule
from spindlecast.sources.tables import load

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# DuckDB query that computes each page's verdict from the rules alone.
URL_RULE_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
rests AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest FROM pages),
located AS (
    SELECT page_id, split_part(split_part(rest, '?', 1), '#', 1) AS address,
        translate(split_part(address, '/', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host,
        address[length(host) + 1:] AS path
    FROM rests)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM located p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Sources get equal shares, while rare languages and topics are slightly upweighted.
MIX_TARGETS = {
    "source": mixing.TemperatureTarget(0.0),
    "lang": mixing.TemperatureTarget(0.7),
    "topic": mixing.TemperatureTarget(0.9),
}
MIX_KEEP_SHARE = 0.5

CONTEXT_LIMIT = 2048
END_OF_DOCUMENT_ID = 2


def held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents, using a CRC32 of the id that any tool can reproduce."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 2


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each URL by its longest matching rule, falling back to its path template."""
    return url_filter.classify_urls(
        load(spark, folder, "pages"), URL_RULES, url_filter.spam_label()
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.9 and keep the first of each component."""
    return embedding_dedup.find_near_duplicates(
        load(spark, folder, "embeddings"), threshold=0.9
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    scores = language_model.score_texts(load(spark, folder, "documents"), ~held_out(7))
    scores = scores.withColumn("training", ~F.col("training"))
    return scores.withColumnRenamed("training", "held_out")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        load(spark, folder, "documents"), resolve_tokenizer_path("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, linking pairs within Hamming distance 4."""
    clusters = simhash.near_duplicates(
        load(spark, folder, "documents"), shingle_words=4, radius=4
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def mixed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was selected."""
    feature_cols = {
        "topic": classify_topic(),
        "n_tokens": mixing.count_word_tokens().cast("long"),
    }
    docs = load(spark, folder, "documents").withColumns(feature_cols)
    # Mixing scans its input twice and the report needs no text, so read and split texts only once.
    features = materialize_parquet(docs.select("doc_id", *MIX_TARGETS, "n_tokens"))
    return mixing.sample_mixture(
        features, MIX_TARGETS, MIX_KEEP_SHARE, tokens=F.col("n_tokens")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all document pieces into 1024-token sequences."""
    return pack_documents(load(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out from training."""
    docs = load(spark, folder, "documents")
    return toxicity.score(
        docs, train_toxicity_model(docs, load(spark, folder, "labels"))
    ).select(
        "doc_id",
        held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "worst_sentence_score",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses that each document declares."""
    return licenses.scan_licenses(load(spark, folder, "documents"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on three quarters of the labels, holding out the rest for evaluation."""
    return toxicity.train(docs, labels.filter(~held_out(4)))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Sample documents by raking to the production targets, deriving topics from keywords."""
    return mixing.sample_mixture(
        docs, MIX_TARGETS, MIX_KEEP_SHARE, derived={"topic": classify_topic()}
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with their checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
