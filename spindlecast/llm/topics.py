"""Coarse keyword-based topic classification for documents without a topic label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TOPIC = "general"

# Lowercase keywords for each topic.
KEYWORDS = {
    "commerce": ("buy", "price", "discount", "shipping", "checkout", "subscribe"),
    "contact": ("contact", "email", "phone", "address", "www", "com"),
    "legal": (
        "license",
        "licensed",
        "copyright",
        "rights",
        "warranty",
        "liability",
        "privacy",
    ),
    "science": (
        "theorem",
        "experiment",
        "hypothesis",
        "molecule",
        "equation",
        "species",
    ),
    "software": (
        "api",
        "token",
        "password",
        "server",
        "database",
        "compiler",
        "install",
    ),
}


def extract_lowercase_words(text: Column | str) -> Column:
    """Extract lowercased runs of letters and digits. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def classify_topic(
    text: Column | str = "text", keywords: Mapping[str, Sequence[str]] = KEYWORDS
) -> Column:
    """Return the topic with the most distinct keyword matches in the full text.

    Falls back to ``DEFAULT_TOPIC`` if nothing matches. Ties go to the topic whose name sorts first.
    """

    def select_best_topic(matched_keywords: Column) -> Column:
        def make_sort_key(hits: Column, topic: str) -> Column:
            return F.struct(
                (-hits).cast("double").alias("order"), F.lit(topic).alias("name")
            )

        sort_keys = (
            make_sort_key(
                F.size(F.array_intersect(matched_keywords, F.lit(list(words)))), topic
            )
            for topic, words in keywords.items()
        )
        return F.least(make_sort_key(F.lit(0.5), DEFAULT_TOPIC), *sort_keys)["name"]

    all_keywords = F.lit(
        sorted({word for words in keywords.values() for word in words})
    )
    # The one-element array makes Spark split the text once, not once per topic.
    return F.transform(
        F.array(F.array_intersect(extract_lowercase_words(text), all_keywords)),
        select_best_topic,
    )[0]
