"""Detect license notices anywhere in a text, using only Spark SQL expressions.

1. Split each text into overlapping windows of word shingles, and MinHash each window.
2. Join the windows to the templates on LSH band keys. The number of bands is chosen so that a
   notice that would pass step 3 becomes a candidate with at least the requested probability.
3. Verify each candidate by computing exact containment: the fraction of the template's shingles
   that occur in the passage around the window.

Only the few passages around candidate windows are shuffled, never the full texts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.llm.license_templates import Template, get_standard_templates
from spindlecast.llm.staging import materialize_parquet
from spindlecast.llm.topics import extract_lowercase_words
from spindlecast.operators.skew import MAX_BROADCAST_BYTES
from spindlecast.sources.tables import literal_table

_DOCUMENT_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings. Shingles default to three words, the length of the shortest notice."""

    min_containment: float = 0.8
    recall: float = 0.999
    shingle_words: int = 3
    window_shingles: int = 8
    stride: int = 7
    band_rows: int = 1

    def __post_init__(self):
        if not (0 < self.min_containment <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "containment must be above 0 up to 1, and recall between 0 and 1"
            )
        if not 1 <= self.stride < self.window_shingles:
            raise ValueError("the stride must be positive and shorter than a window")

    def band_collision(self, template_shingles: int) -> float:
        """Return a lower bound on the per-band collision probability at ``min_containment``.

        Every shingle shared by the template and the text falls in some window. The probability
        that it has the minimum hash in the union of that window and the template is one over the
        size of the union. These events are mutually exclusive, so their probabilities add up.
        """
        min_shared_shingles = math.ceil(self.min_containment * template_shingles - 1e-9)
        return (
            min_shared_shingles
            / (template_shingles + self.window_shingles - 1) ** self.band_rows
        )

    def bands_for(self, template_shingles: int) -> int:
        """Return the number of bands needed to reach the target recall."""
        log_miss_prob = math.log1p(-self.band_collision(template_shingles))
        return math.ceil(math.log1p(-self.recall) / log_miss_prob)


def find_notices(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per document and detected ``license``, with its ``containment`` and ``word``.

    Words are lowercased runs of letters and digits, and ``word`` is the notice's zero-based word
    offset. Where notices of the same family overlap, only those with the highest containment are
    kept, including ties. Documents are keyed by ``doc_id`` and ``text_hash``, so different texts
    stay separate even with the same or a null id, and duplicate rows count once. A template shorter
    than a shingle raises a ``ValueError``.
    """
    templates = get_standard_templates() if templates is None else templates
    batches = _batch_templates(templates, settings)
    matches = reduce(
        DataFrame.union,
        (_find_verified_matches(docs, batch, settings) for batch in batches),
    )
    overlap_window = Window.partitionBy(*_DOCUMENT_KEY, "family").orderBy("word")
    overlap_window = overlap_window.rangeBetween(
        -settings.window_shingles, settings.window_shingles
    )
    return (
        matches.withColumn("best", F.max("containment").over(overlap_window))
        .filter("containment = best")
        .groupBy(*_DOCUMENT_KEY, "license")
        .agg(
            F.max(F.struct("containment", (-F.col("word")).alias("earliness"))).alias(
                "best"
            )
        )
        .selectExpr(
            *_DOCUMENT_KEY, "license", "best.containment", "-best.earliness AS word"
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return a license summary for every document.

    ``license``, ``containment`` and ``word`` describe the first notice, with ties on word offset
    broken by license name. ``licenses`` is a sorted, comma-separated list of all detected licenses.
    A document with no notice, including a null or empty one, has ``n_licenses`` 0 and nulls in the
    other result columns. Every input row, including duplicates, gets a result based on its own full
    text. Other columns are ignored, and empty input returns no rows.
    """
    doc_licenses = (
        find_notices(docs, templates, settings)
        .groupBy(
            F.col("doc_id").alias("found_in"), F.col("text_hash").alias("found_hash")
        )
        .agg(
            F.min(F.struct("word", "license", "containment")).alias("first"),
            F.count("*").alias("n_licenses"),
            F.array_join(F.array_sort(F.collect_list("license")), ",").alias(
                "licenses"
            ),
        )
    )
    return (
        docs.select("doc_id", _text_hash())
        .join(
            doc_licenses,
            F.expr("doc_id <=> found_in AND text_hash = found_hash"),
            "left",
        )
        .select(
            "doc_id",
            "first.license",
            "first.containment",
            "first.word",
            F.zeroifnull("n_licenses").alias("n_licenses"),
            "licenses",
        )
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _batch_templates(
    templates: Sequence[Template], settings: ScanSettings
) -> list[list[Template]]:
    """Split templates into batches small enough to broadcast. Each batch needs a corpus scan."""
    # A text has fewer shingles than characters, and the band count peaks at the min or max size.
    max_shingles = max((len(template.text) for template in templates), default=0) + 1
    num_bands = max(map(settings.bands_for, (1, max_shingles)))
    batches, batch_bytes = [[]], 0
    for template in templates:
        if batch_bytes >= MAX_BROADCAST_BYTES:
            batches, batch_bytes = [*batches, []], 0
        batches[-1].append(template)
        batch_bytes += 64 * num_bands + 32 * len(template.text)
    return batches


def _find_verified_matches(
    docs: DataFrame, templates: Sequence[Template], settings: ScanSettings
) -> DataFrame:
    """Find candidate passages by band key, and keep those that meet the containment threshold."""
    template_table = _build_template_table(docs, templates, settings)
    shingle_counts = [
        row[0] for row in template_table.select(F.size("wanted")).distinct().collect()
    ]
    if 0 in shingle_counts:
        raise ValueError(
            f"every template needs at least {settings.shingle_words} words"
        )
    num_bands = max(map(settings.bands_for, shingle_counts), default=1)

    # A notice overlapping the window extends at most its own length past it. Double that for gaps.
    passage_start = F.greatest(F.col("start") - 2 * F.col("reach"), F.lit(0))
    passage_length = (
        F.col("start") - passage_start + settings.window_shingles + 2 * F.col("reach")
    )
    passages = (
        _compute_window_bands(docs, num_bands, settings)
        .join(
            F.broadcast(_compute_template_bands(template_table, num_bands, settings)),
            "key",
        )
        .withColumns(
            {
                "begin": passage_start,
                "words": F.slice("words", passage_start + 1, passage_length),
            }
        )
        .select(*_DOCUMENT_KEY, "template", "begin", "words")
        .distinct()
        .withColumn("present", _build_shingles(F.col("words"), settings.shingle_words))
        .join(F.broadcast(template_table), "template")
        .withColumn("shared", F.array_intersect("present", "wanted"))
    )
    return passages.select(
        *_DOCUMENT_KEY,
        "license",
        "family",
        (F.size("shared") / F.size("wanted")).alias("containment"),
        (F.col("begin") + F.array_position("present", F.get("shared", 0)) - 1).alias(
            "word"
        ),
    ).filter(F.col("containment") >= settings.min_containment)


def _build_template_table(
    docs: DataFrame, templates: Sequence[Template], settings: ScanSettings
) -> DataFrame:
    """Build a lookup table with each template's id, distinct shingles and word count."""
    rows = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    schema = "template int, license string, family string, text string"
    table = literal_table(docs.sparkSession, rows, schema).withColumn(
        "words", extract_lowercase_words("text")
    )
    distinct_shingles = F.array_distinct(
        _build_shingles(F.col("words"), settings.shingle_words)
    ).alias("wanted")
    word_count = F.size("words").alias("reach")
    return materialize_parquet(
        table.select("template", "license", "family", distinct_shingles, word_count)
    )


def _build_shingles(words: Column, width: int) -> Column:
    shingles = F.transform(words, lambda _, index: F.slice(words, index + 1, width))
    return F.filter(shingles, lambda shingle: F.size(shingle) == width)


def _compute_template_bands(
    template_table: DataFrame, num_bands: int, settings: ScanSettings
) -> DataFrame:
    def compute_minhash(band_row: int) -> Column:
        return F.array_min(
            F.transform(
                "wanted", lambda shingle: _permute_hash(F.hash(shingle), band_row)
            )
        )

    band_key = _band_key(
        [compute_minhash(band_row) for band_row in range(settings.band_rows)]
    )
    return _explode_bands(template_table, num_bands).select(
        "template", "reach", band_key
    )


def _compute_window_bands(
    docs: DataFrame, num_bands: int, settings: ScanSettings
) -> DataFrame:
    """Return one row per window and band. Shingle hashes use scalar columns to allow codegen."""
    width = settings.shingle_words
    shingle_indices = range(settings.window_shingles)
    # Inlining a one-element array stops the optimizer from repeating the tokenization and hashing.
    parsed = F.struct(_text_hash(), extract_lowercase_words("text").alias("words"))
    tokenized_docs = docs.select("doc_id", F.inline(F.array(parsed)))
    last_start = F.greatest(F.size("words") - width, F.lit(0))
    starts = F.sequence(F.lit(0), last_start, F.lit(settings.stride))
    windows = tokenized_docs.withColumn("start", F.explode(starts))

    def hash_shingle(index: int) -> Column:
        position = F.least(F.col("start") + index, last_start)
        return F.hash(*(F.get("words", position + offset) for offset in range(width)))

    hashed_windows = windows.withColumns(
        {f"shingle_{index}": hash_shingle(index) for index in shingle_indices}
    )
    minhashes = [
        F.least(
            *(
                _permute_hash(F.col(f"shingle_{index}"), band_row)
                for index in shingle_indices
            )
        )
        for band_row in range(settings.band_rows)
    ]
    return _explode_bands(hashed_windows, num_bands).select(
        *_DOCUMENT_KEY, "words", "start", _band_key(minhashes)
    )


def _explode_bands(table: DataFrame, num_bands: int) -> DataFrame:
    """Explode each row into one row per band. The ``band`` column holds the band's hash seed."""
    seeds = F.array(*(F.hash(F.lit(band)) for band in range(num_bands)))
    return table.withColumn("band", F.explode(seeds))


def _permute_hash(shingle_hash: Column, band_row: int) -> Column:
    """Apply the hash function for one band row to a shingle's 32-bit hash."""
    return F.hash(
        shingle_hash.bitwiseXOR(F.col("band").bitwiseXOR(band_row * 0x01000193))
    )


def _band_key(minhashes: list[Column]) -> Column:
    return F.xxhash64("band", *minhashes).alias("key")
