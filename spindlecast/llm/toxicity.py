"""Train a sentence-level toxicity model from document labels, and score and filter text with it.

A sentence's features are its lowercased words and their byte prefixes, which let inflected forms
share weights. Spark counts every feature in the training sample by label and selects candidates.
A noisy-OR model over sentences is then fitted to the sample, using only those candidates.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spindlecast.functions.draws import uniform_draw
from spindlecast.llm import noisy_or, spans
from spindlecast.llm.staging import materialize_parquet
from spindlecast.llm.workers import Batches, map_batches, iter_text_slices, select_texts
from spindlecast.sources.filesystem import Location
from spindlecast.sources.workspace import scratch_folder

THRESHOLD = 0.3

_STEM_BYTES = (4, 5, 6, 7)
_FILTER_BITS = 20
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the data held in memory during training. They do not apply to scoring.

    Documents are sampled by a hash of ``doc_id``. The sample is capped at ``documents`` labelled
    documents and at ``hits`` total occurrences of the top ``candidates`` features.
    """

    documents: int = 30_000
    candidates: int = 20_000
    hits: int = 3_000_000


@dataclass(frozen=True)
class Sentences:
    """Hashed features for each sentence in a batch of texts.

    A sentence ends at a newline, or at ``.``, ``!`` or ``?`` followed by whitespace.
    """

    offsets: np.ndarray
    sentence_of_feature: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        data, offsets = spans.flatten_bytes(pc.utf8_lower(texts))
        bounds = _find_sentence_boundaries(data, offsets)
        starts, ends = spans.find_runs(_word_byte_mask(data), offsets)
        word_to_sentence, _ = spans.expand_segments(
            np.diff(np.searchsorted(starts, bounds))
        )
        prefixes = spans.read_leading_bytes(data, starts, ends - starts)
        sentence_idx = [word_to_sentence]
        features = [spans.hash_spans(data, starts, ends)]
        for size in _STEM_BYTES:
            long_enough = np.flatnonzero(ends - starts >= size)
            sentence_idx.append(word_to_sentence[long_enough])
            features.append(
                spans.mix64(prefixes[long_enough] & np.uint64(256**size - 1))
            )
        return cls(
            np.searchsorted(bounds, offsets),
            np.concatenate(sentence_idx),
            np.concatenate(features),
        )

    def text_of_sentence(self) -> np.ndarray:
        return spans.expand_segments(np.diff(self.offsets))[0]

    def hits(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (sentence, feature) index pairs matching a sorted vocabulary."""
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[vocabulary >> (64 - _FILTER_BITS)] = True
        candidates = np.flatnonzero(
            prefilter[(self.features >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        vocab_idx = (
            np.searchsorted(vocabulary, self.features[candidates], side="right") - 1
        )
        matched = vocabulary[vocab_idx] == self.features[candidates]
        pairs = _deduplicate_codes(
            self.sentence_of_feature[candidates[matched]] << 32 | vocab_idx[matched]
        )
        return pairs >> 32, pairs & (2**32 - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights. A document's score depends only on its text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model. Its scores are identical to those of the original."""
        saved = json.loads(Location(spark, path).read_text())
        features = np.array(saved["features"], np.uint64)
        weights = np.array(saved["weights"])
        return cls(features, weights, saved["bias"], saved["leak"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file on any filesystem the session can access."""
        arrays = {"features": self.features.tolist(), "weights": self.weights.tolist()}
        Location(spark, path).write_text(json.dumps(vars(self) | arrays))

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probabilities per text and per sentence."""
        sentences = Sentences.of(texts)
        sentence_idx, feature_idx = sentences.hits(self.features)
        weight_sums = np.bincount(
            sentence_idx, self.weights[feature_idx], sentences.offsets[-1]
        )
        # Sentences without feature hits contribute zero, so length alone cannot raise the score.
        hazards = np.where(
            weight_sums > 0, noisy_or.logit_to_hazard(self.bias + weight_sums), 0.0
        )
        totals = noisy_or.logit_to_hazard(self.leak) + spans.sum_segments(
            hazards, sentences.offsets
        )
        return noisy_or.hazard_to_probability(totals), noisy_or.hazard_to_probability(
            hazards
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
    penalty: float = 0.01,
) -> ToxicityModel:
    """Fit a model on a bounded sample, using ``labels`` with columns ``doc_id`` and ``toxic``.

    Labels other than 0 and 1, or with no matching document, are ignored. Texts are deduplicated and
    count as toxic if any of their labels is. Without toxic examples, every text scores near zero.
    The L1 penalty is ``penalty`` times the square root of the sample size, to scale with the noise.
    """
    sampled_labels = (
        labels.filter(
            F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
        )
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(uniform_draw("doc_id", "toxicity sample"), "doc_id")
        .limit(limits.documents)
    )
    with scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        labelled_df = _sanitize_texts(docs).join(
            F.broadcast(materialize_parquet(sampled_labels, scratch_dir)), "doc_id"
        )
        sample_df = materialize_parquet(
            labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic")), scratch_dir
        )
        vocabulary = _select_candidate_features(sample_df, limits.candidates)
        bags = _collect_bags(sample_df, vocabulary, limits.hits, scratch_dir)
    weights, bias, leak = noisy_or.fit(
        bags, len(vocabulary), penalty * len(bags.toxic) ** 0.5
    )
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias, leak)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` and ``worst_sentence_score``, both in [0, 1].

    Null or empty texts have no sentences and get the model's leak probability. Texts are never
    truncated. There is exactly one output row per input row, including duplicates and null IDs,
    so empty input produces empty output. Other columns are ignored.
    """

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            doc_scores, sentence_scores = model.judge(batch["text"])
            data, offsets = spans.flatten_bytes(batch["text"])
            doc_idx = (
                np.searchsorted(
                    offsets, _find_sentence_boundaries(data, offsets)[:-1], side="right"
                )
                - 1
            )
            max_scores = np.zeros(len(batch))
            np.maximum.at(max_scores, doc_idx, sentence_scores)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": doc_scores,
                    "worst_sentence_score": max_scores,
                }
            )

    schema = "doc_id long, score double, worst_sentence_score double"
    return map_batches(_sanitize_texts(docs), score_batches, schema)


def find_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the sentences that individually score at or above the threshold.

    The columns are ``doc_id``, ``start`` (0-based, in code points), ``sentence`` and ``score``.
    """

    def extract_sentences(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            _, sentence_scores = model.judge(batch["text"])
            toxic_idx = np.flatnonzero(sentence_scores >= threshold)
            data, offsets = spans.flatten_bytes(batch["text"])
            bounds = _find_sentence_boundaries(data, offsets)
            doc_idx = np.searchsorted(offsets, bounds[toxic_idx], side="right") - 1
            code_points = spans.sizes_to_offsets(data & 0xC0 != 0x80)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": code_points[bounds[toxic_idx]]
                    - code_points[offsets[doc_idx]],
                    "sentence": spans.split_to_binary(data, bounds)
                    .view(pa.string())
                    .take(toxic_idx),
                    "score": sentence_scores[toxic_idx],
                }
            )

    schema = "doc_id long, start long, sentence string, score double"
    return map_batches(_sanitize_texts(docs), extract_sentences, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below the threshold, with all columns and without a shuffle.

    As in :func:`score`, only the text is scored, so duplicates are either all kept or all dropped.
    """

    def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield batch.select(["doc"]).filter(
                model.judge(batch["text"])[0] < threshold
            )

    input_df = _sanitize_texts(docs, F.struct("*").alias("doc"))
    return map_batches(input_df, filter_batches, input_df.select("doc").schema).select(
        "doc.*"
    )


def _sanitize_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return select_texts(docs, *extra_cols).withColumn("text", F.make_valid_utf8("text"))


def _select_candidate_features(sample_df: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in toxic documents, by log-likelihood ratio."""
    base_rate = sample_df.agg((F.count_if("toxic") + 0.5) / (F.count("*") + 1)).first()[
        0
    ]
    counts_df = (
        map_batches(
            sample_df,
            _count_document_frequencies,
            "feature long, toxic long, clean long",
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * F.log(toxic_rate / base_rate) + F.zeroifnull(
        clean * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    top_features = (
        counts_df.filter(
            (toxic >= 2) & (toxic * (1 - base_rate) > 2 * base_rate * clean)
        )
        .orderBy(llr.desc(), "feature")
        .head(max_features)
    )
    return np.sort(
        np.array([row.feature for row in top_features], np.int64).view(np.uint64)
    )


def _count_document_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each feature, per batch."""
    for batch in filter(len, batches):
        features, toxic = [], []
        for batch_slice in iter_text_slices([batch]):
            sentences = Sentences.of(batch_slice["text"])
            encoded = pa.array(sentences.features).dictionary_encode()
            doc_idx = sentences.text_of_sentence()[sentences.sentence_of_feature]
            pairs = _deduplicate_codes(doc_idx << 32 | encoded.indices.to_numpy())
            features.append(encoded.dictionary.to_numpy()[pairs & (2**32 - 1)])
            toxic.append(
                batch_slice["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
            )
        encoded = pa.array(np.concatenate(features).view(np.int64)).dictionary_encode()
        bin_idx = 2 * encoded.indices.to_numpy() + np.concatenate(toxic)
        counts = np.bincount(bin_idx, minlength=2 * len(encoded.dictionary))
        yield pa.record_batch(
            {"feature": encoded.dictionary, "toxic": counts[1::2], "clean": counts[::2]}
        )


def _collect_bags(
    sample_df: DataFrame, vocabulary: np.ndarray, max_hits: int, scratch_dir: str
) -> noisy_or.Bags:
    """Extract feature hits and collect whole documents to the driver, up to ``max_hits`` hits."""
    hits_df = materialize_parquet(
        map_batches(
            sample_df.withColumn("draw", F.xxhash64("text")),
            partial(_extract_feature_hits, vocabulary),
            "toxic boolean, draw long, sentences long, hits array<long>",
        ),
        scratch_dir,
    )
    # This unpartitioned window processes only one narrow row per sampled document.
    cumulative_hits = F.sum(F.size("hits")).over(Window.orderBy("draw")).alias("so_far")
    cutoff_df = (
        hits_df.select("draw", cumulative_hits)
        .filter(F.col("so_far") <= max_hits)
        .agg(F.max("draw"))
    )
    collected = (
        hits_df.filter(F.col("draw") <= F.lit(cutoff_df.first()[0]))
        .toArrow()
        .sort_by("draw")
    )

    hits = pc.list_flatten(collected["hits"]).to_numpy()
    doc_idx, _ = spans.expand_segments(
        pc.list_value_length(collected["hits"]).to_numpy()
    )
    is_new_sentence = np.diff(doc_idx << 32 | hits >> 32, prepend=-1) != 0
    sentences_with_hits = np.bincount(
        doc_idx[is_new_sentence], minlength=len(collected)
    )
    return noisy_or.Bags(
        toxic=collected["toxic"].to_numpy(),
        plain_sentences=collected["sentences"].to_numpy() - sentences_with_hits,
        document_of_sentence=doc_idx[is_new_sentence],
        sentence_of_hit=np.cumsum(is_new_sentence) - 1,
        feature_of_hit=hits & (2**32 - 1),
    )


def _extract_feature_hits(
    vocabulary: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        sentences = Sentences.of(batch["text"])
        sentence_idx, feature_idx = sentences.hits(vocabulary)
        offsets = np.searchsorted(sentence_idx, sentences.offsets)
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "draw": batch["draw"],
                "sentences": np.diff(sentences.offsets),
                "hits": pa.ListArray.from_arrays(
                    offsets, sentence_idx << 32 | feature_idx
                ),
            }
        )


def _find_sentence_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= _IS_SENTENCE_END[data[:-1]] & spans.is_whitespace(data[1:])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag alphanumeric and non-ASCII bytes, excluding Latin-1 symbols and general punctuation."""
    mask = _IS_WORD_BYTE[data]
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punctuation = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    mask[symbols[:, None] + np.arange(2)] = False
    mask[punctuation[:, None] + np.arange(3)] = False
    return mask


def _deduplicate_codes(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return codes[np.diff(codes, prepend=-1) != 0]
