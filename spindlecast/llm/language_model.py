"""Score texts with an n-gram model smoothed by deleted interpolation.

The probability of a token mixes a uniform distribution with the maximum-likelihood estimates of
every order. The mixture weights depend on a *bucket*: the length of the longest context seen in
training, and the bit length of its count. The uniform component covers the training vocabulary
and one unknown token, so every text has a finite score.

The weights are learned by expectation-maximisation (EM) on leave-one-out counts: each training
document is subtracted from the counts in turn, and its tokens are predicted from the remainder.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.llm import spans
from spindlecast.llm.ngram_counts import SHARD_TOKENS, Block, NgramCounts, CorpusTotals
from spindlecast.llm.staging import materialize_parquet
from spindlecast.sources.workspace import scratch_folder

MAX_ORDER = 4

_MAGNITUDES = 64
_RATIO_LEVELS = 12
_TOKEN_BATCH_SIZE = 2**16
_EM_STEPS = 200
_EM_TOLERANCE = 1e-5


def score_texts(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default), and score every row.

    In addition to ``doc_id`` and ``training``, the result contains:

    - ``n_tokens``, the word count plus one end token, and ``n_known``, the in-vocabulary count;
    - ``train_tokens``, the number of tokens in the training set;
    - ``base_score``, the log10 probability under an add-one unigram model;
    - ``score``, the log10 probability under the interpolated model, and its ``perplexity``.

    A null or empty text has only the end token, and long texts are not truncated. A null
    ``training`` is treated as false. Without training rows, every token is unknown and both scores
    are zero. Duplicate rows and rows with a null id are each counted and scored. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    training = F.lit(True) if training is None else training
    with scratch_folder(docs.sparkSession, "ngrams") as folder:
        corpus = NgramCounts(docs, training, order, folder, shard_tokens)
        events = (
            materialize_parquet(_aggregate_held_out_events(corpus, order), folder)
            .toArrow()
            .sort_by("cell")
        )
        weights = fit_interpolation_weights(
            events["cell"].to_numpy() // _RATIO_LEVELS ** (order + 1),
            np.stack([events[f"estimate_{n}"].to_numpy() for n in range(order + 1)]),
            events["tokens"].to_numpy(),
        )
        scores = corpus.map_blocks(
            partial(_score_block, corpus.totals, weights),
            "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
        perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        return materialize_parquet(scores).withColumn("perplexity", perplexity)


def fit_interpolation_weights(
    bucket_ids: np.ndarray, estimates: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit the interpolation weights with EM, returning an array of shape (components, buckets).

    Each event represents ``token_counts`` held-out tokens in one bucket and has one column in
    ``estimates``, with the uniform estimate first. A pseudocount of one per usable component keeps
    its weight positive and gives equal weights to buckets with no events.
    """
    num_components = len(estimates)
    num_buckets = num_components * _MAGNITUDES
    usable_mask = (
        np.arange(num_components)[:, None] <= np.arange(num_buckets) // _MAGNITUDES
    )
    weights = usable_mask / usable_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = weights[:, bucket_ids] * estimates
        weighted_posteriors = joint * (token_counts / joint.sum(axis=0))
        expected_counts = usable_mask + np.stack(
            [np.bincount(bucket_ids, row, num_buckets) for row in weighted_posteriors]
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum(axis=0)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _aggregate_held_out_events(corpus: NgramCounts, order: int) -> DataFrame:
    """Aggregate held-out tokens into a table whose size is bounded regardless of corpus size.

    The weights depend only on the ratios between a token's estimates. Tokens in the same bucket
    whose ratios fall in the same log2 bins share a cell, which stores their count and mean
    estimates.
    """
    names = [f"estimate_{n}" for n in range(order + 1)]
    schema = ", ".join(
        ["cell long", "tokens double", *(f"{name} double" for name in names)]
    )
    cells = corpus.map_blocks(
        partial(_count_block_events, corpus.totals, names), schema
    )
    means = [(F.sum(name) / F.sum("tokens")).alias(name) for name in names]
    return cells.groupBy("cell").agg(F.sum("tokens").alias("tokens"), *means)


def _count_block_events(
    totals: CorpusTotals,
    names: list[str],
    block: Block,
    counts: np.ndarray,
    ranks: np.ndarray,
) -> pa.Table:
    """Compute leave-one-out estimates for each training document, and aggregate them by cell."""
    is_training = block.per_token(block.training)
    doc_keys = block.per_token(np.arange(len(block.training)) << 32)
    for order_counts, order_ranks in zip(counts, ranks):
        _, inverse, in_doc_counts = np.unique(
            doc_keys | order_ranks, return_inverse=True, return_counts=True
        )
        order_counts -= in_doc_counts[inverse] * is_training
    remaining_tokens = block.per_token(
        totals.tokens - np.diff(block.offsets) * block.training
    )
    uniform_prob = 1 / (totals.distinct_tokens + 1)

    partial_sums = []
    batches = _iter_token_estimates(
        block, counts, remaining_tokens, max(totals.docs - 1, 0), uniform_prob
    )
    for batch_slice, bucket_ids, estimates in batches:
        cell_ids = bucket_ids[is_training[batch_slice]]
        estimates = estimates.compress(is_training[batch_slice], axis=1)
        estimates /= estimates.max(axis=0)
        for ratio in estimates:
            log2_bin = 1 - np.frexp(np.maximum(ratio, 0.5 ** (_RATIO_LEVELS - 1)))[1]
            cell_ids = cell_ids * _RATIO_LEVELS + log2_bin
        partial_sums.append(
            _sum_by_cell(cell_ids, np.vstack([np.ones(len(cell_ids)), estimates]))
        )
    cells, sums = _sum_by_cell(
        *(np.concatenate(arrays, axis=-1) for arrays in zip(*partial_sums))
    )
    return pa.table([cells, *sums], ["cell", "tokens", *names])


def _sum_by_cell(
    cell_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cells, inverse = np.unique(cell_ids, return_inverse=True)
    return cells, np.stack(
        [np.bincount(inverse, row, len(cells)) for row in values], dtype=float
    )


def _score_block(
    totals: CorpusTotals,
    weights: np.ndarray,
    block: Block,
    counts: np.ndarray,
    _ranks: np.ndarray,
) -> pa.Table:
    token_totals = np.broadcast_to(totals.tokens, len(block.tokens))
    vocab_size = totals.distinct_tokens + 1
    token_probs = np.empty(len(token_totals))
    for batch_slice, bucket_ids, estimates in _iter_token_estimates(
        block, counts, token_totals, totals.docs, 1 / vocab_size
    ):
        token_probs[batch_slice] = (weights.take(bucket_ids, axis=1) * estimates).sum(
            axis=0
        )
    add_one_probs = (counts[0] + 1) / (totals.tokens + vocab_size)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": np.diff(block.offsets),
            "n_known": spans.sum_segments(counts[0] > 0, block.offsets),
            "train_tokens": np.full(len(block.training), totals.tokens),
            "base_score": spans.sum_segments(np.log10(add_one_probs), block.offsets),
            "score": spans.sum_segments(np.log10(token_probs), block.offsets),
        }
    )


def _iter_token_estimates(
    block: Block,
    counts: np.ndarray,
    token_totals: np.ndarray,
    num_docs: int,
    uniform_prob: float,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, bucket ids and per-order estimates (uniform first) of each token batch.

    A token's context is the (n-1)-gram ending at the previous token, so its count is already
    available. The empty context occurs ``token_totals`` times, and the start-of-text context
    ``num_docs`` times.
    """
    context_counts = [
        token_totals,
        *(block.previous(order_counts, num_docs) for order_counts in counts[:-1]),
    ]
    for start in range(0, len(token_totals), _TOKEN_BATCH_SIZE):
        batch_slice = slice(start, start + _TOKEN_BATCH_SIZE)
        estimates = np.full(
            (len(counts) + 1, len(token_totals[batch_slice])), uniform_prob
        )
        bucket_ids = np.zeros(estimates.shape[1], np.int64)
        for n, order_context_counts in enumerate(context_counts, start=1):
            batch_context_counts = order_context_counts[batch_slice]
            estimates[n] = counts[n - 1, batch_slice] / np.maximum(
                batch_context_counts, 1
            )
            bucket_ids = np.where(
                batch_context_counts > 0,
                n * _MAGNITUDES + np.frexp(batch_context_counts)[1],
                bucket_ids,
            )
        yield batch_slice, bucket_ids, estimates
