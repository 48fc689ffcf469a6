"""Fit sentence scores from document labels using multiple-instance learning.

A sentence is toxic with probability ``sigmoid(bias + sum of its features' weights)``. Sentences are
combined by noisy-OR: a document is non-toxic only if all its sentences are non-toxic and the *leak*
term, which models causes not captured by any feature, is inactive. Weights are non-negative, so
benign words cannot offset toxic ones, and an L1 penalty concentrates the weight on the few words
that explain the labels.
"""

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.25
_DECAY_RATES = 0.8, 0.95
_BIAS_RANGE = -14.0, -6.0


@dataclass(frozen=True)
class Bags:
    """Labelled documents as bags of sparse sentence features.

    Sentences with no features are stored only as a count per document.
    """

    toxic: np.ndarray
    plain_sentences: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_hit: np.ndarray
    feature_of_hit: np.ndarray

    def using(self, features: np.ndarray) -> "Bags":
        """Return a copy restricted to the features selected by the boolean mask ``features``."""
        hit_mask = features[self.feature_of_hit]
        active_sentences, new_sentence_ids = np.unique(
            self.sentence_of_hit[hit_mask], return_inverse=True
        )
        featureless_sentence_docs = np.delete(
            self.document_of_sentence, active_sentences
        )
        return Bags(
            self.toxic,
            self.plain_sentences
            + np.bincount(featureless_sentence_docs, minlength=len(self.toxic)),
            self.document_of_sentence[active_sentences],
            new_sentence_ids,
            self.feature_of_hit[hit_mask],
        )


def logit_to_hazard(logit):
    """Return ``-log(1 - sigmoid(logit))``. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, logit)


def hazard_to_probability(total_hazard):
    """Convert a hazard to a probability."""
    return -np.expm1(-total_hazard)


def fit(bags: Bags, features: int, penalty: float) -> tuple[np.ndarray, float, float]:
    """Maximise the penalised likelihood with projected Adam. Return the weights, bias and leak."""
    params = np.concatenate([np.zeros(features), [_BIAS_RANGE[1], -4.0]])
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _TRAINING_STEPS + 1):
        if step == _TRAINING_STEPS // 4:
            bags = bags.using(params[:features] > 0)
        gradient = _compute_gradient(bags, params[:features], *params[features:])
        gradient[:features] += penalty
        first_moment += (1 - _DECAY_RATES[0]) * (gradient - first_moment)
        second_moment += (1 - _DECAY_RATES[1]) * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * min(1, 4 * (1 - step / _TRAINING_STEPS))
        params -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - _DECAY_RATES[1] ** step)) + 1)
        )
        params[:features] = np.maximum(params[:features], 0)
        params[features] = np.clip(params[features], *_BIAS_RANGE)
    return params[:features], float(params[features]), float(params[features + 1])


def _compute_gradient(
    bags: Bags, weights: np.ndarray, bias: float, leak: float
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the weights, bias and leak."""
    doc_indices = bags.document_of_sentence
    logits = bias + np.bincount(
        bags.sentence_of_hit, weights[bags.feature_of_hit], len(doc_indices)
    )
    sentence_hazards = logit_to_hazard(logits)
    doc_hazards = logit_to_hazard(leak) + bags.plain_sentences * logit_to_hazard(bias)
    doc_hazards = doc_hazards + np.bincount(
        doc_indices, sentence_hazards, len(doc_hazards)
    )
    grad_doc_hazards = np.where(
        bags.toxic, 1 - 1 / hazard_to_probability(doc_hazards), 1
    )
    grad_logits = grad_doc_hazards[doc_indices] * hazard_to_probability(
        sentence_hazards
    )
    grad_weights = np.bincount(
        bags.feature_of_hit, grad_logits[bags.sentence_of_hit], len(weights)
    )
    grad_bias = grad_logits.sum() + (
        grad_doc_hazards * bags.plain_sentences
    ).sum() * hazard_to_probability(logit_to_hazard(bias))
    return np.concatenate(
        [
            grad_weights,
            [
                grad_bias,
                grad_doc_hazards.sum() * hazard_to_probability(logit_to_hazard(leak)),
            ],
        ]
    )
