"""A second-order factorization machine on binary features (Rendle, "Factorization Machines", 2010).

Each feature has a weight and a short latent vector. An example's log-odds are the sum of the bias, its feature
weights, and the dot products of the latent vectors of all its feature pairs. The pairs are never enumerated: their
sum is half the difference between the square of the sum and the sum of the squares.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from candlemill.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from candlemill.llm.descent import logistic, minimize

_VECTOR_PENALTY_FACTOR = 5.0
_INIT_SCALE = 0.1
# Penalty multipliers for the weights of the most and least relevant features, respectively.
_LIGHTEST, _HEAVIEST = 0.2, 16.0
# Smoothing term that makes the penalty differentiable at zero.
_PENALTY_SMOOTHING = 0.02
_BUNDLE_SIZE = 32
_CACHED_BUNDLES = 2**8


@dataclass(frozen=True)
class SparseExamples:
    """`count` examples in coordinate (COO) format: example `case[i]` has feature `feature[i]`. Pairs are unique."""

    count: int
    case: np.ndarray
    feature: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum each row of `values` over each example's features."""
        return self._by_case.sums(values, self.count)

    def feature_totals(self, values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum each row of `values` over the examples containing each of the `num_features` features."""
        return self._by_feature.sums(values, num_features)

    @cached_property
    def _by_case(self) -> "_Bundles":
        return _Bundles(self.case, self.feature)

    @cached_property
    def _by_feature(self) -> "_Bundles":
        return _Bundles(self.feature, self.case)


class _Bundles:
    """Each group's member indices, packed into fixed-size bundles and padded with -1 for vectorized summation."""

    def __init__(self, group_ids: np.ndarray, members: np.ndarray):
        sizes = np.bincount(group_ids)
        offsets = sizes_to_offsets(-(-sizes // _BUNDLE_SIZE))
        padded = np.full(offsets[-1] * _BUNDLE_SIZE, -1, np.int32)
        padded[concat_ranges(offsets[:-1] * _BUNDLE_SIZE, sizes)] = members[
            np.argsort(group_ids, kind="stable")
        ]
        blocks = np.array_split(
            padded.reshape(-1, _BUNDLE_SIZE), 1 + offsets[-1] // _CACHED_BUNDLES
        )
        self.owners = segment_ids(offsets)
        self.blocks = [block.T.copy() for block in blocks]

    def sums(self, values: np.ndarray, num_groups: int) -> np.ndarray:
        """Sum each row of `values` over the members of each of the `num_groups` groups."""
        by_member = np.zeros((values.shape[1] + 1, len(values)))
        by_member[:-1] = values.T
        partial_sums = np.concatenate(
            [by_member.take(block, axis=0).sum(axis=0) for block in self.blocks]
        )
        return np.array(
            [np.bincount(self.owners, row, num_groups) for row in partial_sums.T], float
        )


@dataclass(frozen=True)
class Machine:
    """A factorization machine with one `weights` entry and one `vectors` column for each of the sorted `features`."""

    features: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def probabilities(self, examples: SparseExamples) -> np.ndarray:
        return logistic(self._log_odds(examples)[0])

    def loss(
        self, examples: SparseExamples, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[float, "Machine"]:
        """Return the weighted log loss and its gradient with respect to each parameter."""
        log_odds, vector_sums = self._log_odds(examples)
        errors = (logistic(log_odds) - labels) * sample_weights
        error_sums = examples.feature_totals(
            np.vstack((errors, errors * vector_sums)), len(self.features)
        )
        gradients = Machine(
            self.features,
            errors.sum(),
            error_sums[0],
            error_sums[1:] - self.vectors * error_sums[0],
        )
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds),
            gradients,
        )

    def _log_odds(self, examples: SparseExamples) -> tuple[np.ndarray, np.ndarray]:
        sums = examples.totals(
            np.vstack(
                (self.weights - np.square(self.vectors).sum(axis=0) / 2, self.vectors)
            )
        )
        return self.bias + sums[0] + np.square(sums[1:]).sum(axis=0) / 2, sums[1:]


def fit_factorization_machine(
    features: np.ndarray,
    relevance: np.ndarray,
    examples: SparseExamples,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_factors: int,
    penalty: float,
    max_iter: int,
) -> Machine:
    """Minimize the log loss, with a `penalty` on each weight's magnitude and each latent vector's norm.

    A weight's penalty is inversely proportional to its feature's `relevance` (Zou, "The Adaptive Lasso and Its Oracle
    Properties", 2006). On small datasets, this lets one predictive feature dominate and suppresses spurious ones.

    The linear weights are fitted alone for up to `max_iter` iterations, then jointly with the vectors for as many
    again. Otherwise the model would first overfit to spurious interactions between rare features.
    """
    base_rate = (labels @ sample_weights + 0.5) / (sample_weights.sum() + 1)
    initial_model = Machine(
        features,
        np.log(base_rate / (1 - base_rate)),
        np.zeros(len(features)),
        np.zeros((0, len(features))),
    )
    scaled_relevance = relevance / (relevance.max(initial=0) or 1)
    weight_penalties = (
        penalty * _LIGHTEST / np.maximum(scaled_relevance, _LIGHTEST / _HEAVIEST)
    )
    # A vector's gradient noise grows with the square root of its feature's frequency, so scale the penalty to match.
    vector_penalties = penalty * (
        _VECTOR_PENALTY_FACTOR
        + np.sqrt(np.bincount(examples.feature, None, len(features)))
    )
    fit_args = (
        examples,
        labels,
        sample_weights,
        weight_penalties,
        vector_penalties,
        max_iter,
    )
    vectors = np.random.default_rng(0).normal(
        0, _INIT_SCALE, (num_factors, len(features))
    )
    return _optimize_parameters(
        replace(_optimize_parameters(initial_model, *fit_args), vectors=vectors),
        *fit_args
    )


def _optimize_parameters(
    initial_model: Machine,
    examples: SparseExamples,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    weight_penalties: np.ndarray,
    vector_penalties: np.ndarray,
    max_iter: int,
) -> Machine:
    def pack_params(
        bias: float, weights: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        return np.concatenate(([bias], weights, vectors.ravel()))

    def unpack_params(params: np.ndarray) -> Machine:
        matrix = params[1:].reshape(
            1 + len(initial_model.vectors), len(initial_model.features)
        )
        return Machine(initial_model.features, params[0], matrix[0], matrix[1:])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = unpack_params(params)
        loss, gradients = model.loss(examples, labels, sample_weights)
        magnitudes = np.hypot(model.weights, _PENALTY_SMOOTHING)
        norms = np.hypot(np.linalg.norm(model.vectors, axis=0), _PENALTY_SMOOTHING)
        return (
            loss + weight_penalties @ magnitudes + vector_penalties @ norms,
            pack_params(
                gradients.bias,
                gradients.weights + weight_penalties * model.weights / magnitudes,
                gradients.vectors + vector_penalties * model.vectors / norms,
            ),
        )

    return unpack_params(
        minimize(
            objective,
            pack_params(
                initial_model.bias, initial_model.weights, initial_model.vectors
            ),
            max_iter,
        )
    )
