"""Logistic regression for large datasets, using Newton's method.

Each pass aggregates the loss, gradient and Hessian. Convergence takes a few passes regardless of
feature scaling, whereas first-order methods need tens to hundreds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from tabwarden.models.blocks import (
    BlockModel,
    build_block_rdd,
    expand_features,
    log_loss,
    logistic,
    iter_row_slices,
    sum_task_arrays,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STEP_HALVINGS = 30
_MAX_COORDINATE_SWEEPS = 2000


@dataclass(frozen=True, eq=False)
class LogisticModel(BlockModel):
    """Logistic regression model with one coefficient per encoded feature, plus an intercept."""

    widths: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @staticmethod
    def takes(estimator: LogisticRegression) -> bool:
        return estimator.getFitIntercept()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        widths: Sequence[int],
        label_counts: Mapping[int, int],
        class_weights: Sequence[float],
        estimator: LogisticRegression,
    ) -> LogisticModel:
        """Fit the model by minimising the objective configured on ``estimator``."""
        weighted_counts = np.array(
            [label_counts.get(label, 0) * class_weights[label] for label in (0, 1)]
        )
        with np.errstate(divide="ignore"):
            log_odds = np.log(weighted_counts[1]) - np.log(weighted_counts[0])
        blocks = build_block_rdd(examples, sum(label_counts.values()), _pack_block)
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sums = sum_task_arrays(
                blocks.map(lambda block: block[0].sum(axis=0, dtype=float))
            )
            means = sums / sum(label_counts.values())
            terms = np.concatenate([[log_odds], np.zeros(len(means) + sum(widths))])
            if np.isfinite(log_odds):
                loss_fn = partial(
                    _compute_loss_and_derivatives,
                    widths,
                    means,
                    np.array(class_weights) / weighted_counts.sum(),
                )
                terms = _minimise(blocks, loss_fn, terms, estimator)
        finally:
            blocks.unpersist()
        intercept = terms[0] - means @ terms[1 : 1 + len(means)]
        return cls(np.array(widths, int), terms[1:], intercept)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this rounds equal rows identically at any position in a batch.
        return (features * self.coefficients).sum(axis=1) + self.intercept

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return logistic(self.log_odds(features))


def _pack_block(
    numbers: np.ndarray, codes: np.ndarray, labels: np.ndarray, _: tuple
) -> tuple:
    """Downcast a block to the smallest lossless dtypes."""
    with np.errstate(over="ignore"):
        downcast = numbers.astype(np.float32)
    codes = np.maximum(codes, 0).astype(np.min_scalar_type(codes.max(initial=0)))
    return downcast if np.array_equal(downcast, numbers) else numbers, codes, labels


def _compute_loss_and_derivatives(
    widths: Sequence[int],
    centres: np.ndarray,
    weight_of: np.ndarray,
    terms: np.ndarray,
    blocks: Iterable[tuple],
) -> Iterator[np.ndarray]:
    """Yield a partition's loss, gradient and Hessian as one flat array.

    ``terms[0]`` is the intercept for mean-centred numeric features. Centring keeps the Hessian
    well conditioned.
    """
    loss = 0.0
    gradient = np.zeros(len(terms))
    hessian = np.zeros((len(terms), len(terms)))
    for numbers, codes, labels in blocks:
        for rows in iter_row_slices(len(labels), 1024):
            batch_labels = labels[rows]
            weights = weight_of[labels[rows]]
            centred = np.column_stack(
                [np.ones(len(batch_labels)), numbers[rows] - centres]
            )
            features = expand_features(centred, codes[rows], widths)
            log_odds = features @ terms
            probabilities = logistic(log_odds)
            loss += weights @ log_loss(log_odds, batch_labels)
            gradient += (weights * (probabilities - batch_labels)) @ features
            features *= np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
            hessian += features.T @ features
    yield np.concatenate([[loss], gradient, hessian.ravel()])


def _minimise(
    blocks: RDD, loss_fn: partial, terms: np.ndarray, estimator: LogisticRegression
) -> np.ndarray:
    """Run Newton's method with backtracking until the predicted decrease is within tolerance."""
    reg_strength = estimator.getRegParam() * (np.arange(len(terms)) > 0)
    l1 = reg_strength * estimator.getElasticNetParam()
    l2 = reg_strength - l1

    def evaluate_objective(terms: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        totals = sum_task_arrays(blocks.mapPartitions(partial(loss_fn, terms)))
        (loss,), gradient, hessian = np.split(totals, [1, 1 + len(terms)])
        objective = loss + l1 @ np.abs(terms) + l2 @ terms**2 / 2
        return (
            objective,
            gradient + l2 * terms,
            hessian.reshape(len(terms), -1) + np.diag(l2),
        )

    objective, gradient, hessian = evaluate_objective(terms)
    for _ in range(estimator.getMaxIter()):
        step = _solve_newton_subproblem(terms, gradient, hessian, l1) - terms
        predicted_decrease = (
            l1 @ (np.abs(terms) - np.abs(terms + step)) - gradient @ step
        )
        converged = predicted_decrease <= estimator.getTol() * objective
        for _ in range(1 if converged else _MAX_STEP_HALVINGS):
            if (evaluation := evaluate_objective(terms + step))[0] <= objective:
                break
            step /= 2
        else:
            return terms
        terms, (objective, gradient, hessian) = terms + step, evaluation
        if converged:
            break
    return terms


def _solve_newton_subproblem(
    terms: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic approximation, using coordinate descent if there is an L1 penalty."""
    diagonal = hessian.diagonal()
    if not l1.any():
        # Exclude constant features so that rounding error does not make their coefficients nonzero.
        is_nonconstant = (hessian[0] != 0) | (gradient != 0)
        scale = is_nonconstant / np.sqrt(np.where(diagonal > 0, diagonal, 1))
        scaled_hessian = hessian * np.outer(scale, scale)
        return (
            terms
            - scale * np.linalg.lstsq(scaled_hessian, scale * gradient, rcond=None)[0]
        )
    solution = terms.copy()
    current_gradient = gradient.copy()
    for _ in range(_MAX_COORDINATE_SWEEPS):
        total_change = 0.0
        for i in np.flatnonzero(diagonal > 0):
            linear_term = diagonal[i] * solution[i] - current_gradient[i]
            new_value = (
                np.sign(linear_term) * max(abs(linear_term) - l1[i], 0) / diagonal[i]
            )
            current_gradient += hessian[i] * (new_value - solution[i])
            total_change += diagonal[i] * (new_value - solution[i]) ** 2
            solution[i] = new_value
        if total_change < sys.float_info.epsilon:
            break
    return solution
