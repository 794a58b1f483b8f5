"""Inference and maximum-likelihood fitting for a binary linear-chain conditional random field.

The score of a tag sequence is the sum of its toxic tokens' emission scores, plus a transition score
for each pair of adjacent toxic tokens. With two tags, this single value is as expressive as a full
transition matrix. A transition score of 0 makes two texts independent, so a whole batch can be
processed as one chain.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_SCORE = 60.0
_FIT_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 10
_MAX_STEP_SIZE = 2.0


@dataclass(frozen=True)
class Marginals:
    """Probabilities that each token is ``toxic``, and that ``both`` it and the next token are."""

    toxic: np.ndarray
    both: np.ndarray
    log_partition: float


def forward_backward(emissions: np.ndarray, transitions: np.ndarray) -> Marginals:
    """Compute exact marginals. ``transitions[i]`` is the score between tokens i and i + 1."""
    odds, couplings = (
        np.exp(x.clip(-_MAX_SCORE, _MAX_SCORE)) for x in (emissions, transitions)
    )
    forward = odds * _forward_messages(odds, couplings)
    backward = _forward_messages(odds[::-1], couplings[::-1])[::-1]
    belief = forward * backward
    left = forward[:-1]
    right = (odds * backward)[1:]
    pair_belief = couplings * left * right
    pair_marginals = pair_belief / (1 + left + right + pair_belief)
    return Marginals(belief / (1 + belief), pair_marginals, np.log1p(forward).sum())


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``objective``, which returns (value, gradient), using L-BFGS."""
    value, gradient = objective(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(np.abs(step).max() / _MAX_STEP_SIZE, 1)
        if -step @ gradient <= _FIT_TOLERANCE * max(value, 1):
            return point
        while not (trial := objective(point + step))[0] <= value + 1e-4 * (
            step @ gradient
        ):
            step /= 2
        if (grad_diff := trial[1] - gradient) @ step <= 0:
            return point + step
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, grad_diff)]
        point, (value, gradient) = point + step, trial


def _forward_messages(odds: np.ndarray, couplings: np.ndarray) -> np.ndarray:
    """Return the factor by which the preceding tokens multiply each token's odds."""
    ones = np.ones(len(couplings))
    return _solve_recurrence(np.array([couplings * odds[:-1], ones, odds[:-1], ones]))[
        : len(odds)
    ]


def _solve_recurrence(steps: np.ndarray) -> np.ndarray:
    """Return all values of m -> (a m + b) / (c m + d) from m = 1, for columns (a, b, c, d).

    Two steps compose into one of the same form, so the chain is halved recursively instead of
    iterated token by token.
    """
    values = np.ones(steps.shape[1] + 1)
    even_steps = steps[:, 0::2]
    if steps.shape[1] > 1:
        (a, b, c, d), (e, f, g, h) = steps[:, 1::2], steps[:, :-1:2]
        composed = np.array(
            [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
        )
        values[0::2] = _solve_recurrence(composed / composed.max(axis=0))
    previous = values[:-1:2]
    values[1::2] = (even_steps[0] * previous + even_steps[1]) / (
        even_steps[2] * previous + even_steps[3]
    )
    return values


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
