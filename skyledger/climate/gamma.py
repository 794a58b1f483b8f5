"""Vectorised gamma and normal distribution functions, which Spark SQL does not provide."""

from statistics import NormalDist

import numpy as np

from skyledger.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Stirling's series is accurate to ten digits once its argument is shifted up by this amount.
_RECURRENCE_SHIFT = 8
# Each iteration reduces the error of the shape estimate by a factor of at least five.
_FIT_ITERATIONS = 20
# At or above this shape, a gamma variable's cube root is normal to within 1e-5 standard deviations
# (the Wilson-Hilferty approximation).
_NORMAL_APPROX_MIN_SHAPE = 1e5
_QUANTILE_GRID_SIZE = 8001


def fit_shape(log_gap: np.ndarray) -> np.ndarray:
    """Estimate the maximum-likelihood gamma shape from a sample's log(mean) - mean(log)."""
    shape = 0.5 / log_gap
    for _ in range(_FIT_ITERATIONS):
        shape = shape * _log_minus_digamma(shape) / log_gap
    return shape


def gamma_cdf(shape: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Return the probability that a gamma variable is at most ``ratio`` times its mean."""
    z_scores, probabilities = _build_normal_cdf_table(8.0)
    cube_root_z = (np.cbrt(ratio) - 1 + 1 / (9 * shape)) * np.sqrt(9 * shape)
    result = np.interp(cube_root_z, z_scores, probabilities)
    use_series = (shape < _NORMAL_APPROX_MIN_SHAPE) & (ratio > 0)
    result[use_series] = _incomplete_gamma(
        shape[use_series], (shape * ratio)[use_series]
    )
    return np.where(ratio > 0, result, 0.0)


def normal_quantile(probability: np.ndarray, limit: float) -> np.ndarray:
    """Return the standard normal quantile, clipped to ``[-limit, limit]``."""
    z_scores, probabilities = _build_normal_cdf_table(limit)
    return np.interp(probability, probabilities, z_scores)


def _build_normal_cdf_table(limit: float) -> tuple[np.ndarray, np.ndarray]:
    z_scores = np.linspace(-limit, limit, _QUANTILE_GRID_SIZE)
    return z_scores, np.fromiter(map(NormalDist().cdf, z_scores.tolist()), float)


def _incomplete_gamma(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sum the regularised lower incomplete gamma power series until each element converges."""
    # Cap x: beyond this bound the function is 1 to twelve digits, and the terms would overflow.
    x = np.minimum(x, shape + 10 * np.sqrt(shape) + 30)
    total = np.ones(len(x))
    term = np.ones(len(x))
    divisor = shape.copy()
    active = np.arange(len(x))
    while len(active):
        divisor[active] += 1
        term[active] *= x[active] / divisor[active]
        total[active] += term[active]
        active = active[term[active] > np.finfo(float).eps * total[active]]
    return total * np.exp(shape * np.log(x) - x - _log_gamma(shape + 1))


def _log_minus_digamma(x: np.ndarray) -> np.ndarray:
    t = 1 / (x + _RECURRENCE_SHIFT)
    series = t / 2 + t**2 / 12 - t**4 / 120 + t**6 / 252 - t**8 / 240
    return (
        series
        - np.log1p(_RECURRENCE_SHIFT / x)
        + sum(1 / (x + step) for step in range(_RECURRENCE_SHIFT))
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shifted = x + _RECURRENCE_SHIFT
    t = 1 / (x + _RECURRENCE_SHIFT)
    series = np.log(2 * np.pi) / 2 + t / 12 - t**3 / 360 + t**5 / 1260 - t**7 / 1680
    shift_correction = sum(np.log(x + step) for step in range(_RECURRENCE_SHIFT))
    return (shifted - 0.5) * np.log(shifted) - shifted + series - shift_correction
