"""Points of the gamma distribution, for the uncertainty of estimated rates."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sitrep.functions._cols import ColumnOrName, col_of

#: From this shape on, the expansion for large shapes is exact to about ten digits.
_LARGE = 2000.0


def _normal_point(p: float) -> float:
    """The point below which a standard normal value lies with probability ``p``."""
    low, high = -40.0, 40.0
    for _ in range(200):
        middle = (low + high) / 2
        if math.erfc(-middle / math.sqrt(2)) / 2 < p:
            low = middle
        else:
            high = middle
    return (low + high) / 2


def _below(shape: np.ndarray, x: np.ndarray, log_gamma: np.ndarray) -> np.ndarray:
    """Probability of a value below ``x``: the power series of the incomplete gamma function."""
    term = np.exp(shape * np.log(x) - x - log_gamma) / shape
    total, n = term.copy(), shape.copy()
    while np.any(term > total * 1e-17):
        n += 1
        term *= x / n
        total += term
    return total


def gamma_points(shape: np.ndarray, p: float) -> np.ndarray:
    """The value below which a gamma distribution with ``shape`` and scale 1 lies with probability ``p``."""
    shape = np.asarray(shape, dtype=float)
    z = _normal_point(p)
    root = np.sqrt(shape)
    # Expansion about the normal distribution in powers of 1 / sqrt(shape).
    x = (
        shape
        + z * root
        + (z**2 - 1) / 3
        + (z**3 - 7 * z) / (36 * root)
        - (3 * z**4 + 7 * z**2 - 16) / (810 * shape)
        + (9 * z**5 + 256 * z**3 - 433 * z) / (38880 * shape * root)
    )
    small = shape < _LARGE
    if small.any():
        a = shape[small]
        log_gamma = np.array([math.lgamma(v) for v in a])
        cube = a * (1 - 1 / (9 * a) + z / (3 * np.sqrt(a))) ** 3
        guess = np.where(cube > 0, cube, a * p)
        for _ in range(60):
            density = np.exp((a - 1) * np.log(guess) - guess - log_gamma)
            step = (_below(a, guess, log_gamma) - p) / density
            moved = np.where(step < guess, guess - step, guess / 2)
            done = np.abs(moved - guess) <= 1e-14 * guess
            guess = moved
            if done.all():
                break
        x[small] = guess
    return x


def gamma_point(shape: ColumnOrName, mean: ColumnOrName, p: float) -> Column:
    """The value below which a gamma distribution with ``shape`` and ``mean`` lies with probability ``p``.

    Each batch computes its distinct shapes once; NULL where either side is NULL.
    """

    @F.pandas_udf("double")
    def unit_points(shapes: pd.Series) -> pd.Series:
        distinct, where = np.unique(shapes.to_numpy(dtype=float), return_inverse=True)
        known = distinct > 0
        points = np.full(len(distinct), np.nan)
        points[known] = gamma_points(distinct[known], p)
        return pd.Series(points[where]).where(shapes.notna().to_numpy())

    a = col_of(shape).cast("double")
    return unit_points(a) * col_of(mean) / a
