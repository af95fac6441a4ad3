"""Penalised least squares for a whole batch of short series at once, for use inside tasks.

Arrays have time on the first axis and one column per series; shorter series are padded with NaN.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class LeastSquaresTerm(NamedTuple):
    """The cost ``weight[t] * (stencil . x[t * stride:] - target[t]) ** 2``, summed over t."""

    stencil: Sequence[float]
    weight: np.ndarray
    target: np.ndarray | float = 0.0


def solve_banded_least_squares(
    terms: Sequence[LeastSquaresTerm], length: int, stride: int = 1
) -> np.ndarray:
    """The ``length`` unknowns of each series that minimise the sum of the terms.

    The normal equations are banded, so elimination takes time in proportion to the length.
    """
    band = max(len(term.stencil) for term in terms)
    series = terms[0].weight.shape[1]
    matrix = np.zeros((length + band, band, series))
    solution = np.zeros((length + band, series))
    for stencil, weight, target in terms:
        starts = np.arange(len(weight)) * stride
        for i in np.flatnonzero(stencil):
            solution[starts + i] += stencil[i] * weight * target
            for j in np.flatnonzero(stencil[i:]):
                matrix[starts + i, j] += stencil[i] * stencil[i + j] * weight

    for row in range(length):
        factors = matrix[row, 1:] / matrix[row, 0]
        solution[row + 1 : row + band] -= factors * solution[row]
        for step in range(1, band):
            matrix[row + step, : band - step] -= factors[step - 1] * matrix[row, step:]
    for row in reversed(range(length)):
        known = (matrix[row, 1:] * solution[row + 1 : row + band]).sum(axis=0)
        solution[row] = (solution[row] - known) / matrix[row, 0]
    return solution[:length]


def iter_padded_blocks(
    series: Sequence[np.ndarray], block_size: int = 512
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The series in blocks of similar length: their positions, and their values side by side."""
    lengths = np.array([len(values) for values in series])
    size_class = np.ceil(np.log2(np.maximum(lengths, 1)))
    for size in np.unique(size_class):
        alike = np.flatnonzero(size_class == size)
        for positions in np.array_split(alike, -(-len(alike) // block_size)):
            block = np.full((lengths[positions].max(), len(positions)), np.nan)
            for column, position in enumerate(positions):
                block[: lengths[position], column] = series[position]
            yield positions, block
