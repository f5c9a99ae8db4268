"""Sparse matrices of counts in compressed rows, and their products."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Terms summed at once by a product; one row alone may have more.
BLOCK_TERMS = 1 << 21


@dataclass
class Incidence:
    """Row ``i`` has a 1 in each of the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, lengths: np.ndarray) -> Incidence:
        """Rows that cover the columns one after another, ``lengths[i]`` of them in row ``i``."""
        starts = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    @classmethod
    def of_labels(cls, labels: np.ndarray, width: int) -> Incidence:
        """One column per row."""
        return cls(np.arange(len(labels) + 1), labels, width)

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        if len(self.columns) and (np.diff(self.columns) < 0).any():
            rows = rows[np.argsort(self.columns, kind="stable")]
        counts = np.bincount(self.columns, minlength=self.width)
        return Incidence(np.concatenate(([0], np.cumsum(counts))), rows, len(self.starts) - 1)

    def times(self, other: Incidence, block_terms: int = BLOCK_TERMS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Non-zero cells of the product, by blocks of rows: row, column and value.

        A row of the product is the sum of the rows of ``other`` that the
        row's columns name (Gustavson, 1978), so no cell outside those sums is
        ever looked at.
        """
        sizes = np.diff(other.starts)
        terms = np.concatenate(([0], np.cumsum(sizes[self.columns])))[self.starts]
        low = 0
        while low < len(self.starts) - 1:
            high = max(low + 1, int(np.searchsorted(terms, terms[low] + block_terms, side="right")) - 1)
            named = self.columns[self.starts[low] : self.starts[high]]
            n = sizes[named]
            rows = np.repeat(np.repeat(np.arange(low, high), np.diff(self.starts[low : high + 1])), n)
            at = np.arange(len(rows)) + np.repeat(other.starts[named] - (np.cumsum(n) - n), n)
            cells = rows * other.width + other.columns[at]
            if (cells[1:] < cells[:-1]).any():
                cells.sort()
            first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1]))) if len(cells) else np.empty(0, np.int64)
            row, column = np.divmod(cells[first], max(1, other.width))
            yield row, column, np.diff(np.append(first, len(cells)))
            low = high
