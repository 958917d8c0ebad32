"""A pivot-permutation index: a vector's signature is its nearest pivots (reference points), ordered by distance.

Similar vectors rank the pivots in nearly the same order (Chavez et al., TPAMI 2008). Each vector is added to the
posting lists of its first few pivots, and two vectors in a list are candidates if their signatures overlap enough.

The number of pivots is capped, so posting lists grow long on very large tables. A second, independent set of pivots
then splits each list into sublists in the same way, which keeps the work per vector roughly constant.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import acos, ceil, cos, isqrt

import numpy as np
import pyarrow as pa

from tunelake.llm.arrays import pack_lists, pack_struct
from tunelake.llm.vectors import as_matrix, rescale_rows

_PIVOTS_PER_ROOT = 8
_PRODUCTS_PER_BATCH = 1 << 22
_DENSITY_SAMPLE_SIZE = 512
_ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class IndexSettings:
    """Pivot index settings.

    The defaults give about 95% recall at a cosine similarity of exactly 0.9 with the maximum number of pivots, and
    higher recall for closer pairs or fewer pivots.

    ``max_pivots`` also caps the size of the sample that pivots are chosen from. Sublists target ``sublist_rows``
    vectors each and can up to double the number of missed pairs.
    """

    described_by: int = 24
    listed_under: int = 6
    min_shared: int = 5
    max_pivots: int = 16_384
    seed: int = 0
    sublist_rows: int = 2048

    def pivot_count(self, num_vectors: int) -> int:
        """Return the pivot count, which scales with ``sqrt(num_vectors)`` to balance indexing and search costs."""
        return min(
            max(_PIVOTS_PER_ROOT * isqrt(num_vectors), self.described_by),
            self.max_pivots,
        )

    def subpivot_count(self, list_rows: int) -> int:
        """Return the subpivot count, or 1 (no splitting) if sublists would not reduce the comparisons per vector."""
        if list_rows <= self.listed_under * self.sublist_rows:
            return 1
        return min(
            ceil(self.listed_under * list_rows / self.sublist_rows), self.max_pivots
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def random_unit_vectors(count: int, width: int, seed: int) -> np.ndarray:
    """``count`` unit vectors, spread evenly."""
    return _normalize_rows(np.random.default_rng(seed).normal(size=(count, width)))


def choose_pivots(
    sample: np.ndarray, count: int, threshold: float, seed: int
) -> np.ndarray:
    """Select up to ``count`` unit vectors separated by an angle of at least ``2 * acos(threshold)``.

    Multiple pivots in one near-duplicate cluster would split its members across posting lists. Each cluster
    therefore contributes one pivot, densest first, with random unit vectors as a fallback if the sample runs out.
    """
    sample = _normalize_rows(sample)
    neighbor_counts = (sample @ sample[:_DENSITY_SAMPLE_SIZE].T >= threshold).sum(
        axis=1
    )
    fallback_vectors = random_unit_vectors(count, sample.shape[1], seed)
    max_similarity = cos(2 * acos(threshold))
    pivots = np.empty_like(fallback_vectors)
    num_selected = 0
    for candidate in np.vstack(
        [sample[np.argsort(-neighbor_counts, kind="stable")], fallback_vectors]
    ):
        if (
            num_selected < count
            and (pivots[:num_selected] @ candidate < max_similarity).all()
        ):
            pivots[num_selected] = candidate
            num_selected += 1
    return pivots[:num_selected]


def assign_pivots(
    vectors: pa.Array,
    pivots: np.ndarray,
    subpivots: np.ndarray,
    index: IndexSettings,
    threshold: float,
) -> pa.Array:
    """Return each vector's ``nearest`` pivots in order, its ``sublists`` and a ``core`` flag.

    ``core`` is true if the vector is within an angle of ``acos(threshold) / 2`` of its nearest pivot.
    """
    batch_size = max(_PRODUCTS_PER_BATCH // max(len(pivots), len(subpivots)), 1)
    batches = []
    for start in range(0, len(vectors), batch_size):
        unit_vectors = _normalize_rows(
            as_matrix(vectors[start : start + batch_size], pivots.shape[1])
        )
        similarities = unit_vectors @ pivots.T
        signatures = pack_struct(
            nearest=_top_k_indices(similarities, index.described_by),
            sublists=_top_k_indices(unit_vectors @ subpivots.T, index.listed_under),
            core=np.arccos(similarities.max(axis=1).clip(-1, 1))
            < acos(threshold) / 2 - _ANGLE_MARGIN,
        )
        batches.append(signatures)
    return pa.concat_arrays(batches)


def _top_k_indices(similarities: np.ndarray, k: int) -> pa.Array:
    """Return the column indices of the ``k`` largest values in each row, largest first."""
    k = min(k, similarities.shape[1])
    top_k = np.argpartition(similarities, -k, axis=1)[:, -k:]
    order = np.argsort(-np.take_along_axis(similarities, top_k, axis=1), axis=1)
    sorted_indices = np.take_along_axis(top_k, order, axis=1).astype(np.int32)
    return pack_lists(np.arange(len(similarities) + 1) * k, sorted_indices.ravel())


def count_shared_pivots(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of query and candidate rows. In ``queries``, -1 means no pivot."""
    inverted_index = np.zeros(
        (max(queries.max(), candidates.max()) + 2, len(candidates)), np.uint8
    )
    inverted_index[candidates, np.arange(len(candidates))[:, None]] = 1
    counts = np.zeros(
        (len(queries), len(candidates)), np.min_scalar_type(queries.shape[1])
    )
    for pivots in queries.T:
        counts += inverted_index[pivots]
    return counts
