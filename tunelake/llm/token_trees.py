"""Byte-level BPE as a tree reduction, vectorized across all pre-tokens in a batch.

Encodings form a monoid: the encodings of two adjacent byte strings are combined by re-encoding a window around
the boundary. A token sequence is correct if and only if every adjacent pair, encoded in isolation, yields the same
two tokens. So once re-encoding leaves a window's first and last tokens unchanged, every adjacent pair is known to
be correct and no token outside the window can change. The window doubles in size until that holds.

Each pre-token is split into a binary tree with leaves of a few bytes, and each level is combined across all trees
in one step. Merges never span pre-tokens, so the encodings of whole pre-tokens are simply concatenated.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunelake.llm.arrays import expand_segments, pack_bytes, mix64, unpack_bytes
from tunelake.llm.hash_table import build_table, look_up

PACKED_ID_DTYPE = np.dtype("<u4")
LEAF_BYTES = 8
_IDS_PER_LEAF = 1024
# Windows up to these widths are batched as matrix rows. Wider windows are encoded individually.
_MATRIX_WIDTHS = (4, 8, 16, 64)
# A token is stored at its first byte's position, and other positions hold this sentinel. As a rank, it sorts last.
_NO_TOKEN = np.iinfo(np.int32).max


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left.astype(np.int64) << 32 | right)


class TokenTrees:
    """A BPE encoder and decoder for a vocabulary whose token ids are its merge ranks."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES) -> None:
        self._ranks, self._leaf_bytes = ranks, leaf_bytes
        self._bytes = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._is_known = self._bytes.astype(bool)
        self._vocabulary = pa.array(self._bytes, pa.binary())
        self._single_bytes = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:pos], token[pos:])
            for token in ranks
            for pos in range(1, len(token))
        )
        merges = [
            (ranks[a], ranks[b], ranks[a + b])
            for a, b in splits
            if a in ranks and b in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._merges = build_table(_pair_keys(left, right), _NO_TOKEN - merged)

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-token."""
        bounds, data = unpack_bytes(pretokens)
        tokens = np.full(len(data), _NO_TOKEN, np.int32)
        # A pre-token found in the vocabulary encodes to that token, even if no merge sequence produces it.
        tokens[bounds[:-1]] = (
            pc.index_in(pretokens, self._vocabulary).fill_null(_NO_TOKEN).to_numpy()
        )
        pending = np.flatnonzero(tokens[bounds[:-1]] == _NO_TOKEN)

        size = self._leaf_bytes
        starts, stops = _split_ranges(bounds[pending], bounds[pending + 1], size)
        positions, encoded = self._encode_windows(data, starts, stops)
        tokens[positions] = encoded
        while len(pending := pending[bounds[pending + 1] - bounds[pending] > size]):
            starts, stops = _split_ranges(
                bounds[pending], bounds[pending + 1], 2 * size
            )
            has_right_child = stops - starts > size
            self._join(
                data,
                tokens,
                starts[has_right_child],
                starts[has_right_child] + size,
                stops[has_right_child],
            )
            size *= 2

        token_starts = np.flatnonzero(tokens != _NO_TOKEN)
        packed = tokens[token_starts].astype(PACKED_ID_DTYPE).view(np.uint8)
        return pack_bytes(
            np.searchsorted(token_starts, bounds) * PACKED_ID_DTYPE.itemsize, packed
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode ``ids`` to bytes, or return ``None`` if any id is not in the vocabulary."""
        if len(ids) and not (
            0 <= ids.min()
            and ids.max() < len(self._bytes)
            and self._is_known[ids].all()
        ):
            return None
        return self._concatenated(ids)

    def _concatenated(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _IDS_PER_LEAF:
            return b"".join(self._bytes[ids].tolist())
        return self._concatenated(ids[: len(ids) // 2]) + self._concatenated(
            ids[len(ids) // 2 :]
        )

    def _join(self, data: np.ndarray, tokens: np.ndarray, *bounds: np.ndarray) -> None:
        """Combine the ``tokens`` of adjacent halves in place, given their start, middle and end offsets."""
        token_starts = np.append(np.flatnonzero(tokens != _NO_TOKEN), len(tokens))
        low, middle, high = (np.searchsorted(token_starts, bound) for bound in bounds)
        radius = 1
        while len(middle):
            first = np.maximum(middle - radius, low)
            stop = np.minimum(middle + radius, high)
            positions, encoded = self._encode_windows(
                data, token_starts[first], token_starts[stop]
            )
            edge_positions = token_starts[[first, stop - 1]]
            same_first, same_last = (
                encoded[np.searchsorted(positions, edge_positions)]
                == tokens[edge_positions]
            )
            stable = ((first == low) | same_first) & ((stop == high) | same_last)
            update_mask = np.repeat(stable, token_starts[stop] - token_starts[first])
            tokens[positions[update_mask]] = encoded[update_mask]
            low = low[~stable]
            middle = middle[~stable]
            high = high[~stable]
            radius = 2 * radius

    def _encode_windows(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each window independently, and return the byte positions and the token at each position."""
        widths = stops - starts
        window_ids, offsets = expand_segments(widths)
        positions = starts[window_ids] + offsets
        tokens = self._single_bytes[data[positions]]
        buckets = np.searchsorted(_MATRIX_WIDTHS, widths)
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            filled = np.arange(width + 1) < widths[buckets == bucket, None]
            in_bucket = buckets[window_ids] == bucket
            matrix = np.full(filled.shape, _NO_TOKEN, np.int32)
            matrix[filled] = tokens[in_bucket]
            tokens[in_bucket] = self._merge_rows(matrix)[filled]
        for start, stop in zip(
            starts[buckets == len(_MATRIX_WIDTHS)],
            stops[buckets == len(_MATRIX_WIDTHS)],
        ):
            tokens[slice(*np.searchsorted(positions, [start, stop]))] = (
                self._merge_wide(data[start:stop].tobytes())
            )
        return positions, tokens

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _NO_TOKEN - look_up(self._merges, _pair_keys(left, right))

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row in rank order, leftmost first on ties. Rows must end with ``_NO_TOKEN``."""
        tokens, width = matrix.ravel(), matrix.shape[1]
        pair_ranks = np.full(len(tokens), _NO_TOKEN, np.int32)
        pos = np.flatnonzero(tokens[1:] != _NO_TOKEN)
        pair_ranks[pos] = self._merged(tokens[pos], tokens[pos + 1])
        prev_links = np.arange(-1, len(tokens) - 1)
        next_links = np.arange(1, len(tokens) + 1)
        rows = np.arange(len(matrix))
        while len(rows):
            pos = rows * width + pair_ranks.reshape(matrix.shape).take(
                rows, axis=0
            ).argmin(axis=1)
            rows, pos = (values[pair_ranks[pos] != _NO_TOKEN] for values in (rows, pos))
            prev_pos = prev_links[pos]
            right_pos = next_links[pos]
            next_pos = next_links[next_links[pos]]
            tokens[pos], tokens[right_pos], pair_ranks[right_pos] = (
                pair_ranks[pos],
                _NO_TOKEN,
                _NO_TOKEN,
            )
            next_links[pos], prev_links[next_pos] = next_pos, pos
            pair_ranks[prev_pos] = self._merged(tokens[prev_pos], tokens[pos])
            pair_ranks[pos] = self._merged(tokens[pos], tokens[next_pos])
        return tokens.reshape(matrix.shape)

    def _merge_wide(self, data: bytes) -> list[int]:
        """Like :meth:`_merge_rows` for a single window, using a heap instead of a linear scan per merge."""
        ranks, size = self._ranks, len(data)
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        pairs = (data[pos : pos + 2] for pos in range(size - 1))
        heap = [
            (ranks[pair], pos, pos + 1, pos + 2)
            for pos, pair in enumerate(pairs)
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := ranks.get(data[starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := ranks.get(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [
            ranks[data[start:end]] if end else _NO_TOKEN
            for start, end in enumerate(ends)
        ]


def _split_ranges(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of ``size`` bytes. The last chunk of each range may be shorter."""
    range_ids, chunk_indices = expand_segments(-((starts - stops) // size))
    starts = starts[range_ids] + chunk_indices * size
    return starts, np.minimum(starts + size, stops[range_ids])
