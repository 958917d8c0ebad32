"""A compact hash table backed by two NumPy arrays, with vectorized inserts and lookups."""

from __future__ import annotations

import numpy as np

# Uniformly hashed 64-bit keys and their values. A value of 0 marks an empty slot.
HashTable = tuple[np.ndarray, np.ndarray]


def build_table(keys: np.ndarray, values: np.ndarray) -> HashTable:
    """Build a hash table with linear probing and a load factor of at most 0.5."""
    capacity = 2 << max(len(keys) - 1, 0).bit_length()
    stored_keys = np.zeros(capacity, np.uint64)
    stored_values = np.zeros(capacity, values.dtype)
    slots = keys.view(np.int64) & (capacity - 1)
    while len(keys):
        is_empty = stored_values[slots] == 0
        stored_keys[slots[is_empty]] = keys[is_empty]
        inserted = stored_keys[slots] == keys
        stored_values[slots[inserted]] = values[inserted]
        keys = keys[~inserted]
        values = values[~inserted]
        slots = (slots[~inserted] + 1) & (capacity - 1)
    return stored_keys, stored_values


def look_up(table: HashTable, keys: np.ndarray) -> np.ndarray:
    """Return the value for each key, or 0 if the key is missing."""
    stored_keys, stored_values = table
    slots = keys.view(np.int64) & (len(stored_keys) - 1)
    values = stored_values[slots]
    probing = np.flatnonzero(values)
    while len(probing := probing[stored_keys[slots[probing]] != keys[probing]]):
        slots[probing] = (slots[probing] + 1) & (len(stored_keys) - 1)
        values[probing] = stored_values[slots[probing]]
        probing = probing[values[probing] != 0]
    return values
