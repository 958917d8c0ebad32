"""Near-duplicate document detection with SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tunelake import workspace
from tunelake.llm.components import find_component_roots
from tunelake.llm.frames import arrow_batch_column, scratch_steps
from tunelake.llm.hamming_trie import BITS, KEYS_PER_TASK, hamming_links
from tunelake.operators.ranking import first_per_group

SHINGLE_WORDS = 3
MAX_BITS = 3
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. ASCII letters
    are lowercased. Text shorter than a shingle forms a single shingle; null or blank text hashes to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text or b"", shingle_size) for text in texts.to_pylist()],
            pa.int64(),
        )

    return arrow_batch_column(fingerprint_batch, "long", text.cast("binary"))


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_BITS,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest id in its connected component).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. The search is exact.
    Text is read once and never shuffled, and fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint zero and are matched normally. Each fingerprint is represented by its
    smallest id, so fingerprints with the same representative id share a component. Rows with a null id create no
    edges; they get the component of an identical fingerprint, or null if there is none.
    """
    fingerprint_col = fingerprint(col("text"), shingle_size).alias("fingerprint")
    fingerprints = workspace.materialize(
        docs.select(col("doc_id").cast("long"), fingerprint_col)
    )
    with scratch_steps(docs.sparkSession) as materialize:
        keys = materialize(
            fingerprints.groupBy(col("fingerprint").alias("key"))
            .agg(F.min("doc_id").alias("id"))
            .dropna()
        )
        roots = find_component_roots(
            hamming_links(keys, max_distance, materialize, keys_per_task), materialize
        ).toDF("id", "root")
        groups = keys.join(roots, "id", "left").select("key", coalesce("root", "id"))
        groups = workspace.materialize(groups.toDF("fingerprint", "component_id"))
    return fingerprints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_BITS
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Rows with a null id are all kept."""
    groups = find_near_duplicate_groups(docs, shingle_size, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    has_id = col("doc_id").isNotNull()
    unique_docs = first_per_group(
        docs.filter(has_id).select("doc_id", struct("*").alias("row")),
        ["doc_id"],
        ["row.text"],
    )
    return (
        unique_docs.join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
        .union(docs.filter(~has_id))
    )
