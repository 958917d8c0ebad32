"""Exact token counts using a two-tier lookup in each task, which avoids shuffling pre-tokens.

The first tier is a compact, broadcast hash table with the token counts of frequent pre-tokens. Misses fall back
to a per-worker cache that persists across tasks, and only cache misses call the tokenizer's model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tunelake.llm.arrays import hash_bytes, segment_sums, iter_slices
from tunelake.llm.frames import WorkerLocal, arrow_batch_column
from tunelake.llm.hash_table import HashTable, build_table, look_up
from tunelake.llm.pretokens import to_valid_utf8
from tunelake.llm.token_rules import CountingRule, load_counting_rule

TABLE_ENTRIES = 1 << 18
SAMPLE_DOCUMENTS = 10_000
CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 100
_SAMPLE_TASKS = 4
_MAX_ENTRY_LENGTH = 255


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns. Token counts match the tokenizer's own library.

    ``tokenizer_path`` is either a tokenizers ``.json`` file, for byte-level BPE or a model that drops whitespace,
    or a SentencePiece ``.model`` that preserves whitespace. Other tokenizers are rejected.

    No special tokens are added, and there is no truncation or padding. A special token string in the text counts
    as one token with a ``.json`` tokenizer and as ordinary text with SentencePiece. Null and empty texts count
    as 0, and invalid UTF-8 is decoded as U+FFFD. Each row is counted independently.

    The lookup table holds up to ``table_entries`` of the most frequent pre-tokens in a sample of about
    ``sample_documents`` documents. Both settings affect performance only, never the counts.
    """
    spark = docs.sparkSession
    text = to_valid_utf8("text")
    rule_cls, rule_args = load_counting_rule(tokenizer_path)
    counter = WorkerLocal(
        spark, lambda *args: _TokenCounter(rule_cls(*args)), *rule_args
    )
    sample = docs.sample(
        min(sample_documents / max(docs.count(), 1), 1.0), seed=0
    ).select(text)
    table = spark.sparkContext.broadcast(
        _build_frequent_pretoken_table(sample, counter, table_entries)
    )
    counts = arrow_batch_column(
        lambda texts: pa.array(counter.get().count(texts, table.value)), "long", text
    )
    return docs.withColumns(
        {
            "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
            "n_tokens": counts,
        }
    )


def _most_frequent(counts: pa.Table, limit: int) -> pa.Table:
    """Sum ``seen`` grouped by the other columns, and return the top ``limit`` rows."""
    totals = counts.group_by(counts.column_names[:-1], use_threads=False).aggregate(
        [("seen", "sum")]
    )
    return totals.rename_columns(counts.column_names).sort_by([("seen", "descending")])[
        :limit
    ]


def _build_frequent_pretoken_table(
    sample: DataFrame, counter: WorkerLocal[_TokenCounter], limit: int
) -> HashTable:
    """Build a hash table of the sample's most frequent pre-tokens. Each task emits at most ``limit`` candidates."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = pa.schema({"piece": pa.binary(), "seen": pa.int64()}).empty_table()
        for texts in (
            batch[0][rows] for batch in batches for rows in iter_slices(batch[0])
        ):
            pretokens, *_ = counter.get().rule.cut(texts)
            batch_counts = pa.table(
                [pretokens.dictionary, np.bincount(pretokens.indices)],
                schema=counts.schema,
            )
            counts = _most_frequent(pa.concat_tables([counts, batch_counts]), limit)
        counts = counts.filter(
            (pc.field("seen") > 1)
            & (pc.binary_length(pc.field("piece")) <= _MAX_ENTRY_LENGTH)
        )
        pretokens = counts["piece"].combine_chunks()
        columns = {
            "hash": hash_bytes(pretokens).view(np.int64),
            "tokens": counter.get().lengths(pretokens),
        }
        yield pa.record_batch({**columns, "seen": counts["seen"].to_numpy()})

    candidates = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        find_candidates, "hash long, tokens long, seen long"
    )
    frequent = _most_frequent(
        candidates.filter(col("tokens").between(1, _MAX_ENTRY_LENGTH)).toArrow(), limit
    )
    return build_table(
        frequent["hash"].to_numpy().view(np.uint64),
        frequent["tokens"].to_numpy().astype(np.uint8),
    )


class Cache(dict):
    """A memoizing cache that is cleared when its entries exceed roughly ``capacity`` bytes."""

    def __init__(
        self, compute: Callable[[bytes], int], capacity: int = CACHE_BYTES
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._used = 0

    def __missing__(self, key: bytes) -> int:
        if self._used > self._capacity:
            self.clear()
            self._used = 0
        self._used += _CACHE_ENTRY_BYTES + len(key)
        return self.setdefault(key, self._compute(key))


class _TokenCounter:
    """A per-worker tokenizer and its token count cache."""

    def __init__(self, rule: CountingRule) -> None:
        self.rule, self._cache = rule, Cache(rule.length)

    def count(self, texts: pa.Array, table: HashTable) -> np.ndarray:
        """Return the token count of each text."""
        pretokens, offsets, special_counts = self.rule.cut(texts)
        lengths = look_up(table, hash_bytes(pretokens.dictionary)).astype(np.int64)
        lengths[lengths == 0] = self.lengths(pretokens.dictionary.filter(lengths == 0))
        return segment_sums(lengths[pretokens.indices], offsets) + special_counts

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, using the cache."""
        return np.fromiter(
            map(self._cache.__getitem__, pretokens.to_numpy(zero_copy_only=False)),
            np.int64,
            len(pretokens),
        )
