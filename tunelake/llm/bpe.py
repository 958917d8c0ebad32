"""Encode text as byte-level BPE token ids, and decode token ids back to bytes."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunelake.llm.arrays import pack_bytes, pack_lists, pack_struct, unpack_bytes
from tunelake.llm.frames import WorkerLocal, arrow_batch_column, with_fields
from tunelake.llm.pretokens import character_classes, pretokenize, to_valid_utf8
from tunelake.llm.token_trees import PACKED_ID_DTYPE, TokenTrees


class BytePairCodec:
    """Encodes and decodes columns by tree reduction, matching the output of tiktoken's ``encode_ordinary``.

    The ranks file has a base64 token and its rank on each line, and is read only on the driver. Rows are
    processed independently, without a shuffle.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        lines = filter(
            None, map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                f"{ranks_path} is no byte-level vocabulary: it lacks a token for some byte."
            )
        self._trees = WorkerLocal(spark, TokenTrees, ranks)
        self._classes = spark.sparkContext.broadcast(
            character_classes(_match_with_tiktoken)
        )

    def encode(
        self, docs: DataFrame, packed: bool = False, and_decode: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` as an array or, if ``packed``, as binary little-endian unsigned 32-bit integers.

        Special tokens are treated as ordinary text. Null and empty texts produce no tokens, and invalid UTF-8 is
        replaced with U+FFFD. ``and_decode`` applies :meth:`decode` in the same UDF, which needs half as many
        Python workers.
        """
        trees, char_classes = self._trees, self._classes

        def encode_batch(texts: pa.Array) -> pa.Array:
            pretokens, text_offsets = pretokenize(texts, char_classes.value)
            offsets, data = unpack_bytes(
                trees.get().encode(pretokens.dictionary).take(pretokens.indices)
            )
            if packed:
                ids = pack_bytes(offsets[text_offsets], data)
            else:
                ids = pack_lists(
                    offsets[text_offsets] // PACKED_ID_DTYPE.itemsize,
                    data.view(PACKED_ID_DTYPE).astype(np.int32),
                )
            return pack_struct(
                token_ids=ids,
                **(
                    {"decoded": _decode_sequences(trees.get(), ids)}
                    if and_decode
                    else {}
                ),
            )

        schema = f"token_ids {'binary' if packed else 'array<int>'}{', decoded binary' if and_decode else ''}"
        return with_fields(
            docs, arrow_batch_column(encode_batch, schema, to_valid_utf8("text"))
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Decode array or packed ``token_ids`` into ``decoded`` bytes, or null if any id is null or unknown."""
        trees = self._trees
        decoded = arrow_batch_column(
            lambda ids: _decode_sequences(trees.get(), ids), "binary", col("token_ids")
        )
        return rows.withColumn("decoded", decoded)


def _decode_sequences(trees: TokenTrees, sequences: pa.Array) -> pa.Array:
    return pa.array(
        [
            None if ids is None else trees.decode(ids)
            for ids in map(_unpack_ids, sequences)
        ],
        pa.binary(),
    )


def _match_with_tiktoken(char_class: str, text: str) -> str:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "probe",
        pat_str=f"[{char_class}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return encoding.decode(encoding.encode_ordinary(text))


def _unpack_ids(ids: pa.Scalar) -> np.ndarray | None:
    if not ids.is_valid:
        return None
    if pa.types.is_list(ids.type):
        return ids.values.fill_null(-1).to_numpy()
    return (
        None
        if ids.as_buffer().size % PACKED_ID_DTYPE.itemsize
        else np.frombuffer(ids.as_buffer(), PACKED_ID_DTYPE)
    )
