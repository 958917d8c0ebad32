"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, write_parquet

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "two  words\n",
    "ÉCOLE école no break here \x1c\x85 \x00 nul",
    "汉字没有空格。🙂 emoji 👩‍👩‍👧 it's they'll 12345 67.8",
    "before<|endoftext|> after <|endoftext|><|endoftext|>",
    "trailing   \n\n\n   leading",
    # A letter and a digit assigned only in recent Unicode versions.
    "a꟏b's \U00011de01 ꟏'s",
    "x" * 5000,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf"), 1.0],
]


def random_text(num_words: int, seed: object) -> str:
    """Generate a reproducible text of random words that rarely repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts, using each text's index as its ``doc_id``."""
    return create_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(3)


def collect_by_doc_id(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns sorted by ``doc_id``: values for one column, tuples for several."""
    sorted_rows = sorted(rows.collect(), key=lambda row: row.doc_id)
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in sorted_rows
    ]


def write_corpus(output_dir: Path, empty: bool = False) -> str:
    """Write tables with edge-case texts and vectors, duplicates, boilerplate, low-quality text and non-id nulls."""
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(60_000, "long"),
        *[random_text(80, "copied")] * 3,
    ]
    texts += [
        f"Page {n} of the archive\n{random_text(70, n)}\n{random_text(40, n % 3)}"
        for n in range(40)
    ]
    texts += [
        " ".join(f"{word.upper()}!!" for word in random_text(50, -n).split())
        for n in range(1, 15)
    ]
    sources = ["web", "web", "books", "Émile", None]
    docs = [
        (n * 50, text, None, sources[n % 5], len(text) if text else None)
        for n, text in enumerate(texts)
    ]
    labels = [
        (doc[0], None if n % 9 == 0 else int("!!" not in (doc[1] or "")), 0)
        for n, doc in enumerate(docs)
    ]
    base_vectors = np.random.default_rng(1).normal(size=(40, 16))
    vectors = [
        *EDGE_CASE_VECTORS,
        *base_vectors.tolist(),
        *base_vectors[:5].tolist(),
        *(3 * base_vectors[:5] + 0.01).tolist(),
    ]

    tables = {
        "documents": (docs, DOCUMENT_SCHEMA),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "embeddings": (
            [(n * 50, vector) for n, vector in enumerate(vectors)],
            VECTOR_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(output_dir / f"{name}.parquet", [] if empty else rows, schema)
    return str(output_dir)
