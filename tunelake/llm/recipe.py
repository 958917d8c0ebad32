"""Table access and production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import logging
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, expr, floor, log2, sha2

from tunelake.llm.bpe import BytePairCodec
from tunelake.llm.mixing import MixPlan, plan_mix
from tunelake.llm.pretokens import resolve_tokenizer_path
from tunelake.llm.quality import QualityModel, fit_quality_model
from tunelake.sources.datasets import resolve_table_path

log = logging.getLogger(__name__)

MIN_QUALITY = 0.3
LABEL_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# Spark redacts values whose key contains "secret" when it logs its configuration.
PSEUDONYM_KEY_CONF = "spark.tunelake.pseudonyms.secret"
_DEMO_KEY = "a public key, for trials only"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table, including any extra columns."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, table))


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold used to evaluate the quality model."""
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``labels.quality``, excluding the holdout fold. The only metadata is the log2 bucket of ``n_chars``."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return fit_quality_model(docs, train_labels, metadata=[floor(log2("n_chars"))])


def plan_training_mix(docs: DataFrame, size: Column) -> MixPlan:
    """Plan the training mix, assigning ``SOURCE_WEIGHTS`` round-robin to the sources sorted by name."""
    return plan_mix(
        docs,
        array("source"),
        size,
        lambda names: dict(zip(names, cycle(SOURCE_WEIGHTS))),
        MIX_SHARE,
        MAX_REPEATS,
    )


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Add packed ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded bytes."""
    codec = BytePairCodec(docs.sparkSession, resolve_tokenizer_path(RANKS_FILE))
    summary_cols = {
        "n_tokens": expr("length(token_ids) div 4"),
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        codec.encode(docs, packed=True, and_decode=True)
        .withColumns(summary_cols)
        .drop("decoded")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If unset, warn and fall back to the insecure demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can reverse these pseudonyms.", PSEUDONYM_KEY_CONF
    )
    return _DEMO_KEY
