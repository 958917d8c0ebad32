"""Queries that run each corpus operator with its production settings.

The data directory holds the ``documents``, ``labels`` and ``embeddings`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lower, lpad, sha2

from tunelake import workspace
from tunelake.llm import recipe
from tunelake.llm.embedding_dedup import near_duplicate_vectors
from tunelake.llm.line_templates import drop_recurring_lines
from tunelake.llm.pretokens import resolve_tokenizer_path
from tunelake.llm.pseudonyms import pseudonymize
from tunelake.llm.recipe import read_table
from tunelake.llm.simhash import find_near_duplicate_groups
from tunelake.llm.substrings import drop_repeated_spans
from tunelake.llm.token_counts import count_tokens
from tunelake.llm.top_k import top_inner_products
from tunelake.llm.words import normalize_whitespace, word_count


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.9), its group, and whether it is retained."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    encoded = recipe.encode_with_digests(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(recipe.TOKENIZER_FILE),
    )
    over_limit = col("n_tokens") > recipe.CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = workspace.materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix_plan = recipe.plan_training_mix(sizes, col("size"))
    targets = broadcast(mix_plan.summary().withColumnRenamed("source", "planned"))
    allocations = mix_plan.with_copies(sizes).join(
        targets, col("source").eqNullSafe(col("planned"))
    )
    sampled_words = col("size") * col("copies")
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII and credentials in each document's text."""
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        recipe.get_pseudonym_key(spark),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans and return each document's word counts and a digest of the remaining text."""
    cleaned = drop_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(normalize_whitespace("text"), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = recipe.train_quality_model(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)
    predicted = (col("score") >= recipe.MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
