"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve the input columns. Null and empty texts are processed like any other, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tunelake import workspace
from tunelake.llm import recipe
from tunelake.llm.line_templates import drop_recurring_lines
from tunelake.llm.simhash import drop_near_duplicates
from tunelake.llm.words import word_count


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents scoring below ``MIN_QUALITY``."""
    score_col = workspace.unique_name("score")
    scored_df = recipe.train_quality_model(
        docs, recipe.read_table(spark, sf_dir, "labels")
    ).score(docs, score_col)
    return scored_df.filter(col(score_col) >= recipe.MIN_QUALITY).drop(score_col)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines matching recurring templates. Keep every document and update ``n_chars`` for modified ones."""
    cleaned_df = drop_recurring_lines(
        docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("others"))
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(
        col("others.n_chars")
    )
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    return cleaned_df.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice produces two identical rows."""
    return recipe.plan_training_mix(docs, word_count("text")).take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed token ids. ``decoded_sha256`` can be used to verify the round trip."""
    return recipe.encode_with_digests(docs).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results in the shared directory."""
    return _run_all_stages(recipe.read_table(spark, sf_dir, "documents"), sf_dir)


@workspace.tidy
def _run_all_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = workspace.materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
