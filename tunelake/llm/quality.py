"""Document quality scoring with a factorization machine.

Each hashed word, structural statistic and metadata value has a linear weight and a latent factor vector. Pairwise
feature interactions are the dot products of these vectors. This lets the model learn, for example, that
repetition matters less in short texts, without a parameter for every feature pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tunelake.llm import factorization
from tunelake.llm.arrays import pack_lists, pack_struct
from tunelake.llm.frames import arrow_batch_column, scratch_steps, seeded_sample
from tunelake.llm.text_features import NUM_STATISTICS, extract_text_features


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the size of the seeded sample of labeled documents."""

    max_rows: int = 20_000
    rows_per_task: int = 4_000
    hashed_slots: int = 1 << 15
    rank: int = 4
    passes: int = 3
    steps_per_pass: int = 150
    rate: float = 0.05
    hashed_penalty: float = 1e-3
    statistics_penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters, sized by the training config, and the metadata expressions used in training."""

    parameters: np.ndarray
    metadata: Sequence[Column] = ()

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of label 1, predicted from the full text and metadata. Requires no shuffle.

        Null text is scored as empty text, and null metadata is treated as a separate category.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(self.parameters)

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            features = extract_text_features(
                texts, metadata, len(broadcast_params.value) - NUM_STATISTICS
            )
            return pa.array(
                factorization.probabilities(broadcast_params.value, features)
            )

        return docs.withColumn(
            output_col,
            arrow_batch_column(score_batch, "double", *_feature_inputs(self.metadata)),
        )


def _feature_inputs(metadata: Sequence[Column]) -> tuple[Column, Column]:
    hashes = (
        xxhash64(lit(i), value.cast("string")) for i, value in enumerate(metadata)
    )
    return col("text").cast("binary"), array(*hashes).cast("array<long>")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a quality model on the documents listed in ``labels`` (``doc_id`` and a 0/1 ``label``).

    ``metadata`` holds expressions over ``docs`` that are used as categorical features. Tasks train on shards of
    the sample, and their parameters are averaged after each epoch (McDonald et al., NAACL 2010). The model is
    independent of input order and partitioning.

    Null ids and labels are ignored, and multiple labels for a document are averaged. If there are no labeled
    documents, every score is 0.5.
    """

    def featurize_batch(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        features = extract_text_features(texts, metadata_hashes, config.hashed_slots)
        return pack_lists(
            features.offsets, pack_struct(slot=features.slots, value=features.values)
        )

    parameters = factorization.initial_parameters(
        NUM_STATISTICS + config.hashed_slots, config.rank, config.seed
    )
    doc_labels = labels.groupBy("doc_id").agg(avg("label").alias("label")).dropna()
    with scratch_steps(docs.sparkSession) as materialize:
        doc_labels = materialize(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        if not (num_labeled := doc_labels.count()):
            return QualityModel(np.zeros_like(parameters), metadata)
        sample = broadcast(
            seeded_sample(
                doc_labels, "doc_id", num_labeled, config.max_rows, config.seed
            )
        )
        features_col = arrow_batch_column(
            featurize_batch,
            "array<struct<slot: int, value: float>>",
            col("text"),
            col("facts"),
        )
        shard = pmod(
            xxhash64("doc_id"),
            lit(ceil(min(num_labeled, config.max_rows) / config.rows_per_task)),
        )
        examples = materialize(
            docs.select("doc_id", *_feature_inputs(metadata))
            .toDF("doc_id", "text", "facts")
            .join(sample, "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min(struct("text", "facts")).alias("first"))
            .select("doc_id", "label", "first.*")
            .select(
                "doc_id", "label", shard.alias("shard"), features_col.alias("features")
            )
        )
        for epoch in range(config.passes):
            parameters = _train_averaged_epoch(examples, parameters, config, epoch)
    return QualityModel(parameters, metadata)


def _train_averaged_epoch(
    examples: DataFrame, parameters: np.ndarray, config: TrainingConfig, epoch: int
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        is_statistic = np.arange(len(parameters)) < NUM_STATISTICS
        trained_params = factorization.train_adam(
            parameters,
            shard["features"].combine_chunks(),
            shard["label"].to_numpy(),
            np.where(
                is_statistic, config.statistics_penalty, config.hashed_penalty
            ).astype(np.float32),
            config.steps_per_pass,
            config.rate / (1 + epoch) ** 2,
            config.seed + epoch,
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "rows": [len(shard)],
                "parameters": [trained_params.tobytes()],
            }
        )

    shards = sorted(
        examples.groupBy("shard")
        .applyInArrow(train_shard, "shard long, rows long, parameters binary")
        .collect()
    )
    shard_params = [
        np.frombuffer(shard.parameters, np.float32).reshape(parameters.shape)
        for shard in shards
    ]
    return np.average(
        shard_params, axis=0, weights=[shard.rows for shard in shards]
    ).astype(np.float32)
