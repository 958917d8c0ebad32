"""Shared model utilities: the result type, a calibrated classifier and matrix factorisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, exp, lit

from tunelake import workspace

SEED = 20250101
_MIN_EXAMPLES_PER_OUTCOME = 3
_ENTRIES_PER_BLOCK = 5_000_000


@dataclass(frozen=True)
class ModelResult:
    """A model's output and its evaluation metrics."""

    rows: DataFrame
    quality: Mapping[str, object]


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label_col: str, drift: float = 0.0
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over ``features``.

    Regularisation decreases as the training set grows. Falls back to the base rate if either class has too few
    examples. ``drift`` is the shift in the label's log odds since the training period.
    """
    vector = array(*(feature.cast("double") for feature in features))
    train_df = workspace.checkpoint(
        examples.select(vector.alias("x"), col(label_col).cast("double").alias("label"))
    )
    num_examples, num_positives = train_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if min(num_positives, num_examples - num_positives) < _MIN_EXAMPLES_PER_OUTCOME:
        return lit((num_positives + 0.5) / (num_examples + 1))

    estimator = LogisticRegression(regParam=5 / num_examples, maxIter=50, tol=1e-5)
    model = estimator.fit(train_df.withColumn("features", array_to_vector("x")))
    margin = reduce(
        add,
        (x * float(weight) for x, weight in zip(features, model.coefficients)),
        model.intercept,
    )
    return 1 / (1 + exp(-margin - drift))


def evaluate_ranking(predictions: DataFrame, label_col: str) -> dict[str, object]:
    """Compute ROC AUC for ``score`` and ``baseline``, plus calibration metrics for ``score``."""
    label = col(label_col).cast("double")
    summary = predictions.agg(
        F.count("*").alias("rows"),
        avg(label).alias("share"),
        avg("score").alias("mean_score"),
    )
    metrics = summary.first().asDict()

    def compute_auc(score_col: str) -> float | None:
        if metrics["share"] in (None, 0, 1):
            return None
        eval_df = predictions.select(
            col(score_col).cast("double").alias("rawPrediction"), label.alias("label")
        )
        return BinaryClassificationEvaluator().evaluate(eval_df)

    auc_by_col = workspace.run_in_parallel(
        predictions.sparkSession, compute_auc, ["score", "baseline"]
    )
    return {
        **metrics,
        "model_auc": auc_by_col["score"],
        "baseline_auc": auc_by_col["baseline"],
    }


def factorize(
    entries: DataFrame, rank: int, iterations: int, nonnegative: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Factorise a sparse ``strength`` matrix into ``row`` and ``column`` factors, each as (``id``, ``vector``).

    Uses alternating least squares for implicit feedback (Hu, Koren and Volinsky 2008). Both sets of factors
    stay distributed, and the number of blocks grows with the matrix. ``entries`` is read twice.
    """
    spark = entries.sparkSession
    count = entries.count()
    if not count:
        empty_factors = entries.select(
            col("row").alias("id"), lit(None).cast("array<float>").alias("vector")
        )
        return empty_factors, empty_factors
    num_blocks = max(
        min(spark.sparkContext.defaultParallelism, 1 + count // 20_000),
        count // _ENTRIES_PER_BLOCK,
    )
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=0.1,
        implicitPrefs=True,
        alpha=4.0,
        nonnegative=nonnegative,
        userCol="row",
        itemCol="column",
        ratingCol="strength",
        checkpointInterval=5,
        seed=SEED,
    )
    model = als.setNumBlocks(num_blocks).fit(entries)
    return tuple(
        workspace.materialize(df.toDF("id", "vector"))
        for df in (model.userFactors, model.itemFactors)
    )
