"""Star schema integrity checks that detect dropped or duplicated listens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit

from tunelake import workspace
from tunelake.functions.events import count_listeners, all_not_null
from tunelake.functions.text import fold
from tunelake.operators.combine import union_with_label
from tunelake.operators.intervals import overlapping_pairs
from tunelake.plans import dimensions as dim
from tunelake.plans.facts import (
    JOIN_KEYS,
    Dimensions,
    build_key_lookup,
    with_join_columns,
)


def audit_fact_joins(listens: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count the listens that match zero, one or multiple rows of each dimension.

    Both sides are pre-aggregated by join key, so the audit itself avoids fan-out and skew.
    """
    events = with_join_columns(listens)
    match_count = coalesce("matches", lit(0))
    metrics = {
        "unmatched": (match_count == 0).cast("long"),
        "matched_once": (match_count == 1).cast("long"),
        "matched_many": (match_count > 1).cast("long"),
        "extra_rows": greatest(match_count - 1, lit(0)),
    }
    totals = [
        coalesce(F.sum(col("count") * metric), lit(0)).alias(name)
        for name, metric in metrics.items()
    ]

    def audit_dimension(name: str) -> DataFrame:
        join_keys = list(JOIN_KEYS[name])
        lookup_counts = (
            build_key_lookup(name, dimensions[name], events)
            .groupBy(join_keys)
            .agg(count("*").alias("matches"))
        )
        return (
            events.groupBy(join_keys)
            .count()
            .join(lookup_counts, join_keys, "left")
            .agg(*totals)
        )

    return union_with_label(
        {name: audit_dimension(name) for name in dimensions}, "dimension"
    )


def audit_dimension_keys(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find duplicate surrogate keys in each dimension and count the fact rows that reference them."""
    names = list(dim.NATURAL_KEYS)
    join_keys = ["dimension", "surrogate_key"]
    dimension_keys = union_with_label(
        {
            name: dimensions[name]
            .select(dim.SURROGATE_KEYS[name])
            .toDF("surrogate_key")
            for name in names
        },
        "dimension",
    )
    duplicate_keys = workspace.materialize(
        dimension_keys.groupBy(join_keys)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    fact_keys = (
        facts.select([dim.SURROGATE_KEYS[name] for name in names])
        .toDF(*names)
        .unpivot([], names, *join_keys)
    )
    fact_counts = (
        fact_keys.groupBy(join_keys)
        .agg(count("*").alias("fact_rows"))
        .join(duplicate_keys, join_keys, "left_semi")
    )
    return duplicate_keys.join(fact_counts, join_keys, "left").fillna({"fact_rows": 0})


def audit_user_history(users: DataFrame) -> DataFrame:
    """Find users with empty or overlapping SCD Type 2 validity intervals, or without exactly one current version."""
    validity_columns = ("rowActivationDate", "rowExpirationDate")
    has_valid_interval = coalesce(
        col(validity_columns[0]) < col(validity_columns[1]), lit(False)
    )
    version_counts = users.groupBy("userId").agg(
        count("*").alias("versions"),
        count_if(col("currentRow") == 1).alias("current_versions"),
        count_if(~has_valid_interval).alias("empty_versions"),
    )
    audit_df = version_counts.join(
        overlapping_pairs(users, "userId", *validity_columns), "userId", "left"
    )
    return audit_df.fillna({"overlapping_pairs": 0}).filter(
        (col("current_versions") != 1)
        | (col("empty_versions") > 0)
        | (col("overlapping_pairs") > 0)
    )


def audit_state_codes(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Find states with no exact match in the lookup table. Their listens are excluded from the wide view.

    ``likely_code`` is the lookup code that differs only in case or leading and trailing spaces, if there is one.
    """
    unmatched_states = (
        listens.filter(all_not_null("state"))
        .groupBy("state")
        .agg(count("*").alias("plays"), count_listeners().alias("listeners"))
        .join(state_codes, col("state") == col("stateCode"), "left_anti")
    )
    normalized_codes = state_codes.groupBy(fold("stateCode").alias("folded")).agg(
        F.min("stateCode").alias("likely_code")
    )
    return unmatched_states.join(
        normalized_codes, fold("state") == col("folded"), "left"
    ).drop("folded")
