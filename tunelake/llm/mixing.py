"""Mix sources to target weights, where a document may belong to several sources.

Documents are aggregated by source membership pattern, and a min-cost flow allocates each pattern's words to the
source quotas. Each pattern contributes a number of full passes over its documents and fills the remainder by seeded
sampling: first from its few large documents, then from the smaller ones to make up the difference. The sample is
expressed as a predicate on each document's seeded hash (``draw``), so the text is never shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tunelake import workspace
from tunelake.llm.frames import scratch_steps, with_lookup
from tunelake.llm.quotas import Pattern, Source, allocate_capped_shares, min_cost_flow

Weights = Mapping[Source, float]

MAX_PATTERNS = 200_000
_DRAW_BITS = 63
# A document is large if it exceeds 1/N of its pattern's total size, so a pattern has fewer than N large documents.
_LARGE_DOC_DIVISOR = 32
_MAX_ATTEMPTS = 32


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: each source's size, target and word allocation from each membership pattern."""

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    flows: dict[Source, dict[Pattern, float]]
    _rules: DataFrame
    _pattern: Column
    _draw: Column

    def with_copies(self, docs: DataFrame, output_col: str = "copies") -> DataFrame:
        """Add a column with each document's copy count. ``docs`` must be the documents the plan was built for."""

        def count_copies(rule: Column) -> Column:
            extra_copy = (
                when(array_contains(rule.taken, self._draw), 1)
                .when(array_contains(rule.left, self._draw), 0)
                .when((self._draw < rule.cutoff) | (self._draw == rule.filler), 1)
                .otherwise(0)
            )
            return struct(
                (coalesce(rule.passes, lit(0)) + extra_copy).alias(output_col)
            )

        return with_lookup(docs, self._pattern, broadcast(self._rules), count_copies)

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs`` repeated according to its copy count."""
        temp_col = workspace.unique_name("copies")
        return (
            self.with_copies(docs, temp_col)
            .withColumn(temp_col, explode(array_repeat(temp_col, col(temp_col))))
            .drop(temp_col)
        )

    def summary(self) -> DataFrame:
        """Return ``source``, ``source_size``, ``target`` and ``routed`` for each source.

        ``routed`` falls below ``target`` when overlapping sources compete for the same words.
        """
        rows = [
            (s, size, self.targets[s], float(sum(self.flows[s].values())))
            for s, size in self.source_sizes.items()
        ]
        schema_ddl = "source string, source_size long, target double, routed double"
        return _create_small_df(self._rules.sparkSession, rows, schema_ddl)


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus size, with at most ``max_repeats`` copies of any document.

    ``sources`` is an array of the source names a document belongs to. ``weights`` may be a callable that receives
    all source names, sorted by code point with null last. Each target is capped at ``max_repeats`` times its
    source's size, and the excess is redistributed by weight. Documents are never split, so a pattern deviates from
    its allocation by at most half a document. The result depends on ``doc_id`` and ``seed``, not on row order or
    partitioning.

    Null is a valid source name, but documents with a null or empty array are never selected. A null size counts as
    0. Rows with the same id, including null, are sampled together. The flow is solved on one row per pattern, and
    more than ``max_patterns`` patterns raises ``ValueError``.
    """
    spark = docs.sparkSession
    pattern = coalesce(
        to_json(array_sort(array_distinct(sources.cast("array<string>")))), lit("[]")
    )
    draw = shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long")), 64 - _DRAW_BITS
    )
    grouped_docs = docs.groupBy(pattern.alias("pattern"), draw.alias("draw"))
    with scratch_steps(spark) as keep:
        draws = keep(
            grouped_docs.agg(coalesce(F.sum(size), lit(0)).cast("long").alias("size"))
        )
        totals = keep(
            draws.groupBy("pattern").agg(
                F.sum("size").alias("size"), count("*").alias("draws")
            )
        )
        if (num_patterns := totals.count()) > max_patterns:
            raise ValueError(
                f"The documents have {num_patterns} patterns of sources; max_patterns is {max_patterns}."
            )
        pattern_stats = {
            tuple(json.loads(row.pattern)): row for row in sorted(totals.collect())
        }
        pattern_sizes = {members: row.size for members, row in pattern_stats.items()}

        source_sizes = _source_sizes(pattern_sizes)
        targets = allocate_capped_shares(
            Fraction(total_share) * sum(pattern_sizes.values()),
            weights(list(source_sizes)) if callable(weights) else weights,
            {
                source: max_repeats * word_count
                for source, word_count in source_sizes.items()
            },
        )
        flows = min_cost_flow(pattern_sizes, targets, max_repeats)

        allocations = Counter()
        for source_flows in flows.values():
            allocations.update(source_flows)
        # Use about sqrt(n) buckets for n draws to keep both the bucket count and the bucket size small.
        quotas = [
            (
                row.pattern,
                row.size,
                *divmod(round(allocations[members]), row.size),
                _DRAW_BITS - row.draws.bit_length() // 2,
            )
            for members, row in pattern_stats.items()
            if row.size
        ]
        quotas = _create_small_df(
            spark,
            quotas,
            "pattern string, total long, passes int, rest long, bucket_shift int",
        )
        rules = workspace.materialize(
            _selection_rules(draws, keep(_select_large_documents(draws, quotas)), keep)
        )
    return MixPlan(
        source_sizes,
        {source: float(word_count) for source, word_count in targets.items()},
        flows,
        rules,
        pattern,
        draw,
    )


def _source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    totals = Counter()
    for members, word_count in pattern_sizes.items():
        totals.update(dict.fromkeys(members, word_count))
    return {
        source: totals[source]
        for source in sorted(totals, key=lambda source: (source is None, source))
    }


def _create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def _is_large() -> Column:
    return col("size") > col("total") / _LARGE_DOC_DIVISOR


def _select_large_documents(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Sample each pattern's large documents and update its remaining quota (``rest``).

    Adds the selected (``taken``) and rejected (``left``) draws, and the total size of the other documents (``offer``).

    Documents are processed in descending size order and selected with probability ``rest / offer``, unless one
    choice gives a lower achievable quota error. Of several seeded attempts, the first with the lowest error is used.
    """

    def compute_error(remaining: Column, available: Column) -> Column:
        return greatest(-remaining, remaining - available, lit(0))

    def run_attempt(attempt: Column) -> Column:
        def sample_document(acc: Column, doc: Column) -> Column:
            available = acc.offer - doc.size
            select_error = compute_error(acc.rest - doc.size, available)
            skip_error = compute_error(acc.rest, available)
            random_choice = pmod(xxhash64(doc.draw, attempt), acc.offer) < acc.rest
            is_selected = when(select_error == skip_error, random_choice).otherwise(
                select_error < skip_error
            )
            return struct(
                when(is_selected, acc.rest - doc.size)
                .otherwise(acc.rest)
                .alias("rest"),
                available.alias("offer"),
                when(is_selected, array_append(acc.taken, doc.draw))
                .otherwise(acc.taken)
                .alias("taken"),
            )

        initial_state = struct("rest", "total", array()).cast(
            "struct<rest: long, offer: long, taken: array<long>>"
        )
        return aggregate(
            "large",
            initial_state,
            sample_document,
            lambda acc: struct(
                compute_error(acc.rest, acc.offer), attempt, acc.alias("end")
            ),
        )

    large_by_pattern = (
        draws.join(broadcast(quotas), "pattern")
        .where(_is_large())
        .groupBy("pattern", "total", "rest")
    )
    best_attempt = array_min(
        transform(sequence(lit(1), lit(_MAX_ATTEMPTS)), run_attempt)
    ).end.alias("best")
    candidates = large_by_pattern.agg(
        sort_array(collect_list(struct("size", "draw")), asc=False).alias("large")
    )
    result_cols = {
        "rest": coalesce("best.rest", "rest"),
        "offer": coalesce("best.offer", "total"),
        "taken": col("best.taken"),
        "left": array_except("large.draw", "best.taken"),
    }
    selections = quotas.join(
        broadcast(candidates.select("pattern", "large", best_attempt)),
        "pattern",
        "left",
    )
    return selections.withColumns(result_cols).drop("large", "best")


def _selection_rules(
    draws: DataFrame, quotas: DataFrame, keep: workspace.Materializer
) -> DataFrame:
    """Build each pattern's sampling rule: full ``passes``, large document selections and the draws that fill ``rest``.

    The remaining quota is filled by all draws below ``cutoff`` (the first draw that would exceed it), plus the
    ``filler`` draw that best closes the gap. The cutoff is located first across buckets and then within one bucket,
    so no task sorts an entire source. Every broadcast DataFrame has at most one row per pattern.
    """
    bucket = expr("shiftright(draw, bucket_shift)").alias("bucket")
    unfilled_quotas = broadcast(quotas.where(col("rest") > 0))
    draws = (
        draws.join(unfilled_quotas, "pattern")
        .where(~_is_large())
        .select("pattern", bucket, "draw", "size", "rest")
    )
    buckets = draws.groupBy("pattern", "bucket", "rest").agg(
        F.sum("size").alias("size")
    )
    draws = draws.drop("rest")
    cutoff_bucket_draws = draws.join(
        broadcast(keep(_find_cutoff(buckets, "bucket"))), ["pattern", "bucket"]
    )
    cutoffs = broadcast(
        keep(
            _find_cutoff(cutoff_bucket_draws, "draw").withColumnRenamed(
                "draw", "cutoff"
            )
        )
    )

    error = F.abs(col("size") - col("rest"))
    filler_candidates = draws.join(cutoffs, "pattern").where(
        (col("draw") >= col("cutoff")) & (error < col("rest"))
    )
    fillers = filler_candidates.groupBy("pattern").agg(
        F.min(struct(error, "draw")).draw.alias("filler")
    )
    rules = quotas.join(cutoffs.drop("rest"), "pattern", "left").join(
        fillers, "pattern", "left"
    )
    all_fit = (col("rest") > 0) & (col("rest") >= col("offer"))
    cutoff = (
        when(all_fit, (1 << _DRAW_BITS) - 1).otherwise(col("cutoff")).alias("cutoff")
    )
    return rules.select(
        "pattern", struct("passes", "taken", "left", cutoff, "filler").alias("rule")
    )


def _find_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
    """Return each pattern's first ``order_col`` value whose cumulative size exceeds the quota, and the unfilled ``rest``."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("pattern").orderBy(order_col)
    )
    rows = rows.withColumn("rest", col("rest") - cumulative_size + col("size"))
    return rows.where((col("rest") >= 0) & (col("rest") < col("size"))).select(
        "pattern", order_col, "rest"
    )
