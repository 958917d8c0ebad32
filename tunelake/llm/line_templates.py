"""Remove boilerplate lines, such as banners, footers and log lines, even when they contain variable fields.

Lines are parsed with a fixed-depth tree, as in log parsing (He et al., ICWS 2017): tokens that look like numbers or
addresses are masked, and the token count and leading tokens determine the leaf. Within a leaf, a line's template
retains the fields with the highest support and replaces the others with wildcards. A field is a single
(token, position) pair, regardless of line length.

Templates come from support counts rather than from merging lines incrementally. They are therefore independent of
input order and partitioning, and no leaf has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    greatest,
    least,
    lit,
    pmod,
    regexp_like,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tunelake import workspace
from tunelake.llm.arrays import (
    expand_segments,
    counts_to_offsets,
    pack_lists,
    pack_struct,
    mix64,
    segment_sums,
    rebatch_by_group,
)
from tunelake.llm.frames import bind, map_text_batches, scratch_steps, with_lookup
from tunelake.llm.words import WordBatch, split_words
from tunelake.operators.ranking import first_per_group

# Approximate tokens per part when a leaf is split across tasks. Does not affect results.
_PART_TOKENS = 1 << 16
_VARIABLE_TOKEN = r"^[!-~]*([0-9@]|://)[!-~]*$"
_LETTER = r"[A-Za-z]|[^\x00-\x7f]"
_LINE_SCHEMA = "doc struct<id: long, content: long>, line int, share float, leaf long, shape long, size int, fields array<int>"
_FIELD_COUNT_SCHEMA = "leaf long, part long, start int, field int, count long"
_SHARED_FIELDS_SCHEMA = (
    "shape long, size int, shared array<struct<support: long, field: long, place: int>>"
)


@dataclass(frozen=True)
class TemplateTree:
    """Template mining settings. A template is recurring if it appears in at least ``min_documents`` documents.

    A template retains at least the fraction ``similarity`` of a line's fields, and at least ``leading_tokens + 1``
    fields if the line has that many.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.6


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), copy_share: float = 0.8
) -> DataFrame:
    """Remove lines matching recurring templates from ``text``. Adds ``n_lines``, ``n_removed`` and ``removed_lines``.

    A document with more than ``copy_share`` of its words in such lines is treated as a duplicate rather than a page
    with boilerplate. It retains the lines whose template appears in no document with a smaller id, so that one
    document in each group of duplicates stays readable.

    Lines are split on line feeds and numbered from 0. Blank lines and lines that repeat only within one document
    are never removed. Every row is returned; null text stays null and has zero lines. Rows with the same id and
    text count as one document.
    """
    with scratch_steps(docs.sparkSession) as keep:
        line = struct(
            "line", "share", col("doc.id").eqNullSafe(col("first")).alias("is_first")
        )
        matches = (
            _recurring_lines(docs, tree, keep)
            .groupBy("doc")
            .agg(sort_array(collect_set(line)).alias("found"))
        )
        is_duplicate = (
            F.round(aggregate("found", lit(0.0), lambda acc, line: acc + line.share), 5)
            > copy_share
        )
        lines_to_remove = when(
            is_duplicate, F.filter("found", lambda line: ~line.is_first)
        ).otherwise(col("found"))
        removals = workspace.materialize(
            matches.select("doc", lines_to_remove.getField("line").alias("lines"))
        )
    return with_lookup(docs, _document_key(), removals, _remove_lines)


def recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring ``template`` as text, with ``<*>`` for variable tokens, and its ``documents`` count."""
    with scratch_steps(docs.sparkSession) as keep:
        first_occurrences = first_per_group(
            _recurring_lines(docs, tree, keep), ["template"], ["doc", "line"]
        )
        examples = workspace.materialize(first_occurrences)

    def format_template(tokens: Column) -> Column:
        is_variable = partial(regexp_like, regexp=lit(_VARIABLE_TOKEN))
        has_word = exists(
            tokens, lambda token: token.rlike(_LETTER) & ~is_variable(token)
        )

        def mask_token(token: Column, position: Column) -> Column:
            is_wildcard = (
                array_contains("wildcards", position) | is_variable(token) & has_word
            )
            return when(is_wildcard, "<*>").otherwise(token)

        return array_join(transform(tokens, mask_token), " ")

    template = bind(
        split_words(split("text", "\n")[col("line")]), format_template
    ).alias("template")
    return (
        docs.select(_document_key().alias("doc"), "text")
        .join(examples, "doc")
        .select(template, "documents")
    )


def _document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("content")
    )


def _recurring_lines(
    docs: DataFrame, tree: TemplateTree, keep: workspace.Materializer
) -> DataFrame:
    """Return lines matching a recurring template, with its ``documents`` count and minimum document id (``first``)."""
    parse = partial(_parse_lines, depth=tree.leading_tokens)
    lines = keep(
        map_text_batches(
            docs.select(_document_key().alias("doc"), "text"), parse, _LINE_SCHEMA
        )
    )
    lines = keep(
        lines.join(keep(_extract_templates(lines, tree, keep)), "shape").drop(
            "leaf", "shape", "size", "fields"
        )
    )
    template_docs = lines.select("template", "doc").distinct()
    template_stats = template_docs.groupBy("template").agg(
        F.count("*").alias("documents"), F.min("doc.id").alias("first")
    )
    return lines.join(
        keep(template_stats.filter(col("documents") >= tree.min_documents)), "template"
    )


def _parse_lines(docs: pa.RecordBatch, depth: int) -> dict:
    """Compute the leaf, ``shape`` (a hash of the masked token sequence) and field hashes of each non-blank line."""
    doc_lines = pc.split_pattern(docs["text"].fill_null(b""), b"\n")
    line_counts = pc.list_value_length(doc_lines).to_numpy()
    doc_idx, line_numbers = expand_segments(line_counts)
    tokens = WordBatch(doc_lines.flatten())
    line_idx, position = expand_segments(tokens.counts)

    vocabulary = tokens.vocabulary()
    is_variable = vocabulary.matches(_VARIABLE_TOKEN)
    # Lines with no plain word, such as rows of numbers, are data. Leave them unmasked to require an exact match.
    has_word = (
        segment_sums(vocabulary.matches(_LETTER) & ~is_variable, tokens.offsets) > 0
    )
    field_hashes = mix64(
        np.where(is_variable & has_word[line_idx], 0, vocabulary.hashes())
        + mix64(position + 1)
    )

    leaves = segment_sums(
        np.where(position < depth, field_hashes, 0), tokens.offsets
    ) + mix64(tokens.counts)
    doc_word_counts = segment_sums(tokens.counts, counts_to_offsets(line_counts))
    non_blank = np.flatnonzero(tokens.counts)
    return {
        "doc": docs["doc"].take(doc_idx[non_blank]),
        "line": line_numbers[non_blank].astype(np.int32),
        "share": (
            tokens.counts[non_blank] / doc_word_counts[doc_idx[non_blank]]
        ).astype(np.float32),
        "leaf": leaves[non_blank].view(np.int64),
        "shape": segment_sums(field_hashes, tokens.offsets)[non_blank].view(np.int64),
        "size": tokens.counts[non_blank].astype(np.int32),
        "fields": pack_lists(
            counts_to_offsets(tokens.counts[non_blank]), field_hashes.astype(np.int32)
        ),
    }


def _extract_templates(
    lines: DataFrame, tree: TemplateTree, keep: workspace.Materializer
) -> DataFrame:
    """Return the ``template`` hash and ``wildcards`` positions for each ``shape`` with enough shared fields."""
    min_similar_fields = ceil(F.round(col("size") * tree.similarity, 6)).cast("int")
    min_fields = least(
        "size", greatest(min_similar_fields, lit(tree.leading_tokens + 1))
    )
    candidates = _shared_fields(lines, tree.min_documents, keep).filter(
        F.size("shared") >= min_fields
    )
    support_threshold = sort_array("shared.support", asc=False)[min_fields - 1]
    constants = bind(
        support_threshold,
        lambda threshold: F.filter("shared", lambda field: field.support >= threshold),
    )
    return candidates.withColumn("constants", constants).select(
        "shape",
        xxhash64(sort_array("constants.field")).alias("template"),
        array_except(sequence(lit(0), col("size") - 1), "constants.place").alias(
            "wildcards"
        ),
    )


def _shared_fields(
    lines: DataFrame, min_support: int, keep: workspace.Materializer
) -> DataFrame:
    """Return the ``shared`` fields of each ``shape``: those found in at least ``min_support`` lines of its leaf."""
    num_parts = ceil(F.sum("size") / _PART_TOKENS).alias("parts")
    leaf_stats = lines.groupBy("leaf").agg(F.count("*").alias("lines"), num_parts)
    shapes = keep(
        lines.join(
            keep(leaf_stats.filter(col("lines") >= min_support).drop("lines")), "leaf"
        )
        .groupBy("leaf", "parts", "shape", "size", "fields")
        .count()
        .withColumn("part", xxhash64("leaf", pmod("shape", "parts")))
    )
    local_counts = shapes.drop("parts").withColumn("start", lit(0))
    counts = local_counts.unionByName(
        _count_in_other_parts(shapes.filter("parts > 1"), min_support, keep),
        allowMissingColumns=True,
    )
    count_support = partial(_count_parts, min_support=min_support)
    return (
        counts.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(count_support, _SHARED_FIELDS_SCHEMA)
        .filter("shape IS NOT NULL")
    )


def _count_in_other_parts(
    shapes: DataFrame, min_support: int, keep: workspace.Materializer
) -> DataFrame:
    """Return each shared field per ``part``, with its position (``start``) and ``count`` in the leaf's other parts."""
    key_cols = ["leaf", "start", "field"]
    batch_counts = shapes.mapInArrow(
        lambda batches: map(_count_fields, batches), _FIELD_COUNT_SCHEMA
    )
    part_counts = keep(
        batch_counts.groupBy("part", *key_cols).agg(F.sum("count").alias("own"))
    )
    field_support = keep(
        part_counts.groupBy(*key_cols)
        .agg(F.sum("own").alias("support"))
        .filter(col("support") >= min_support)
    )
    return part_counts.join(field_support, key_cols).selectExpr(
        "leaf",
        "part",
        "start",
        "1 AS size",
        "array(field) AS fields",
        "support - own AS count",
    )


def _count_fields(shapes: pa.RecordBatch) -> pa.RecordBatch:
    """Count the lines containing each field in a batch of shapes, grouped by part."""
    row_idx, position = expand_segments(shapes["size"].to_numpy())
    columns = {name: shapes[name].take(row_idx) for name in ("leaf", "part", "count")}
    fields = pa.table(
        {
            **columns,
            "start": position.astype(np.int32),
            "field": shapes["fields"].flatten(),
        }
    )
    totals = fields.group_by(
        ["leaf", "part", "start", "field"], use_threads=False
    ).aggregate([("count", "sum")])
    return pa.record_batch(
        {
            name.removesuffix("_sum"): totals[name].to_numpy()
            for name in totals.column_names
        }
    )


def _count_parts(
    batches: Iterator[pa.RecordBatch], min_support: int
) -> Iterator[pa.RecordBatch]:
    """Yield each row's shared fields without shuffling one row per token. The input must be sorted by part."""
    for batch in rebatch_by_group(batches, ["part"], rows=1):
        leaf, part, start, size, count = (
            batch[name].to_numpy()
            for name in ("leaf", "part", "start", "size", "count")
        )
        row_idx, position = expand_segments(size)
        position += start[row_idx]
        field_hashes = mix64(
            position << 32 | pc.list_flatten(batch["fields"]).to_numpy().view(np.uint32)
        )
        codes = (
            pa.array(mix64(part)[row_idx] + field_hashes)
            .dictionary_encode()
            .indices.to_numpy()
        )
        support = np.bincount(codes, count[row_idx]).astype(np.int64)[codes]
        is_shared = support >= min_support
        field_ids = (mix64(leaf)[row_idx] + field_hashes).view(np.int64)
        field_structs = pack_struct(
            support=support[is_shared],
            field=field_ids[is_shared],
            place=position[is_shared].astype(np.int32),
        )
        shared = pack_lists(
            counts_to_offsets(segment_sums(is_shared, counts_to_offsets(size))),
            field_structs,
        )
        yield pa.record_batch(
            {"shape": batch["shape"].combine_chunks(), "size": size, "shared": shared}
        )


def _remove_lines(numbers: Column) -> Column:
    removed_indices = coalesce(numbers, array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_indices
        )
        cleaned_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
        return struct(
            when(F.size(removed_indices) > 0, cleaned_text)
            .otherwise(col("text"))
            .alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            F.size(removed_indices).cast("long").alias("n_removed"),
            removed_indices.alias("removed_lines"),
        )

    return bind(split("text", "\n"), rebuild_text)
