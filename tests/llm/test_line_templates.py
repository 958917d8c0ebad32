"""Test that lines matching recurring templates are removed and all other lines are preserved."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text
from tests.support import assert_same_rows, create_df
from tunelake.llm.line_templates import drop_recurring_lines, recurring_templates


def test_removes_templates_with_variable_fields_from_all_documents(spark):
    names = random_text(6, "names").split()
    cities = random_text(7, "cities").split()
    bodies = [f"{random_text(40, n)}\n\n{random_text(30, -n - 1)}" for n in range(42)]
    texts = [
        f"Posted by {names[n % 6]} in {cities[n % 7]}\n{body}\n{n}:05 request {n * 7} served from https://a.example/{n}"
        f"\n  All rights reserved.\r\n{random_text(20, 'notice')} {random_text(1, n)} {random_text(20, 'rest of the notice')}"
        for n, body in enumerate(bodies)
    ]
    cleaned_df = drop_recurring_lines(documents(spark, texts))
    assert collect_by_doc_id(
        cleaned_df, "text", "n_lines", "n_removed", "removed_lines"
    ) == [(b, 7, 4, [0, 4, 5, 6]) for b in bodies]

    notice = f"{random_text(20, 'notice')} <*> {random_text(20, 'rest of the notice')}"
    templates = [
        "Posted by <*> in <*>",
        "<*> request <*> served from <*>",
        "All rights reserved.",
        notice,
    ]
    assert_same_rows(
        recurring_templates(documents(spark, texts)),
        [(template, 42) for template in templates],
    )


@pytest.mark.parametrize(("length", "holders"), [(57, 6), (400, 200)])
def test_removes_long_lines_with_scattered_variable_words(spark, length, holders):
    def make_notice(replacements, step=4):
        words = random_text(length, "notice").split()
        words[2::step] = replacements[2::step]
        return " ".join(words)

    bodies = [random_text(length + 1, f"body {n}") for n in range(holders)]
    texts = [
        f"{body}\n{make_notice(random_text(length, n).split())}"
        for n, body in enumerate(bodies)
    ]
    dissimilar_notice = make_notice(random_text(length, "other").split(), step=2)
    docs = documents(spark, [*texts, dissimilar_notice])
    assert collect_by_doc_id(drop_recurring_lines(docs), "removed_lines") == [
        *[[1]] * holders,
        [],
    ]
    assert_same_rows(
        recurring_templates(docs), [(make_notice(["<*>"] * length), holders)]
    )


def test_preserves_prose_numeric_and_rare_lines(spark):
    texts = [
        f"It is {random_text(6, n)}\n| {n} | {n * 3} |\nOf the {random_text(1, n)}\n \n\n- 第{n}章"
        for n in range(30)
    ]
    texts += [f"{random_text(20, n)}\nSeen in four documents" for n in range(4)]
    texts += ["\n".join(["A chorus sung by one document"] * 9), *EDGE_CASE_TEXTS]
    cleaned_df = drop_recurring_lines(documents(spark, texts))
    assert collect_by_doc_id(cleaned_df, "text", "n_removed") == [
        (text, 0) for text in texts
    ]


def test_preserves_body_of_first_duplicate_document(spark):
    body = f"{random_text(50, 1)}\n{random_text(50, 2)}"
    texts = [
        f"Accept all cookies\n{random_text(50, 3)}",
        *[f"Accept all cookies\n{body}"] * 200,
    ]
    assert collect_by_doc_id(drop_recurring_lines(documents(spark, texts)), "text") == [
        random_text(50, 3),
        body,
        *[""] * 199,
    ]


def test_counts_duplicate_rows_once_and_preserves_other_columns(spark):
    rows = [(1, "Repeated in one row only", "x", 0)] * 6 + [(2, None, None, None)]
    rows += [
        (doc_id, f"{random_text(30, n)}\nShared footer line", "y", 1)
        for n, doc_id in enumerate([3, 3, 4, None, None])
    ]
    cleaned_df = drop_recurring_lines(
        create_df(spark, rows, "doc_id long, text string, doc string, n_removed int")
    )
    expected = [
        (doc_id, text and text.split("\n")[0], doc, n_removed or 0)
        for doc_id, text, doc, n_removed in rows
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "doc", "n_removed"), expected)


@pytest.mark.parametrize(
    ("count", "longest", "part_tokens"), [(250, 12, 1 << 16), (800, 24, 50)]
)
def test_matches_reference_implementation_on_random_lines(
    spark, monkeypatch, count, longest, part_tokens
):
    monkeypatch.setattr("tunelake.llm.line_templates._PART_TOKENS", part_tokens)
    rng = random.Random(8)
    docs = [
        [
            tuple(
                rng.choices(
                    "abcdefgh", [40, 20, 9, 5, 3, 2, 1, 1], k=rng.randint(1, longest)
                )
            )
            for _ in range(6)
        ]
        for _ in range(count)
    ]

    def get_fields(line):
        return [(len(line), line[:2], *field) for field in enumerate(line)]

    support = Counter(
        field for doc in docs for line in doc for field in get_fields(line)
    )

    def get_template(line):
        min_fixed_tokens = min(len(line), max(math.ceil(round(0.6 * len(line), 6)), 3))
        min_support = sorted(map(support.get, get_fields(line)))[-min_fixed_tokens]
        return tuple(
            field for field in get_fields(line) if support[field] >= min_support
        )

    doc_ids_by_template = defaultdict(set)
    for doc_id, doc in enumerate(docs):
        for line in doc:
            doc_ids_by_template[get_template(line)].add(doc_id)
    expected = [
        [
            i
            for i, line in enumerate(doc)
            if len(doc_ids_by_template[get_template(line)]) >= 5
        ]
        for doc in docs
    ]

    texts = ["\n".join(map(" ".join, doc)) for doc in docs]
    assert (
        collect_by_doc_id(
            drop_recurring_lines(documents(spark, texts), copy_share=1.0),
            "removed_lines",
        )
        == expected
    )
    assert 200 < sum(map(len, expected)) < 1200
