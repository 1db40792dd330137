"""Test token budgets against hand-computed values, and sampling against a sequential reference."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.mixing import MixLevel, MixRecipe, leaf_budgets, mix
from tests.support import collect_sorted_rows

DOCUMENT_SIZE_SCHEMA = (
    "doc_id BIGINT, domain STRING, lang STRING, source STRING, tokens BIGINT"
)
LEVELS = [
    MixLevel("domain", {"web": 3, "spam": 0}),
    MixLevel("lang"),
    MixLevel("source"),
]
LEAVES = [
    (1, "books", "en", None, 1000),
    (2, "web", "de", "a", 100),
    (3, "web", "en", "b", 5),
    (4, "web", "en", "c", 100),
    (5, "web", "fr", "empty", 0),
    (6, "spam", "en", "d", 1000),
]


@pytest.mark.parametrize(
    "total, expected",
    [
        pytest.param(400, [100, 150, 10, 140], id="a sibling covers a short source"),
        pytest.param(
            1000, [590, 200, 10, 200], id="another domain covers a short domain"
        ),
        pytest.param(10**6, [2000, 200, 10, 200], id="a short corpus is used in full"),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(frame, total, expected):
    budgets_df = leaf_budgets(
        frame(LEAVES, DOCUMENT_SIZE_SCHEMA),
        F.col("tokens"),
        MixRecipe(LEVELS, total, max_epochs=2),
    )
    assert [
        budget for _, budget in collect_sorted_rows(budgets_df, "path", "budget")
    ] == expected


def test_each_leaf_fills_budget_in_seeded_epoch_order(frame):
    rng = random.Random(0)
    sources = rng.choices(["hot", "small", None], [8, 1, 2], k=300)
    token_counts = rng.choices([None, -4, 0, 1, 20, 50, 3000], k=300)
    rows = [
        (doc_id, "web", "en", *row)
        for doc_id, row in enumerate(zip(sources, token_counts))
    ]
    docs = frame(rows, DOCUMENT_SIZE_SCHEMA)
    recipe = MixRecipe(LEVELS, share=1.1, max_epochs=6, seed=7)
    sort_keys = [
        F.xxhash64(F.lit(recipe.seed), F.lit(epoch), "doc_id") for epoch in range(6)
    ]
    sort_keys = dict(collect_sorted_rows(docs.select("doc_id", F.array(*sort_keys))))
    budgets = leaf_budgets(docs, F.col("tokens"), recipe).collect()
    assert sum(leaf.budget for leaf in budgets) == int(
        1.1 * sum(leaf.tokens for leaf in budgets)
    )

    expected = []
    for path, _, remaining_budget in budgets:
        leaf_doc_ids = [
            doc_id for doc_id, source in enumerate(sources) if source == path[-1]
        ]
        has_budget = True
        for epoch in range(6):
            is_full_epoch = has_budget and remaining_budget >= sum(
                max(token_counts[doc_id] or 0, 0) for doc_id in leaf_doc_ids
            )
            for doc_id in sorted(
                leaf_doc_ids, key=lambda doc_id: sort_keys[doc_id][epoch]
            ):
                if is_full_epoch or remaining_budget > 0:
                    expected.append((doc_id, epoch))
                    remaining_budget -= max(token_counts[doc_id] or 0, 0)
            has_budget = remaining_budget > 0
    assert {epoch for _, epoch in expected} > {0, 1}
    mixed_df = mix(docs.repartition(5), F.col("tokens"), recipe)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == sorted(expected)


def test_rows_with_duplicate_or_null_ids_are_sampled_together(frame):
    docs = frame(
        [(1, "web", "en", "a", 5)] * 2 + [(None, None, None, None, 5)] * 2,
        DOCUMENT_SIZE_SCHEMA,
    )
    mixed_df = mix(
        docs.withColumnRenamed("level", "epoch"), F.col("tokens"), MixRecipe(LEVELS, 4)
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == [
        (None, 0),
        (None, 0),
        (1, 0),
        (1, 0),
    ]


def test_empty_input_returns_no_rows(frame):
    assert (
        mix(
            frame([], DOCUMENT_SIZE_SCHEMA), F.col("tokens"), MixRecipe(LEVELS)
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixLevel("lang", {"en": -1})
