from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from lexmast.llm.mixing import MixtureConfig, leaf_budgets, mix_sources
from lexmast.llm.queries import training_mixture
from lexmast.session import create_small_df
from tests.llm.support import create_document_df, with_conflicting_columns, split_words
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

UNIFORM_RECIPE = MixtureConfig({"lang": {}, "source": {}})


def collect_leaf_budgets(spark, config, supplies):
    leaves_df = create_small_df(
        spark, supplies.items(), "path array<string>, n_tokens long"
    )
    return {
        tuple(row.path): row.budget for row in leaf_budgets(leaves_df, config).collect()
    }


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (40, [10, 10, 10, 10]),
        # The first leaf's shortfall is reallocated to its sibling; the other subtree is unaffected.
        (200, [10, 90, 50, 50]),
        # The second subtree gets extra budget only once the first is exhausted.
        (400, [10, 100, 145, 145]),
        (9999, [10, 100, 1000, 1000]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_first(spark, total, expected):
    supplies = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 1000, ("b", None): 1000}
    actual = collect_leaf_budgets(
        spark, replace(UNIFORM_RECIPE, total_tokens=total), supplies
    )
    assert actual == dict(zip(supplies, expected))


def compute_expected_budgets(total_budget, supplies, get_weight, depth=1):
    """Allocate the budget by weight at each level, redistributing any excess over supply."""
    if depth > 3:
        return dict.fromkeys(supplies, total_budget)
    subtrees, allocated = defaultdict(dict), Counter()
    for path, supply in supplies.items():
        subtrees[path[:depth]][path] = supply
    for _ in subtrees:
        capacity = {
            node: sum(leaves.values()) - allocated[node]
            for node, leaves in subtrees.items()
        }
        eligible = [node for node in capacity if capacity[node] > 1e-9]
        remaining = total_budget - allocated.total()
        for node in eligible:
            allocated[node] += min(
                capacity[node],
                remaining * get_weight(node) / sum(map(get_weight, eligible)),
            )
    subtree_budgets = (
        compute_expected_budgets(allocated[node], subtrees[node], get_weight, depth + 1)
        for node in subtrees
    )
    return {
        path: budget for budgets in subtree_budgets for path, budget in budgets.items()
    }


def test_random_tree_budgets_match_iterative_redistribution(spark):
    rng = Random(0)
    paths = [
        (d, lang, s)
        for d in "ABC"
        for lang in "efg"
        for s in "wxyz"
        if rng.random() < 0.8
    ]
    sizes = {path: 2 * int(10 ** rng.uniform(1, 4)) for path in paths}
    levels = {
        "domain": {"A": 5, "B": 0.5},
        "lang": {"e": 3, ("B", "e"): 0.2},
        "source": {"z": 0},
    }
    actual = collect_leaf_budgets(
        spark, MixtureConfig(levels, share=0.5, max_epochs=1.5), sizes
    )

    def get_weight(node):
        level = list(levels.values())[len(node) - 1]
        return level.get(node, level.get(node[-1], 1))

    supplies = {
        path: 1.5 * size * bool(get_weight(path)) for path, size in sizes.items()
    }
    total = sum(sizes.values()) // 2
    assert actual == pytest.approx(
        compute_expected_budgets(total, supplies, get_weight), abs=3
    )
    assert (
        sum(actual.values()) == total
        and 0 < sum(actual[p] == supplies[p] > 0 for p in paths) < 20
    )


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark, either_path):
    sources = ["hot"] * 300 + ["warm"] * 40 + ["rare"] * 5
    docs = create_document_df(
        spark, [(n, "w " * (1 + n % 17), "en", s) for n, s in enumerate(sources)]
    )
    config = replace(UNIFORM_RECIPE, total_tokens=1500, max_epochs=3, seed=7)
    sort_key = F.xxhash64(F.lit(7), "epoch", F.xxhash64("doc_id", "text"))
    ordered_rows = (
        docs.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
        .orderBy("epoch", sort_key)
        .collect()
    )
    rare_tokens = sum(
        len(split_words(row.text)) for row in ordered_rows if row.source == "rare"
    )
    # The remainder token from an odd split goes to the smaller source.
    remaining = {
        "hot": (1500 - rare_tokens) // 2,
        "warm": (1501 - rare_tokens) // 2,
        "rare": rare_tokens,
    }
    expected = []
    for row in ordered_rows:
        if tokens_taken := min(remaining[row.source], len(split_words(row.text))):
            remaining[row.source] -= tokens_taken
            expected.append((row.doc_id, row.epoch, tokens_taken))
    mixed_df = mix_sources(docs.repartition(5), config)
    assert_same_rows(mixed_df.select("doc_id", "epoch", "tokens_taken"), expected)
    assert not any(
        name in get_physical_plan(mixed_df)
        for name in ("Python", "Pandas", "Arrow", "NestedLoop")
    )


def test_handles_edge_case_rows_and_rejects_negative_weights(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "b"),
        (None, "w " * 500_000, None, None),
    ]
    rows += [(3, "w w w w w", "en", "a")] * 3
    docs = with_conflicting_columns(
        create_document_df(spark, rows), "path", "row", "rest", "epoch", "n_tokens"
    )
    mixed_df = mix_sources(docs, replace(UNIFORM_RECIPE, total_tokens=20))
    actual = mixed_df.select("doc_id", "path", "epoch", "n_tokens", "tokens_taken")
    assert collect_sorted_rows(actual) == [
        *[(3, "mine", 0, 5, 4)] * 3,
        (None, "mine", 0, 500_000, 10),
    ]
    assert mix_sources(docs.limit(0), UNIFORM_RECIPE).count() == 0
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"source": {"a": -1}})


def test_sample_mixture_matches_target_size_and_domain_weights(spark, data_dir):
    texts = collect_sorted_rows(run_sql("SELECT text FROM documents", data_dir))
    total = sum(len(split_words(text)) for (text,) in texts)
    tokens_by_domain = dict(
        training_mixture(spark, data_dir)
        .groupBy("domain")
        .sum("tokens_taken")
        .collect()
    )
    shares = {"web": 0.5, "books": 0.3, "wiki": 0.2}
    assert sum(tokens_by_domain.values()) == int(0.8 * total)
    assert tokens_by_domain == pytest.approx(
        {name: 0.8 * total * s for name, s in shares.items()}, abs=2
    )
