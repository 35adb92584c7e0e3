import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from synthledger.llm import jobs
from synthledger.llm.mixing import Recipe, mix, schedule, solve_exponent
from tests.llm.support import documents
from tests.support import read_input_records, collect_dicts, collect_multiset

SIZES = np.array([10.0, 100.0, 10_000.0])
COUNTS = np.array([2.0, 3.0, 1.0])
SOURCES = {"large": 900, "medium": 200, None: 60, "small": 40}


@pytest.fixture
def uneven(spark):
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [(i, "x" * (5 + i % 11), "en", source) for i, source in enumerate(sources)]
    return documents(spark, rows)


def weights_for_exponent(exponent):
    return SIZES**exponent / (COUNTS @ SIZES**exponent)


def reference_weights(sizes, recipe):
    """Lower the exponent in small steps until the target entropy or the epoch limit is reached."""
    for exponent in np.linspace(1, 0, 20_001):
        total = sum(size**exponent for size in sizes.values())
        weights = {source: size**exponent / total for source, size in sizes.items()}
        entropy = -sum(
            weight * math.log(weight, len(sizes)) for weight in weights.values()
        )
        epochs = max(
            recipe.budget * sizes.total() * weights[source] / sizes[source]
            for source in sizes
        )
        if entropy >= recipe.target_entropy or epochs >= recipe.max_epochs:
            break
    return exponent, weights


def test_exponent_reaches_target_entropy():
    weights = weights_for_exponent(
        solve_exponent(SIZES, COUNTS, Recipe(1, 0.8, math.inf))
    )
    assert -COUNTS @ (weights * np.log(weights)) == pytest.approx(0.8 * math.log(6))


def test_max_epochs_takes_precedence_over_target_entropy():
    weights = weights_for_exponent(
        solve_exponent(SIZES, COUNTS, Recipe(0.5, 1, max_epochs=3))
    )
    assert (0.5 * (COUNTS @ SIZES) * weights / SIZES).max() == pytest.approx(3)


def test_recipe_boundary_values():
    assert solve_exponent(SIZES, COUNTS, Recipe(target_entropy=0)) == 1
    assert solve_exponent(SIZES, COUNTS, Recipe(1, 1, math.inf)) == pytest.approx(
        0, abs=1e-6
    )
    with pytest.raises(ValueError, match="budget"):
        Recipe(budget=3, max_epochs=2)


def test_schedule_fills_token_budgets_epoch_by_epoch(uneven, as_if_large):
    recipe = Recipe(budget=1.5, target_entropy=0.9, max_epochs=8, block_tokens=100)
    schedule_df = schedule(uneven, length("text"), recipe)
    rows = collect_dicts(schedule_df)
    sizes = Counter()
    for doc in collect_dicts(uneven):
        sizes[doc["source"]] += len(doc["text"])
    scaled_sizes = {
        source: size ** rows[0]["exponent"] for source, size in sizes.items()
    }
    for source, count in SOURCES.items():
        source_rows = [row for row in rows if row["source"] == source]
        budget = 1.5 * sizes.total() * scaled_sizes[source] / sum(scaled_sizes.values())
        assert abs(sum(row["n_tokens"] for row in source_rows) - budget) <= 7.5
        early_token_counts = [
            row["n_tokens"] for row in source_rows if row["position"] < 0.3
        ]
        assert abs(sum(early_token_counts) - 0.3 * budget) <= 7.5
        docs_per_epoch = Counter(row["epoch"] for row in source_rows)
        assert all(
            docs_per_epoch[epoch] == count for epoch in range(max(docs_per_epoch))
        )
        assert len({(row["doc_id"], row["epoch"]) for row in source_rows}) == len(
            source_rows
        )
    assert max(row["epoch"] for row in rows) >= 2
    assert collect_multiset(
        schedule(uneven.repartition(5), length("text"), recipe)
    ) == collect_multiset(schedule_df)


def test_mix_matches_schedule_and_depends_on_seed(uneven):
    token_count = length("text")
    mixed_df = mix(uneven, token_count)
    assert mixed_df.columns == uneven.columns
    assert collect_multiset(mixed_df.select("doc_id")) == collect_multiset(
        schedule(uneven, token_count).select("doc_id")
    )
    assert collect_multiset(mixed_df) != collect_multiset(
        mix(uneven, token_count, Recipe(seed=1))
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    mixed_df = mix(odd_docs, jobs.training_token_count(), Recipe(target_entropy=0))
    assert collect_multiset(mixed_df) == Counter(set(collect_multiset(odd_docs)))
    assert not collect_dicts(
        schedule(odd_docs.filter("doc_id IN (1, 2)"), length("text"))
    )
    assert not collect_dicts(mix(no_docs, length("text")))


def test_job_matches_reference(spark, small_dir, token_ids):
    docs = read_input_records(small_dir, "documents")
    token_counts = {doc["doc_id"]: len(token_ids(doc["text"])) for doc in docs}
    rows = collect_dicts(jobs.source_mixture(spark, small_dir))
    assert all(row["n_tokens"] == token_counts[row["doc_id"]] for row in rows)
    assert sum(row["n_tokens"] for row in rows) == pytest.approx(
        sum(token_counts.values()), rel=0.05
    )

    input_tokens, mixed_tokens = Counter(), Counter()
    for doc in docs:
        input_tokens[doc["source"]] += token_counts[doc["doc_id"]]
    for row in rows:
        mixed_tokens[row["source"]] += row["n_tokens"]
    exponent, weights = reference_weights(input_tokens, jobs.EVEN_MIXTURE)
    assert 0 < exponent < 0.9 and rows[0]["exponent"] == pytest.approx(
        exponent, abs=1e-4
    )
    assert {row["source"]: row["weight"] for row in rows} == pytest.approx(
        weights, rel=1e-3
    )
    for source, weight in weights.items():
        max_doc_tokens = max(
            token_counts[doc["doc_id"]] for doc in docs if doc["source"] == source
        )
        assert (
            abs(mixed_tokens[source] - weight * input_tokens.total())
            <= max_doc_tokens / 2 + 1
        )
    assert np.std(list(mixed_tokens.values())) < 0.9 * np.std(
        list(input_tokens.values())
    )
