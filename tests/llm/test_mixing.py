from collections import defaultdict

import pytest

from reelbook.llm.documents import deterministic_uniform
from reelbook.llm.mixing import mix_sources, explode_copies
from tests.llm.corpus import assert_columns_preserved, make_documents


def redistributed_targets(sizes, weights, budget):
    targets, uncapped = {}, set(sizes)
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: 2 * sizes[source] for source in capped}
        uncapped -= capped


def pareto_copies(rows):
    """Return the expected copy counts under Pareto sampling, keyed by random draw.

    Inclusion probabilities are found by bisection.
    """
    full_epochs, remainder = divmod(rows[0].target, rows[0].source_size)
    low, high = 0.0, 1.0
    for _ in range(80):
        scale = (low + high) / 2
        low, high = (
            (scale, high)
            if sum(min(1, scale * row.size) * row.size for row in rows) < remainder
            else (low, scale)
        )
    size_by_sort_key = defaultdict(int)
    for row in (row for row in rows if row.size):
        inclusion_prob = min(1, high * row.size)
        size_by_sort_key[
            row.chance / (1 - row.chance) * (1 - inclusion_prob) / inclusion_prob,
            row.chance,
        ] += row.size
    copies, cumulative_size = {}, 0
    for (_, draw), size in sorted(size_by_sort_key.items()):
        copies[draw] = full_epochs + (cumulative_size + size / 2 <= remainder)
        cumulative_size += size
    return copies


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_edge_case_rows_match_reference_implementation(docs, as_if_large):
    rows = (
        mix_sources(docs, (5, 2, 1), volume=1.5)
        .withColumn("chance", deterministic_uniform(0))
        .collect()
    )
    assert_columns_preserved(rows)
    assert all(row.size == len((row.text or "").encode().split()) for row in rows)
    groups = group_by_source(rows)
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    weights = dict(zip(["s0", "s1", "s2", "s3", "É", None], [5, 2, 1, 5, 2, 1]))
    targets = redistributed_targets(sizes, weights, 1.5 * sum(sizes.values()))
    for source, group in groups.items():
        assert {row.source_size for row in group} == {sizes[source]}
        assert group[0].target == pytest.approx(targets[source])
        expected_copies = pareto_copies(group)
        assert [row.copies for row in group] == [
            expected_copies.get(row.chance, 0) for row in group
        ]


def test_named_weights_are_met_within_half_a_document(spark):
    rows = [
        (n, "w " * (1 + n * 7 % 90), None, ["web", "books", None, "spam"][n % 4], None)
        for n in range(1200)
    ]
    mixed = mix_sources(
        make_documents(spark, rows), {"web": 1, "books": 4, None: 2}, volume=0.6
    )
    groups = group_by_source(
        mixed.withColumn("chance", deterministic_uniform(0)).collect()
    )
    total_size = sum(group[0].source_size for group in groups.values())
    for source, weight in {"web": 1, "books": 4, None: 2, "spam": 0}.items():
        assert sum(row.size * row.copies for row in groups[source]) == pytest.approx(
            0.6 * total_size * weight / 7, abs=45
        )
    expected_copies = pareto_copies(groups["web"])
    assert all(row.copies == expected_copies[row.chance] for row in groups["web"])
    assert {row.copies for row in groups["books"]} == {1, 2}
    assert explode_copies(mixed).count() == sum(
        row.copies for group in groups.values() for row in group
    )


def test_rejects_invalid_weights(docs):
    for weights in ([], [1, -1], {}):
        with pytest.raises(ValueError):
            mix_sources(docs, weights)
