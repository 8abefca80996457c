"""Compare pair counting and similarity search with brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from tests.helpers import create_df, collect_rows
from tillroll.operators import similarity
from tillroll.operators.frequent_pairs import find_frequent_pairs


def generate_baskets(seed: int) -> dict[int, Counter]:
    """Generate small baskets from overlapping item clusters, plus two containing most items."""
    rng = random.Random(seed)
    baskets = {-1: Counter(range(-3, 40)), -2: Counter(rng.choices(range(40), k=60))}
    for basket_id in range(120):
        start = int(40 * rng.random() ** 2)
        baskets[basket_id] = Counter(
            rng.choices(range(start, start + 4), k=rng.randint(1, 7))
        )
    return baskets


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, *entry)
        for basket_id, basket in baskets.items()
        for entry in basket.items()
    ]
    return create_df(spark, rows, "basket long, item long, lines long")


def create_basket_lines_df(spark, baskets):
    rows = [
        (basket_id, item)
        for basket_id, basket in baskets.items()
        for item in basket.elements()
    ]
    return create_df(spark, rows, "basket long, item long")


def count_expected_pairs(baskets) -> Counter:
    frequencies = Counter()
    for basket in baskets.values():
        frequencies.update(
            (a, b) for a, b in combinations(sorted(basket.elements()), 2) if a < b
        )
    return frequencies


def collect_pair_counts(pairs_df) -> Counter:
    return Counter(
        {(row.item_1, row.item_2): row.frequency for row in pairs_df.collect()}
    )


def test_frequent_pairs_in_small_baskets_match_brute_force(spark):
    baskets = {
        basket_id: basket
        for basket_id, basket in generate_baskets(seed=2).items()
        if basket_id >= 0
    }
    frequencies = count_expected_pairs(baskets)
    min_share = Fraction(1, 200)
    expected = {
        pair: n
        for pair, n in frequencies.items()
        if n >= frequencies.total() * min_share
    }
    assert 0 < len(expected) < len(frequencies)
    assert (
        collect_pair_counts(
            find_frequent_pairs(create_basket_lines_df(spark, baskets), min_share)
        )
        == expected
    )


@pytest.mark.parametrize("narrow", [0, 10**6], ids=["setting aside", "direct"])
@pytest.mark.parametrize(
    ("threshold", "min_shared"), [(0.3, 3), (0.05, 3), (0.5, 1), (1.0, 2)]
)
def test_similarity_search_matches_brute_force_jaccard(
    spark, monkeypatch, narrow, threshold, min_shared
):
    monkeypatch.setattr(similarity, "NARROW_BASKET", narrow)
    baskets = generate_baskets(seed=3) | {-3: Counter([50, 51]), -4: Counter([50, 51])}
    item_baskets = defaultdict(set)
    for basket_id, basket in baskets.items():
        for item in basket:
            item_baskets[item].add(basket_id)
    overlaps = [
        (
            a,
            b,
            len(item_baskets[a] & item_baskets[b]),
            len(item_baskets[a] | item_baskets[b]),
        )
        for a, b in combinations(sorted(item_baskets), 2)
    ]
    expected = [
        (a, b, intersection_size, intersection_size / union_size)
        for a, b, intersection_size, union_size in overlaps
        if intersection_size >= min_shared
        and intersection_size / union_size >= threshold
    ]

    similar_df = similarity.find_similar_items(
        create_basket_items_df(spark, baskets), threshold, min_shared
    )

    assert expected
    assert sorted(collect_rows(similar_df)) == expected
