from tests.helpers import create_df, collect_rows
from tillroll.operators import popularity


def test_long_tail_purchases_do_not_increase_ranking_search_depth(spark, monkeypatch):
    original_places_up_to = popularity._places_up_to
    depths = {}

    def places_up_to_spy(depths_df):
        depths.update(collect_rows(depths_df))
        return original_places_up_to(depths_df)

    monkeypatch.setattr(popularity, "_places_up_to", places_up_to_spy)
    monkeypatch.setattr(popularity, "HEAD_PLACES", 4)
    buyer_counts = {10: 5, 11: 3, 12: 3, 13: 3, 14: 3, 15: 2}
    rows = [
        (customer, item)
        for item, count in buyer_counts.items()
        for customer in range(count)
    ]
    rows += [(9, item) for item in range(100, 150)]
    purchases_df = create_df(spark, rows, "customer_id long, item long")

    recommendations = sorted(
        collect_rows(popularity.recommend_popular_items(purchases_df, 2))
    )

    assert depths == {0: 8, 1: 8, 2: 7, 3: 3, 4: 3, 9: 5}
    assert len(recommendations) == 2 * len(depths)
    assert recommendations[-2:] == [(9, 1, 10, -1 / 5), (9, 2, 11, -1 / 3)]
