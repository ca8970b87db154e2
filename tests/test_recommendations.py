from feedlens.models.recommendations import recommend_by_community
from tests.builders import get_final_plan, make_df, rows


def test_excludes_already_retweeted_authors_across_pages_without_anti_join(
    spark, at_scale
):
    edges = [(1, author_id) for author_id in range(100, 160)] + [
        (2, author_id) for author_id in range(100, 200)
    ]
    edges_df = make_df(spark, {"retweeter_id": "bigint", "author_id": "bigint"}, edges)
    recommendations_df = recommend_by_community(
        edges_df, spark.range(3).selectExpr("id AS user_id", "id AS community_id"), 10
    )
    assert rows(recommendations_df, "user_id", "rank", "author_id") == [
        (1, rank, 159 + rank) for rank in range(1, 11)
    ]
    plan = get_final_plan(recommendations_df)
    assert (
        plan.count("Exchange hashpartitioning(user_id") == 1 and "LeftAnti" not in plan
    )
