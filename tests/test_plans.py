"""Physical plan checks: no Python evaluation in the hot path, no Cartesian products,
map-side partial work before shuffles, and pushdown into the Parquet scan."""

from __future__ import annotations

import pytest

from tessera.plans import matrices, movies, products, staff, text_jobs, trips, videos


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_BATCH = [
    movies.genre_counts_query,
    movies.genre_mean_ratings_query,
    movies.top_rated_per_genre_query,
    movies.movie_rating_stats_query,
    movies.join_lookup_query,
    movies.top_rated_in_genre_query,
    trips.weekday_trips_query,
    trips.weekday_trips_lenient_query,
    videos.category_view_totals_query,
    videos.top_videos_by_views_query,
    videos.related_in_degree_query,
    staff.top_earners_per_dept_query,
    staff.dept_salary_stats_query,
    products.product_descriptions_query,
    matrices.matrix_chain_product_query,
    text_jobs.top_rated_in_genre_text_query,
    text_jobs.product_descriptions_text_query,
]


@pytest.mark.parametrize("query", ALL_BATCH, ids=lambda q: q.__name__)
def test_no_python_evaluation_or_cartesian_product(spark, small_dir, query):
    plan = plan_text(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_global_top_k_is_take_ordered(spark, small_dir):
    plan = movies.top_rated_in_genre_query(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(staff.top_earners_per_dept_query(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_selection_is_map_only_and_pushed_down(spark, small_dir):
    plan = plan_text(staff.high_earners_query(spark, small_dir))
    assert "Exchange" not in plan
    pushed = plan_text(staff.filter_threshold_query(spark, small_dir))
    assert "GreaterThanOrEqual(salary,3500000)" in pushed


def test_aggregates_combine_before_the_shuffle(spark, small_dir):
    plan = plan_text(trips.weekday_trips_query(spark, small_dir))
    assert "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(videos.top_categories_query(spark, small_dir))
    assert "ReadSchema: struct<category:string,rate:double>" in plan
