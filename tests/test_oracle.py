"""Every query with reference SQL returns the same rows as DuckDB running that SQL
over the same Parquet tables, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tessera.plans import matrices, movies, products, rating_log, raw_folder, staff, text_jobs, trips, videos
from tessera.streaming import current_means
from tessera.streaming import jobs as streams

CASES = [
    (movies.genre_counts_query, movies.GENRE_COUNTS_SQL),
    (movies.genre_counts_space_layout_query, movies.GENRE_COUNTS_SQL),
    (movies.rerun_replaces_output_query, movies.RERUN_REPLACES_OUTPUT_SQL),
    (movies.genre_mean_ratings_query, movies.GENRE_MEAN_RATINGS_SQL),
    (movies.top_rated_per_genre_query, movies.TOP_RATED_PER_GENRE_SQL),
    (movies.genre_year_counts_query, movies.GENRE_YEAR_COUNTS_SQL),
    (movies.movie_rating_stats_query, movies.MOVIE_RATING_STATS_SQL),
    (movies.user_rating_activity_query, movies.USER_RATING_ACTIVITY_SQL),
    (movies.unrated_movies_query, movies.UNRATED_MOVIES_SQL),
    (movies.orphan_ratings_query, movies.ORPHAN_RATINGS_SQL),
    (movies.latest_rating_per_user_movie_query, movies.LATEST_RATING_PER_USER_MOVIE_SQL),
    (movies.filter_has_token_query, movies.FILTER_HAS_TOKEN_SQL),
    (movies.explode_tokens_query, movies.EXPLODE_TOKENS_SQL),
    (movies.join_lookup_query, movies.JOIN_LOOKUP_SQL),
    (movies.join_entity_facts_query, movies.JOIN_ENTITY_FACTS_SQL),
    (movies.top_rated_in_genre_query, movies.TOP_RATED_IN_GENRE_SQL),
    (movies.agg_count_query, movies.AGG_COUNT_SQL),
    (movies.agg_avg_query, movies.AGG_AVG_SQL),
    (movies.fn_weekday_label_query, movies.FN_WEEKDAY_LABEL_SQL),
    (movies.approx_frequent_movies_query, movies.APPROX_FREQUENT_MOVIES_SQL),
    (movies.ratings_per_month_query, movies.RATINGS_PER_MONTH_SQL),
    (movies.user_genre_affinity_query, movies.USER_GENRE_AFFINITY_SQL),
    (trips.weekday_trips_query, trips.WEEKDAY_TRIPS_SQL),
    (trips.weekday_trips_lenient_query, trips.WEEKDAY_TRIPS_LENIENT_SQL),
    (trips.monthly_base_trips_query, trips.MONTHLY_BASE_TRIPS_SQL),
    (trips.trips_per_vehicle_query, trips.TRIPS_PER_VEHICLE_SQL),
    (trips.agg_sum_query, trips.AGG_SUM_SQL),
    (trips.fn_parse_date_query, trips.FN_PARSE_DATE_SQL),
    (trips.fn_parse_date_lenient_query, trips.FN_PARSE_DATE_LENIENT_SQL),
    (trips.union_inputs_query, text_jobs.UNION_INPUTS_SQL),
    (videos.top_categories_query, videos.TOP_CATEGORIES_SQL),
    (videos.category_view_totals_query, videos.CATEGORY_VIEW_TOTALS_SQL),
    (videos.top_videos_by_views_query, videos.TOP_VIDEOS_BY_VIEWS_SQL),
    (videos.topk_rows_query, videos.TOPK_ROWS_SQL),
    (videos.topk_groups_query, videos.TOPK_GROUPS_SQL),
    (videos.project_columns_query, videos.PROJECT_COLUMNS_SQL),
    (videos.related_in_degree_query, videos.RELATED_IN_DEGREE_SQL),
    (videos.related_video_triangles_query, videos.RELATED_VIDEO_TRIANGLES_SQL),
    (staff.high_earners_query, staff.HIGH_EARNERS_SQL),
    (staff.top_earners_query, staff.TOP_EARNERS_SQL),
    (staff.top_earners_per_dept_query, staff.TOP_EARNERS_PER_DEPT_SQL),
    (staff.dept_salary_stats_query, staff.DEPT_SALARY_STATS_SQL),
    (staff.distinct_rows_query, staff.DISTINCT_ROWS_SQL),
    (staff.filter_threshold_query, staff.FILTER_THRESHOLD_SQL),
    (staff.fn_format_record_query, staff.FN_FORMAT_RECORD_SQL),
    (products.product_descriptions_query, products.PRODUCT_DESCRIPTIONS_SQL),
    (products.products_without_code_query, products.PRODUCTS_WITHOUT_CODE_SQL),
    (products.code_conflicts_query, products.CODE_CONFLICTS_SQL),
    (products.fn_parse_numbers_query, products.FN_PARSE_NUMBERS_SQL),
    (products.product_price_stats_query, products.PRODUCT_PRICE_STATS_SQL),
    (matrices.matrix_add_query, matrices.MATRIX_ADD_SQL),
    (matrices.matrix_add_files_query, matrices.MATRIX_ADD_FILES_SQL),
    (matrices.matrix_multiply_query, matrices.MATRIX_MULTIPLY_SQL),
    (matrices.matrix_multiply_files_query, matrices.MATRIX_MULTIPLY_FILES_SQL),
    (matrices.matrix_chain_product_query, matrices.MATRIX_CHAIN_PRODUCT_SQL),
    (matrices.agg_product_query, matrices.AGG_PRODUCT_SQL),
    (matrices.sort_by_key_query, matrices.SORT_BY_KEY_SQL),
    (matrices.sink_text_query, matrices.SINK_TEXT_SQL),
    (text_jobs.scan_by_filename_query, text_jobs.SCAN_BY_FILENAME_SQL),
    (text_jobs.fn_split_query, text_jobs.FN_SPLIT_SQL),
    (text_jobs.fn_tokens_query, text_jobs.FN_TOKENS_SQL),
    (text_jobs.fn_trim_field_query, text_jobs.FN_TRIM_FIELD_SQL),
    (text_jobs.filter_min_fields_query, text_jobs.FILTER_MIN_FIELDS_SQL),
    (text_jobs.ingest_movies_query, text_jobs.INGEST_MOVIES_SQL),
    (text_jobs.ingest_ratings_query, text_jobs.INGEST_RATINGS_SQL),
    (text_jobs.ingest_trips_query, text_jobs.INGEST_TRIPS_SQL),
    (text_jobs.ingest_videos_query, text_jobs.INGEST_VIDEOS_SQL),
    (text_jobs.ingest_employees_query, text_jobs.INGEST_EMPLOYEES_SQL),
    (text_jobs.ingest_products_query, text_jobs.INGEST_PRODUCTS_SQL),
    (text_jobs.ingest_codes_query, text_jobs.INGEST_CODES_SQL),
    (text_jobs.scan_matrix_query, text_jobs.SCAN_MATRIX_SQL),
    (text_jobs.genre_counts_text_query, text_jobs.GENRE_COUNTS_TEXT_SQL),
    (text_jobs.weekday_trips_text_query, text_jobs.WEEKDAY_TRIPS_TEXT_SQL),
    (text_jobs.weekday_trips_lenient_text_query, text_jobs.WEEKDAY_TRIPS_LENIENT_TEXT_SQL),
    (text_jobs.top_rated_in_genre_text_query, text_jobs.TOP_RATED_IN_GENRE_TEXT_SQL),
    (text_jobs.top_categories_text_query, text_jobs.TOP_CATEGORIES_TEXT_SQL),
    (text_jobs.high_earners_text_query, text_jobs.HIGH_EARNERS_TEXT_SQL),
    (text_jobs.top_earners_text_query, text_jobs.TOP_EARNERS_TEXT_SQL),
    (text_jobs.product_descriptions_text_query, text_jobs.PRODUCT_DESCRIPTIONS_TEXT_SQL),
    (text_jobs.matrix_add_text_query, text_jobs.MATRIX_ADD_TEXT_SQL),
    (text_jobs.matrix_multiply_text_query, text_jobs.MATRIX_MULTIPLY_TEXT_SQL),
    (text_jobs.matrix_multiply_all_cells_query, text_jobs.MATRIX_MULTIPLY_ALL_CELLS_SQL),
    (matrices.matrix_add_sorted_text_query, matrices.MATRIX_ADD_SORTED_TEXT_SQL),
    (rating_log.ratings_late_arrivals_query, rating_log.RATINGS_LATE_ARRIVALS_SQL),
    (rating_log.daily_ratings_restated_query, rating_log.DAILY_RATINGS_RESTATED_SQL),
    (rating_log.ratings_with_past_mean_query, rating_log.RATINGS_WITH_PAST_MEAN_SQL),
    (streams.ratings_once_stream_query, streams.RATINGS_ONCE_SQL),
    (streams.genre_counts_stream_query, movies.GENRE_COUNTS_SQL),
    (streams.weekday_trips_stream_query, trips.WEEKDAY_TRIPS_LENIENT_SQL),
    (streams.movie_mean_rating_stream_query, streams.MOVIE_MEAN_RATING_SQL),
    (streams.ratings_daily_window_stream_query, streams.RATINGS_DAILY_WINDOW_SQL),
    (streams.high_earners_stream_query, staff.HIGH_EARNERS_SQL),
    (movies.viewer_retention_query, movies.VIEWER_RETENTION_SQL),
    (trips.base_reporting_gaps_query, trips.BASE_REPORTING_GAPS_SQL),
    (text_jobs.movie_list_changes_query, text_jobs.MOVIE_LIST_CHANGES_SQL),
    (raw_folder.load_raw_folder_query, raw_folder.LOAD_RAW_FOLDER_SQL),
    (current_means.movie_current_mean_stream_query, current_means.MOVIE_CURRENT_MEAN_SQL),
]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=[q.__name__ for q, _ in CASES])
def test_small_tables(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize(("query", "sql"), CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)
