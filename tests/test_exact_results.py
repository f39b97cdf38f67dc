"""Test that every batch job with an exact result matches its reference SQL query."""

import pytest

from shelfscope.plans import (
    browsing,
    browsing_sql,
    fitting,
    fitting_sql,
    ingest,
    ingest_sql,
    plotting,
    plotting_sql,
    segments,
    segments_sql,
    trends,
    trends_sql,
    upkeep,
    upkeep_sql,
)
from tests.support.compare import assert_matches_sql

REFERENCE_QUERIES = {
    ingest.load_catalog: ingest_sql.LOADED_CATALOG,
    ingest.export_file_audit: ingest_sql.RECORDS_PER_FILE,
    ingest.catalog_csv_round_trip: ingest_sql.CATALOG_AFTER_CSV_ROUND_TRIP,
    ingest.publish_catalog_by_year: ingest_sql.PUBLISHED_CATALOG,
    browsing.browse_catalog: browsing_sql.FIRST_ROWS_AS_CELLS,
    browsing.preview_vertical: browsing_sql.FIRST_ROWS_UNPIVOTED,
    browsing.select_all_columns: browsing_sql.ALL_CATALOG_COLUMNS,
    browsing.catalog_labels: browsing_sql.ALL_GAME_LABELS,
    browsing.lookup_games: browsing_sql.GAMES_BY_KEY,
    browsing.lookup_labels: browsing_sql.LABELS_BY_KEY,
    browsing.lookup_as_of: browsing_sql.GAMES_AS_OF_LOOKUP,
    browsing.catalog_column_profile: browsing_sql.COLUMN_PROFILES,
    browsing.release_date_audit: browsing_sql.ROWS_PER_DATE_FORMAT,
    browsing.repeated_app_ids: browsing_sql.DUPLICATE_APPIDS,
    upkeep.merge_catalog_updates: upkeep_sql.MERGED_CATALOG,
    upkeep.refresh_yearly_counts: upkeep_sql.YEARLY_GAINS_AND_LOSSES,
    upkeep.price_history: upkeep_sql.PRICE_PERIODS,
    trends.release_trend: trends_sql.YEARLY_TREND,
    trends.release_trend_line: trends_sql.TREND_LINE_POINTS,
    trends.release_year_bounds: trends_sql.YEAR_BOUNDS,
    trends.describe_trend_points: trends_sql.HOVERED_YEARS,
    trends.release_trend_windowed: trends_sql.TREND_WITH_RESIDUALS,
    trends.release_trend_backtest: trends_sql.YEARLY_FORECASTS,
    trends.cluster_release_trends: trends_sql.TREND_PER_CLUSTER,
    trends.publisher_release_trends: trends_sql.TREND_PER_PUBLISHER,
    trends.genre_yearly_series: trends_sql.SERIES_PER_GENRE,
    trends.monthly_release_series: trends_sql.MONTHLY_SERIES,
    trends.yearly_price_and_reviews: trends_sql.YEARLY_PRICES_AND_REVIEWS,
    trends.feature_pair_fits: trends_sql.LINES_PER_FEATURE_PAIR,
    fitting.cluster_features: fitting_sql.FEATURE_VALUES,
    fitting.cluster_catalog_stable: fitting_sql.STABLE_CLUSTERS,
    fitting.kmeans_per_release_year: fitting_sql.CLUSTERS_PER_YEAR,
    fitting.kmeans_warm_start: fitting_sql.WARM_START_HISTORY,
    segments.assign_clusters: segments_sql.GAMES_WITH_CLUSTER,
    segments.cluster_members: segments_sql.MEMBERS_OF_ONE_CLUSTER,
    segments.cluster_profiles: segments_sql.CLUSTER_PROFILES,
    segments.cluster_representatives: segments_sql.GAMES_NEAREST_CENTRES,
    segments.cluster_outliers: segments_sql.CLUSTER_OUTLIERS,
    segments.cluster_top_tags: segments_sql.TOP_TAGS_PER_CLUSTER,
    segments.publisher_cluster_mix: segments_sql.CLUSTERS_PER_PUBLISHER,
    segments.cluster_migrations: segments_sql.APPS_PER_MIGRATION,
    segments.cluster_model_overlap: segments_sql.OVERLAP_PER_MODEL_PAIR,
    plotting.point_index: plotting_sql.PLOTTED_GAMES_BY_POINT,
    plotting.point_index_one_feature: plotting_sql.FIRST_GAME_PER_PLOTTED_PRICE,
    plotting.scatter_density: plotting_sql.GAMES_PER_GRID_CELL,
    plotting.describe_cluster_points: plotting_sql.HOVER_LABELS,
    plotting.hover_hotspots: plotting_sql.HOVERS_PER_PLOTTED_GAME,
    plotting.games_at_points: plotting_sql.CATALOG_GAMES_PER_HOVER,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_QUERIES[job])
