"""Check that each analysis with a DuckDB reference query returns the same rows as that query."""

import pytest

from lexmast.plans import (
    clustering,
    clustering_sql,
    files,
    files_sql,
    reports,
    reports_sql,
    spatial,
    spatial_sql,
    towers,
    towers_sql,
    words,
    words_sql,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql

STATEMENTS = {
    words.tokenize: words_sql.TOKENS,
    words.normalize_words: words_sql.NORMALIZED_TOKENS,
    words.drop_empty_words: words_sql.WORDS,
    words.count_words: words_sql.NORMALIZED_TOKEN_COUNTS,
    words.word_count: words_sql.WORD_COUNTS,
    words.write_word_counts: words_sql.DOCUMENT_WORD_COUNTS,
    words.word_count_by_language: words_sql.WORD_COUNTS_BY_LANGUAGE,
    words.word_count_by_chapter: words_sql.WORD_COUNTS_BY_CHAPTER,
    words.word_positions: words_sql.WORD_POSITIONS,
    words.word_spellings: words_sql.WORD_SPELLINGS,
    words.word_pair_counts: words_sql.WORD_PAIR_COUNTS,
    words.word_rank_coverage: words_sql.WORD_RANK_COVERAGE,
    words.top_words_per_book: words_sql.TOP_WORDS_PER_BOOK,
    words.distinctive_words: words_sql.DISTINCTIVE_WORDS,
    words.vocabulary_richness: words_sql.VOCABULARY_RICHNESS,
    words.vocabulary_growth: words_sql.VOCABULARY_GROWTH,
    words.fit_word_frequency_law: words_sql.WORD_FREQUENCY_LAWS,
    words.cluster_books_by_words: words_sql.BOOK_CLUSTERS,
    towers.filter_networks: towers_sql.CHOSEN_NETWORKS,
    towers.lte_towers: towers_sql.LTE_TOWERS,
    towers.non_lte_towers: towers_sql.NON_LTE_TOWERS,
    towers.towers_to_centroids: towers_sql.SEED_CENTROIDS,
    towers.towers_to_points: towers_sql.TOWER_POINTS,
    towers.first_k_seeds: towers_sql.FIRST_SEEDS,
    towers.count_seed_towers: towers_sql.SEED_COUNTS,
    towers.seed_id_collisions: towers_sql.SEED_ID_COLLISIONS,
    towers.audit_towers: towers_sql.TOWER_AUDIT,
    towers.upsert_tower_updates: towers_sql.CURRENT_TOWERS,
    towers.write_towers_by_region: towers_sql.TOWERS_BY_REGION,
    files.cluster_tower_files: files_sql.TOWER_FILE_CLUSTERS,
    files.validate_tower_exports: files_sql.EXPORT_VALIDATION,
    files.load_tower_exports: files_sql.LOADED_TOWERS,
    files.cluster_point_files: files_sql.POINT_FILE_CLUSTERS,
    files.plot_cluster_files: files_sql.PLOT_FILE_GRIDS,
    clustering.assign_nearest: clustering_sql.NEAREST_CENTERS,
    clustering.update_centroids: clustering_sql.RUN_CENTROIDS,
    clustering.tower_centroids: clustering_sql.TOWER_CENTROIDS,
    clustering.kmeans_centroids: clustering_sql.POINT_CENTROIDS,
    clustering.cluster_towers: clustering_sql.TOWER_CLUSTERS,
    clustering.write_assignments: clustering_sql.COARSE_TOWER_CLUSTERS,
    clustering.cluster_network_towers: clustering_sql.CHOSEN_NETWORK_CLUSTERS,
    clustering.cluster_towers_per_network: clustering_sql.CLUSTERS_PER_NETWORK,
    clustering.cluster_towers_per_region: clustering_sql.CLUSTERS_PER_REGION,
    clustering.kmeans_weighted_towers: clustering_sql.WEIGHTED_CENTROIDS,
    clustering.recluster_after_updates: clustering_sql.REFRESHED_CENTROIDS,
    clustering.cluster_border_towers: clustering_sql.BORDER_TOWERS,
    clustering.cluster_radio_mix: clustering_sql.RADIO_MIX,
    clustering.seed_drift: clustering_sql.SEED_DRIFT,
    clustering.kmeans_seed_sensitivity: clustering_sql.SEED_TRIALS,
    spatial.nearest_lte_tower: spatial_sql.NEAREST_LTE,
    spatial.nearest_lte_in_network: spatial_sql.NEAREST_LTE_IN_NETWORK,
    spatial.lte_coverage_gaps: spatial_sql.COVERAGE_GAPS,
    spatial.tower_density_clusters: spatial_sql.DENSITY_CLUSTERS,
    spatial.split_map_regions: spatial_sql.MAP_REGIONS,
    reports.cluster_summary: reports_sql.CLUSTER_SUMMARY,
    reports.cluster_outliers: reports_sql.CLUSTER_OUTLIERS,
    reports.cluster_silhouette: reports_sql.CLUSTER_SILHOUETTE,
    reports.compare_cluster_runs: reports_sql.RUN_AGREEMENT,
    reports.cluster_plot_grid: reports_sql.PLOT_GRID,
    reports.plot_zoom_levels: reports_sql.ZOOM_TILES,
}

# These brute-force queries use thousands of seeds or fifty iterations, so they are only fast
# enough on the smallest dataset.
COSTLY_STATEMENTS = {
    clustering.cluster_towers_default_k: clustering_sql.ALL_SEED_CLUSTERS,
    clustering.cluster_towers_resumed: clustering_sql.LONG_RUN_CENTROIDS,
}


def assert_matches_sql(result, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert expected.num_rows
    assert_same_rows(result, expected)
    assert "CartesianProduct" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)


@pytest.mark.parametrize("analysis", STATEMENTS)
def test_analysis_matches_reference_sql(spark, data_dir, analysis):
    assert_matches_sql(analysis(spark, data_dir), STATEMENTS[analysis], data_dir)


@pytest.mark.parametrize("analysis", COSTLY_STATEMENTS)
def test_analysis_matches_costly_reference_sql(spark, tiny_data_dir, analysis):
    assert_matches_sql(
        analysis(spark, tiny_data_dir), COSTLY_STATEMENTS[analysis], tiny_data_dir
    )


@pytest.mark.parametrize("analysis", STATEMENTS)
def test_analysis_matches_reference_sql_on_edge_cases(spark, odd_data_dir, analysis):
    assert_matches_sql(
        analysis(spark, odd_data_dir), STATEMENTS[analysis], odd_data_dir
    )
