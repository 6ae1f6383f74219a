"""Tests that each query with a reference SQL statement returns exactly the same rows as the SQL."""

import pytest

from creektally.catalog import find_queries
from creektally.statements import get_query_sql
from tests.comparing import assert_same_table, run_sql

QUERIES = find_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

# Queries that join individual records or small groups to a table of keys.
SALTED_QUERIES = """
    live_fish_detail report_row_order observations_union live_fish_edits_upsert
    live_totals_incremental_refresh survey_version_history orphan_records duplicate_surveys
    duplicate_sightings position_outliers observer_double_booking creek_name_variants
    carcass_sex_ratio top_creeks_year_over_year redd_histories redd_superimposition
    carcass_nearest_redd spawning_density_grid spawning_ground_clusters observer_crew_networks
    observer_effort escapement_from_redds repair_impact stream_survey_sighting_match
    implausible_counts open_data_archive
""".split()

# Queries that write output, iterate, or must return a row even for empty input.
EMPTY_INPUT_QUERIES = """
    season_report_restart all_years_backfill service_layers_load backup_restore report_row_order
    snapshot_load_check coded_value_violations species_year_rollup survey_edits_upsert
    carcass_nearest_redd spawning_ground_clusters stream_live_fish_totals
    stream_survey_sighting_match implausible_counts open_data_archive
""".split()


def check_query_against_sql(spark, name, folder):
    query = QUERIES[name]
    result_df = query(spark, folder)
    assert_same_table(result_df, run_sql(folder, get_query_sql(query)))
    return result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_data(spark, sample_folder, name):
    plan = check_query_against_sql(spark, name, sample_folder)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_folder, name):
    check_query_against_sql(spark, name, awkward_folder)


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_matches_sql_with_salted_hot_keys(spark, awkward_folder, as_if_large, name):
    check_query_against_sql(spark, name, awkward_folder)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    check_query_against_sql(spark, name, empty_folder)
