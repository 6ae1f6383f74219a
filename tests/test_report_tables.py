"""Test the report tables against hand-computed results and check their query plans."""

import pytest
from pyspark.errors import PySparkException

from creektally.operators.aggregates import sum_by
from creektally.plans import tables
from creektally.plans.live_fish import COUNTERS, live_fish_totals
from creektally.plans.roster import rosters, with_roster
from creektally.statements import get_query_sql
from creektally.steps.rows import surveys_in_report_order
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_sql,
    settings,
    count_shuffled_rows,
)
from tests.records import (
    find,
    records_to_df,
    observer,
    sighting,
    survey,
    write_data_folder,
)
from tests.worked_example import table

AGGREGATE_QUERIES = [
    tables.live_fish_summary,
    tables.carcass_summary,
    tables.live_fish_review,
    tables.carcass_review,
]


def test_survey_metadata(spark, example_folder):
    columns = (
        "globalid dtmDate_Pacific strFullName dtmManualTimeTotal CreationDate_Pacific"
    )
    expected = """
        s1 | 10/20/2021 | Zoe Reed, Al Moss  | 0 days 02:30:00   | 10/20/2021 13:00:00 PDT-0700
        s2 | 11/03/2021 | Kim Lake, Kim Lake | 0 days 00:55:00   | 11/05/2021 00:00:00 PDT-0700
        s3 | 11/04/2021 | -                  | -1 days +02:00:00 | 11/04/2021 23:59:59 PDT-0700
        s4 | 11/07/2021 | -                  | 0 days 02:30:00   | 11/07/2021 01:30:00 PST-0800
        s5 | 12/31/2020 | -                  | NaT               | 12/31/2020 20:00:00 PST-0800
        s7 | 12/01/2021 | -                  | 0 days 00:45:00   | -
        s8 | 02/10/2021 | -                  | 0 days 00:00:00   | 02/10/2021 13:00:00 PST-0800
    """
    metadata = tables.survey_metadata(spark, example_folder)
    assert_same_rows(metadata.select(*columns.split()), table(expected))


def test_live_fish_summary_values_and_order(spark, example_folder):
    summary = tables.live_fish_summary(spark, example_folder)
    expected = """
        s1 | Chum    | 3 | 1 | 1 | 1 | 1 | 1.0 | 2
        s1 | -       | 1 | 1 | 0 | 0 | 0 | 0.5 | 0
        s2 | Chinook | 2 | 1 | 1 | 0 | 0 | 0.0 | 0
        s2 | Chum    | 7 | 3 | 3 | 1 | 1 | 3.0 | 5
        s2 | Coho    | 0 | 0 | 0 | 0 | 0 | 0.0 | 0
        s2 | -       | 0 | 0 | 0 | 0 | 0 | 0.0 | 1
        s3 | Coho    | 1 | 0 | 1 | 0 | 0 | 0.5 | 0
        s4 | -       | 0 | - | - | - | - | -   | -
        s8 | -       | 0 | - | - | - | - | -   | -
        s5 | -       | 0 | - | - | - | - | -   | -
        s7 | -       | 0 | - | - | - | - | -   | -
    """
    assert collect_rows(summary.select("globalid", *summary.columns[14:22])) == table(
        expected
    )


def test_carcass_summary_values_and_order(spark, example_folder):
    summary = tables.carcass_summary(spark, example_folder)
    expected = """
        s1 | Chum | 21 | 9 | 12 | 2 | 3 | 1 | 6
        s2 | Chum | 0  | 0 | 0  | 0 | 0 | 0 | 0
        s2 | Coho | 9  | 0 | 9  | 0 | 0 | 0 | 0
        s3 | -    | 0  | - | -  | - | - | - | -
        s4 | -    | 0  | - | -  | - | - | - | -
        s8 | -    | 0  | - | -  | - | - | - | -
        s5 | -    | 0  | - | -  | - | - | - | -
        s7 | Coho | 1  | 0 | 1  | 0 | 1 | 0 | 0
    """
    assert collect_rows(summary.select("globalid", *summary.columns[14:22])) == table(
        expected
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (tables.live_fish_detail, 13),
        (tables.carcass_detail, 11),
        (tables.live_counts_old_protocol, 5),
        (tables.live_counts_new_protocol, 7),
    ],
)
def test_row_counts(spark, example_folder, query, rows):
    assert query(spark, example_folder).count() == rows


def test_carcass_review_keeps_null_species(spark, example_folder):
    null_species_df = tables.carcass_review(spark, example_folder).filter(
        "strCarcassSpecies IS NULL"
    )
    assert collect_rows(null_species_df.select("globalid_x", "intNumCarcasses")) == [
        ("s3", 9)
    ]


def test_totals_match_row_level_counts_from_both_protocols(spark, awkward_folder):
    keys = ["globalid_x", "strLiveSpecies"]
    old_df = tables.live_counts_old_protocol(spark, awkward_folder)
    new_df = tables.live_counts_new_protocol(spark, awkward_folder)
    review_df = tables.live_fish_review(spark, awkward_folder)
    assert_same_rows(
        review_df.select(*keys, *COUNTERS), sum_by(old_df.union(new_df), keys, COUNTERS)
    )


@pytest.mark.parametrize(
    "query",
    [
        tables.live_fish_detail,
        tables.carcass_detail,
        tables.live_fish_summary,
        tables.carcass_summary,
        tables.live_fish_review,
        tables.carcass_review,
        tables.live_counts_new_protocol,
        surveys_in_report_order,
    ],
)
def test_sorted_by_creek_then_date_string_with_nulls_last(
    spark, awkward_folder, as_if_large, query
):
    rows = query(spark, awkward_folder).toArrow().to_pylist()
    keys = [
        (r["strStream"] is None, r["strStream"] or "", r["dtmDate_Pacific"])
        for r in rows
    ]
    assert len(set(keys)) > 5 and keys == sorted(keys)


def test_rosters_skip_or_raise_on_null_name_part(spark):
    observers = records_to_df(
        spark, "observers", [observer("s1", "Al", None), observer("s1", "Jo", "Ash")]
    )
    assert collect_rows(rosters(observers)) == [("s1", "Jo Ash", 1)]
    with pytest.raises(PySparkException, match="Null strFullName for s1"):
        rosters(observers, on_null="error").collect()


def test_with_roster_matches_braced_survey_ids_only_when_enabled(spark):
    surveys = records_to_df(spark, "surveys", [survey("{s1}")])
    observers = records_to_df(spark, "observers", [observer("s1", "Jo", "Ash")])
    assert with_roster(surveys, observers).first().strFullName is None
    assert (
        with_roster(surveys, observers, braced_ids=True).first().strFullName == "Jo Ash"
    )


def test_excluded_counts_do_not_cause_overflow(spark, tmp_path):
    max_long = 2**63 - 1
    redd = sighting("s1", intNumRedds=max_long, strLiveFishRedd="Redd")
    folder = write_data_folder(
        tmp_path,
        surveys=[survey("s1", "2021-12-01"), survey("old", "2019-12-01")],
        live_fish=[redd, redd, *[sighting("old", intNumRedds=max_long)] * 2],
        carcasses=[find("old", max_long), find("old", max_long), find("s1", 3)],
    )
    assert tables.carcass_summary(spark, folder).first().intTotalCarcasses == 3
    assert tables.live_fish_summary(spark, folder).first().intNumRedds == 2
    assert tables.carcass_review(spark, folder).first().intNumCarcasses == 3
    assert tables.live_fish_review(spark, folder).first().intNumRedds == 2
    assert (
        live_fish_totals(spark, folder).filter("globalid_x = 's1'").first().intNumRedds
        == 2
    )
    for query in AGGREGATE_QUERIES:
        with pytest.raises(
            PySparkException, match="The sum of intNum.* overflows in old"
        ):
            query(spark, folder, year=2019).collect()


@pytest.mark.parametrize("query", AGGREGATE_QUERIES)
def test_bulk_upload_is_aggregated_before_shuffle(spark, tmp_path, untuned, query):
    survey_ids = [f"s{n}" for n in range(20)]
    parent_ids = survey_ids * 1_000 + ["s0"] * 10_000
    folder = write_data_folder(
        tmp_path,
        surveys=[
            survey(survey_id, f"{2021 + n % 2}-12-01")
            for n, survey_id in enumerate([*survey_ids, "empty"])
        ],
        live_fish=[sighting(parent_id, ysnPairs="yes") for parent_id in parent_ids],
        carcasses=[find(parent_id, 2) for parent_id in parent_ids],
    )
    result_df = query(spark, folder)
    assert max(count_shuffled_rows(result_df)) == len(survey_ids)
    assert_same_table(result_df, run_sql(folder, get_query_sql(query)))


def get_physical_plan(spark, query, folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return query(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_down_as_range_predicate(spark, sample_folder):
    plan = get_physical_plan(spark, tables.live_fish_summary, sample_folder)
    assert "GreaterThanOrEqual(dtmDate,2021-01-01T00:00)" in plan
    assert "LessThan(dtmDate,2022-01-01T00:00)" in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (tables.survey_metadata, 3),
        (tables.live_fish_detail, 3),
        (tables.live_fish_summary, 6),
    ],
)
def test_shuffle_count_with_broadcast_disabled(spark, sample_folder, query, shuffles):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(spark, query, sample_folder)
    assert plan.count("Exchange ") == shuffles and "Broadcast" not in plan


def test_totals_prune_columns_and_aggregate_before_join(spark, sample_folder):
    plan = get_physical_plan(spark, live_fish_totals, sample_folder)
    assert not any(
        column in plan for column in ("strComments", "SHAPE", "strReddID", "EditDate")
    )
    assert plan.index("Join") < plan.index("HashAggregate")
