"""Test the query plan for repairs. Their effect on the totals is checked against SQL elsewhere."""

from creektally import schemas
from creektally.quality import repairs
from creektally.quality.repairs import repair_snapshot
from creektally.sources.snapshot import load, read_snapshot
from tests.comparing import assert_same_rows, count_jobs
from tests.records import survey, write_data_folder

FIELDS = [name for name in schemas.SURVEYS.names if name.startswith(("str", "ysn"))]


def test_job_count_does_not_scale_with_coded_fields(spark, tmp_path, as_if_large):
    def count_repair_jobs(fields):
        codes = [
            {"layer": "surveys", "field_name": name, "code": "Yes"} for name in fields
        ]
        surveys = [survey("s1", **dict.fromkeys(FIELDS, "YES "))]
        folder = write_data_folder(
            tmp_path / str(len(fields)), surveys=surveys, coded_values=codes
        )

        def run_repair():
            coded_values = load(spark, folder, "coded_values")
            repaired = repair_snapshot(read_snapshot(spark, folder), coded_values)
            (repaired_row,) = repaired.surveys.collect()
            assert [name for name in FIELDS if repaired_row[name] == "Yes"] == fields

        return count_jobs(spark, run_repair)

    assert count_repair_jobs(FIELDS) <= count_repair_jobs(FIELDS[:1]) + 2


def test_joined_and_inlined_codes_produce_same_repairs(
    spark, awkward_folder, monkeypatch
):
    inputs = read_snapshot(spark, awkward_folder), load(
        spark, awkward_folder, "coded_values"
    )
    inlined_result = repair_snapshot(*inputs)
    monkeypatch.setattr(repairs, "CODES_IN_PLAN", 3)
    for joined_df, expected_df in zip(repair_snapshot(*inputs), inlined_result):
        assert_same_rows(joined_df, expected_df)
