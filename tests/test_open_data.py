"""Test the open data archive as a consumer would read it: via its descriptor, without Spark."""

import csv
from collections import Counter
from xml.etree import ElementTree

import pytest

from creektally.cli import main
from creektally.plans.open_data import occurrences, publish_open_data, withheld
from creektally.plans.visits import load_visits
from creektally.sources.datasets import read_dataset
from tests.comparing import assert_same_rows, settings
from tests.records import find, observer, point, sighting, survey, write_data_folder

CREEK = ' Ål, "upper"\r\nfork\\'
CODES = [
    ("strLiveSpecies", "Chum"),
    ("strLiveSpecies", "Pink"),
    ("strCarcassSpecies", "Coho"),
]


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory):
    # The observer name, account and comment are synthetic.
    sensitive_fields = {
        "Creator": "secret_account",
        "SHAPE": point(-123.456789, 45.678912),
    }
    folder = tmp_path_factory.mktemp("open")
    write_data_folder(
        folder,
        surveys=[
            survey(
                "full",
                "2022-11-02 03:00",
                strStream=CREEK,
                strComments="secret",
                **sensitive_fields,
            ),
            survey("empty"),
            survey("unsure"),
            survey("nowhere", strStream=None),
            survey("undated", None),
            survey("unknown", CreationDate=None),
        ],
        live_fish=[
            sighting("full", ysnPairs="yes", strReddID="secret", **sensitive_fields),
            sighting("unsure", strLiveSpecies="chum?"),
            sighting("nowhere"),
        ],
        carcasses=[
            find("full", -1, "yes", strCarcassSpecies="Pink", SHAPE=point(0.0, 0.0)),
            find("unsure", strCarcassSpecies=None),
            find(None),
        ],
        observers=[observer("full", "secret", "secret")],
        coded_values=[{"field_name": field, "code": code} for field, code in CODES],
    )
    assert main(["publish", str(folder), f"{folder}/out"]) == 0
    return folder / "out"


def read_archive_rows(archive, table_tag, id_tag):
    table = ElementTree.parse(archive / "meta.xml").find(f"{{*}}{table_tag}")
    dialect_attrs = {"delimiter": "fieldsTerminatedBy", "quotechar": "fieldsEnclosedBy"}
    dialect = {option: table.get(attr) for option, attr in dialect_attrs.items()}
    indexed_fields = table.findall("{*}field[@index]")
    index_by_term = {
        field.get("term").rpartition("/")[2]: int(field.get("index"))
        for field in indexed_fields
    }
    assert int(table.find(f"{{*}}{id_tag}").get("index")) == index_by_term["eventID"]
    for location in table.findall("{*}files/{*}location"):
        with (archive / location.text).open(
            newline="", encoding=table.get("encoding")
        ) as csv_file:
            for row in list(csv.reader(csv_file, **dialect))[
                int(table.get("ignoreHeaderLines")) :
            ]:
                yield {term: row[index] for term, index in index_by_term.items()}


def test_all_events_and_occurrences_are_readable_via_descriptor(out):
    events = [row.values() for row in read_archive_rows(out / "archive", "core", "id")]
    creeks = {"full": CREEK, "empty": "Alder", "unsure": "Alder"}
    assert_same_rows(events, [(*event, "2022-11-01") for event in creeks.items()])

    occurrence_rows = list(read_archive_rows(out / "archive", "extension", "coreid"))
    assert (
        max(Counter(row.pop("occurrenceID") for row in occurrence_rows).values()) == 1
    )
    absences = [
        ("full", "Coho"),
        ("empty", "Chum"),
        ("empty", "Coho"),
        ("empty", "Pink"),
    ]
    expected = [
        ("full", "present", "Chum", "live", "live_fish-1", "2", "-123.46", "45.67"),
        ("full", "present", "Pink", "recount", "carcasses-1", "", "", ""),
        *(
            (event, "absent", species, "absent", "", "0", "", "")
            for event, species in absences
        ),
    ]
    assert_same_rows([row.values() for row in occurrence_rows], expected)


def test_archive_excludes_pii_and_exact_coordinates(out):
    archive_bytes = b"".join(
        path.read_bytes() for path in out.glob("archive/**/*") if path.is_file()
    )
    assert not any(
        text in archive_bytes for text in (b"secret", b"123.456", b"45.678", b"nowhere")
    )


def test_withheld_records_are_listed_outside_archive(spark, out):
    expected = [
        ("surveys", "nowhere", "no_creek"),
        ("surveys", "undated", "no_date"),
        ("surveys", "unknown", "no_protocol"),
        ("live_fish", "live_fish-2", "unlisted_species"),
        ("live_fish", "live_fish-3", "survey_withheld"),
        ("carcasses", "carcasses-2", "no_species"),
        ("carcasses", "carcasses-3", "no_survey"),
    ]
    assert_same_rows(read_dataset(spark, f"{out}/withheld"), expected)


def test_publish_does_not_overwrite_existing_archive(spark, out):
    with pytest.raises(FileExistsError):
        publish_open_data(spark, str(out.parent), str(out))


def test_bulk_upload_triggers_aqe_skew_join_without_tuning(spark, tmp_path, untuned):
    survey_ids = [f"s{n}" for n in range(300)]
    records = {
        "live_fish": [
            sighting(survey_id) for survey_id in survey_ids + survey_ids[:1] * 5_000
        ]
    }
    folder = write_data_folder(
        tmp_path, surveys=list(map(survey, survey_ids)), **records
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        visits, live_fish, carcasses = load_visits(
            spark, folder, "live_fish", "carcasses"
        )
        for transform in (occurrences, withheld):
            df = transform(visits, live_fish.repartition(4), carcasses, ["Chum"])
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
