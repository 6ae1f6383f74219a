"""Boundary tests for the implausible counts check."""

from creektally.quality.counts import implausible_counts
from tests.comparing import assert_same_rows
from tests.records import find, sighting, survey, write_data_folder


def test_thresholds_orphans_and_extreme_counts(spark, tmp_path):
    max_long = 2**63 - 1
    counts_by_species = {
        "Chum": [2] * 38 + [10, 11, 0, None],
        "Coho": [2] * 18 + [900],
        "Pink": [max_long, max_long, -1],
        None: [-3],
    }
    carcasses = [
        find("s1", n, strCarcassSpecies=species)
        for species, counts in counts_by_species.items()
        for n in counts
    ]
    orphan = sighting("lost", intNumRedds=-2)
    folder = write_data_folder(
        tmp_path, surveys=[survey("s1")], live_fish=[orphan], carcasses=carcasses
    )
    expected = [
        ("carcasses", "Chum", 11, 2, "too_large", "Alder", 2022, 97),
        ("carcasses", "Pink", -1, max_long, "negative", "Alder", 2022, None),
        ("carcasses", None, -3, None, "negative", "Alder", 2022, -3),
        ("live_fish", "Chum", -2, None, "negative", None, None, None),
    ]
    assert_same_rows(implausible_counts(spark, folder).drop("globalid"), expected)
