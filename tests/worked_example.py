"""Sample season of eight synthetic surveys whose expected report was calculated by hand."""

from tests.records import at, observer


def table(text: str) -> list[tuple]:
    """Parse pipe-delimited text into tuples, converting ``-`` to None and casting numbers."""

    def parse_cell(value: str):
        if value == "-":
            return None
        if value.replace(".", "", 1).isdigit():
            return float(value) if "." in value else int(value)
        return value

    return [
        tuple(parse_cell(v.strip()) for v in line.split("|"))
        for line in text.strip().splitlines()
    ]


def _parse_records(columns: str, text: str) -> list[dict]:
    rows = (zip(columns.split(), row) for row in table(text))
    return [
        {name: at(v) if name.endswith("Date") else v for name, v in row} for row in rows
    ]


SEASON = {
    "surveys": _parse_records(
        "globalid strStream dtmDate dtmManualTimeStart dtmManualTimeEnd ysnLiveFish CreationDate",
        """
        s1 | Alder | 2021-10-20 19:00 | 09:00 | 11:30 | yes | 2021-10-20 20:00:00
        s2 | Alder | 2021-11-03 19:00 | 9:05  | 10:00 | yes | 2021-11-05 07:00:00
        s3 | Birch | 2021-11-04 19:00 | 23:00 | 01:00 | no  | 2021-11-05 06:59:59
        s4 | Birch | 2021-11-07 20:00 | 00:30 | 03:00 | yes | 2021-11-07 09:30:00
        s5 | Cedar | 2021-01-01 03:00 | -     | 16:00 | no  | 2021-01-01 04:00:00
        s6 | Cedar | 2022-01-01 03:00 | 14:00 | 15:00 | yes | 2022-01-01 04:00:00
        s7 | -     | 2021-12-01 20:00 | 10:00 | 10:45 | yes | -
        s8 | Cedar | 2021-02-10 20:00 | 12:00 | 12:00 | no  | 2021-02-10 21:00:00
        """,
    ),
    "observers": [
        observer("s1", " Zoe", "Reed "),
        observer("s1", "Al", "Moss"),
        observer("s2", "{Kim}", "Lake"),
        observer("s2", "Kim", "Lake"),
        observer("s9", "Lee", "Fern"),
        observer(None, "Sam", "Pine"),
    ],
    "live_fish": _parse_records(
        """
        globalid parentglobalid strLiveSpecies strLiveSex ysnPairs ysnReddBuilding intNumRedds
        strLiveFishRedd
        """,
        """
        f01 | s1 | Chum    | M   | yes | yes | 2 | -
        f02 | s1 | Chum    | F   | yes | no  | - | -
        f03 | s1 | Chum    | Unk | no  | no  | - | Redd
        f04 | s1 | -       | M   | yes | -   | - | -
        f05 | s2 | Chum    | -   | yes | yes | 3 | Live Fish and Redd
        f06 | s2 | Chum    | M   | yes | no  | 4 | Live Fish
        f07 | s2 | Chum    | Unk | yes | no  | - | -
        f08 | s2 | -       | -   | -   | -   | - | Redd
        f09 | s2 | Coho    | m   | Yes | no  | - | -
        f10 | s3 | Coho    | F   | yes | no  | - | -
        f11 | s6 | Coho    | M   | no  | no  | - | -
        f12 | s7 | Coho    | M   | no  | no  | - | -
        f13 | s9 | Coho    | M   | no  | no  | - | -
        f14 | s2 | Chinook | M   | no  | no  | - | Live Fish
        f15 | s2 | Chinook | F   | -   | no  | - | Live Fish
        """,
    ),
    "carcasses": _parse_records(
        """
        globalid parentglobalid strCarcassSpecies strCarcassSex strDecomposedFresh intNumCarcasses
        ysnCountedLast
        """,
        """
        c01 | s1 | Chum | M   | Fresh      | 2 | no
        c02 | s1 | Chum | F   | Fresh      | 3 | -
        c03 | s1 | Chum | M   | Decomposed | 4 | -
        c04 | s1 | Chum | F   | Fresh      | 5 | yes
        c05 | s1 | Chum | J   | Decomposed | 1 | no
        c06 | s1 | Chum | Unk | Fresh      | 6 | no
        c07 | s2 | Coho | M   | -          | 7 | -
        c08 | s2 | Coho | -   | Fresh      | 2 | no
        c09 | s2 | Chum | F   | Fresh      | - | no
        c10 | s3 | -    | M   | Fresh      | 9 | no
        c11 | s7 | Coho | F   | Fresh      | 1 | no
        c12 | s9 | Coho | F   | Fresh      | 1 | no
        """,
    ),
}
