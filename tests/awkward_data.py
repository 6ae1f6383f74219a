"""Seeded test data sampled from small pools of edge-case values, so edge cases occur together.

All names, ids and malformed lines are synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta

from creektally.codes import SPECIES
from tests.records import at, point

# Timestamps on both sides of the protocol cutover, both DST transitions and the year boundary.
TIMESTAMPS = """
    2021-11-05T07:00 2021-11-05T06:59:59.999999 2021-11-07T08:30 2021-11-07T09:30:00.25
    2021-03-14T02:30 2021-03-14T10:00 2021-01-01T00:00 2021-01-01T03:00 2021-12-31T23:59:59.5
    2022-01-01T03:00 2024-01-01T00:00 2024-03-10T20:00 2024-11-03T20:00 1969-12-31T23:59:59.5
""".split()
EDGE_CASE_CREEKS = [
    "alder",
    " Alder",
    "Birch  Run",
    "BIRCH RUN ",
    "Élan",
    "élan",
    "～Full",
    "🐟 Fork",
]
CREEKS = (
    ["Alder"] * 6
    + ["Birch Run"] * 4
    + EDGE_CASE_CREEKS
    + ["", " ", 'Say "Hi", Creek\\', None]
)
TYPICAL_CLOCK_TIMES = [
    "09:00",
    "9:05",
    "10:00",
    "11:30",
    "12:00",
    "14:5",
    "0:30",
    "1:30",
    "02:30",
    "3:00",
]
EDGE_CASE_CLOCK_TIMES = [
    "23:59",
    "24:00",
    "9:60",
    "noon",
    "",
    " 9:05",
    "9:05\n",
    "٩:٠٥",
    "009:05",
    None,
]
CLOCK_TIMES = TYPICAL_CLOCK_TIMES * 2 + EDGE_CASE_CLOCK_TIMES
FLAGS = ["yes", "no"] * 3 + ["Yes", "no ", "", None, None]
SPECIES_VALUES = [
    *SPECIES,
    "Chum",
    "Chum",
    "Chum",
    "Coho",
    "Coho",
    "chum",
    "Chum ",
    "",
    None,
]
SEXES = ["M", "F", "Unk"] * 2 + ["J", "m", "", None]
NOTES = [
    "CM-1",
    " cm-1 ",
    "CM-2",
    "é-1",
    "É-1",
    "",
    "  ",
    "a,b",
    'say "x"',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\rhere",
    "crlf\r\nhere",
    "\tpad\t",
    "#hash",
    "null",
    "🐟",
    None,
    None,
]
FIRST_NAMES = [
    "Zoe",
    " Zoe",
    "zoe",
    "Zoë",
    "Zo",
    "{Zoe}",
    "Al",
    "\u00a0Al\t",
    "Ali",
    "🐟l",
    "",
    None,
]
LAST_NAMES = [
    "Reed",
    "Reed\u2003",
    "REED",
    "Red",
    "Moss",
    "{ Moss}",
    "de  Lake\n",
    "",
    None,
]
# A creek, a point on the antimeridian, and a point near the pole.
COORDINATES = [(-123.5, 46.25)] * 5 + [(180.0, 10.0), (0.0, 89.99999)]
INVALID_POINTS = [
    None,
    point(0, 0),
    point(-0.0, 0),
    point(None, 46.0),
    point(46.0, -123.0),
    point(math.nan, 1),
    point(math.inf, 1),
    point(-123.4, 46.25),
    point(0, 1),
    point(-180, -90),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for all nine tables."""
    generator = _RandomDataGenerator(seed)
    surveys = [generator.survey(survey_id) for survey_id in generator.survey_ids]
    surveys += [
        {**generator.choice(surveys), **generator.ids(f"again-{n}")} for n in range(12)
    ]
    live_fish = [generator.sighting(f"f{n}") for n in range(1_500)]
    live_fish += [
        {**generator.choice(live_fish[:20]), **generator.ids(f"again-{n}")}
        for n in range(60)
    ]
    layers = {
        "surveys": surveys,
        "live_fish": live_fish,
        "carcasses": [generator.find(f"c{n}") for n in range(600)],
        "observers": [generator.observer(index) for index in range(450)],
    }
    return {
        **layers,
        "survey_edits": generator.edits(
            generator.survey, [*generator.survey_ids[:30], "new-1", "gone"]
        ),
        "live_fish_edits": generator.edits(
            generator.sighting, [f"f{n}" for n in range(1_470, 1_520)]
        ),
        "carcass_edits": generator.edits(
            generator.find, [f"c{n}" for n in range(570, 620)]
        ),
        "service_features": generator.download(layers),
        "coded_values": _build_coded_values(),
    }


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a UTC timestamp to epoch milliseconds, the format the service uses."""
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def feature_json(record: dict) -> str:
    """Serialize a record as one JSON line of a service download."""
    attributes = {
        name: to_epoch_ms(value) if isinstance(value, datetime) else value
        for name, value in record.items()
        if name != "SHAPE"
    }
    shape = record.get("SHAPE")
    if shape and all(value is None or math.isfinite(value) for value in shape.values()):
        return json.dumps({"attributes": attributes, "geometry": shape})
    return json.dumps({"attributes": attributes})


class _RandomDataGenerator(random.Random):
    survey_ids = [f"s{n}" for n in range(160)] + ["S1", "{s2}", "{braced}", ""]

    def ids(self, globalid: str) -> dict:
        objectid = self.randrange(-(2**20), 2 ** self.choice([20, 40]))
        return {"globalid": globalid, "objectid": objectid}

    def moment(self) -> datetime | None:
        if self.random() < 0.3:
            return at(self.choice([*TIMESTAMPS, None]))
        year = self.choice([2020, 2021, 2021, 2022, 2024, 2024])
        return datetime(year, 10, 1, 20) + timedelta(
            self.choice([0, 7, 21, 36, 50, 80, 81])
        )

    def audit(self) -> dict:
        created = self.moment()
        if created and self.random() < 0.6:
            minutes = self.choice([-1440, -30, 29, 30, 60, 61, 90, 1440])
            created += timedelta(
                minutes=minutes, microseconds=self.choice([0, 0, 1, -1500])
            )
        account = self.choice(["crew", "crew", "Crew", "{office}", None])
        return dict(
            CreationDate=created,
            Creator=account,
            EditDate=self.moment(),
            Editor=account,
        )

    def parent(self) -> str | None:
        if self.random() < 0.08:
            return self.choice(
                [None, "unknown", "S7", "{s8}", "braced", "new-1", "again-1"]
            )
        return self.choice(
            self.survey_ids[:6] if self.random() < 0.3 else self.survey_ids
        )

    def shape(self) -> dict | None:
        if self.random() < 0.15:
            return self.choice(INVALID_POINTS)
        x, y = self.choice(COORDINATES)
        jitter = self.choice([0, 0.00004, 0.0004, 0.003])
        x = self.uniform(-180, 180) if y > 89 else x + self.uniform(-jitter, jitter)
        return point(x - 360 if x > 180 else x, y - self.uniform(0, jitter))

    def survey(self, globalid: str) -> dict:
        manual_times = {
            f"dtmManualTime{suffix}": self.choice(CLOCK_TIMES)
            for suffix in ("Start", "Turn", "End")
        }
        return dict(
            strStream=self.choice(CREEKS),
            dtmDate=self.moment(),
            strStreamFlow=self.choice(["Low", "High", "low", None]),
            strViewingConditions=self.choice(["Good", "Poor", "", None]),
            ysnLiveFish=self.choice(FLAGS),
            ysnCarcasses=self.choice(FLAGS),
            strComments=self.choice([*NOTES, "long " * 5_000]),
            SHAPE=self.shape(),
            **manual_times | self.ids(globalid) | self.audit(),
        )

    def sighting(self, globalid: str) -> dict:
        return dict(
            parentglobalid=self.parent(),
            strLiveSpecies=self.choice(SPECIES_VALUES),
            strLiveSex=self.choice(SEXES),
            ysnPairs=self.choice(FLAGS),
            ysnReddBuilding=self.choice(FLAGS),
            intNumRedds=self.choice([None, None, 0, 1, 3, -2, 2**40]),
            strLiveFishRedd=self.choice(
                ["Live Fish", "Live Fish and Redd", "Redd", "redd", None]
            ),
            strReddID=self.choice(NOTES),
            SHAPE=self.shape(),
            **self.ids(globalid) | self.audit(),
        )

    def find(self, globalid: str) -> dict:
        audit_fields = {
            k: to_epoch_ms(v) if isinstance(v, datetime) else v
            for k, v in self.audit().items()
        }
        return dict(
            parentglobalid=self.parent(),
            strCarcassSpecies=self.choice(SPECIES_VALUES),
            strCarcassSex=self.choice(SEXES),
            strDecomposedFresh=self.choice(["Fresh", "Decomposed", "fresh", None]),
            intNumCarcasses=self.choice([1, 1, 2, 5, 0, -3, None, 2**40]),
            ysnCountedLast=self.choice(FLAGS),
            SHAPE=self.shape(),
            **self.ids(globalid) | audit_fields,
        )

    def observer(self, index: int) -> dict:
        parent_id = self.parent()
        return dict(
            objectid=(index * 7_919 % 450 - 100) * 9_001,
            globalid=f"{{o{index}}}",
            strFirstName=self.choice(FIRST_NAMES),
            strLastName=self.choice(LAST_NAMES),
            parentglobalid=parent_id
            and self.choice(["{%s}", "{%s}", "%s", "{{%s}"]) % parent_id,
            **self.audit(),
        )

    def edits(self, make_record, record_ids: list[str]) -> list[dict]:
        feed = []
        for index in range(120):
            edit_type = self.choice(["add", "update", "update", "delete", "Delete"])
            record = make_record(self.choice(record_ids))
            if edit_type == "delete":
                record = {
                    name: record[name] for name in ("globalid", "objectid", "EditDate")
                }
            synced_at = self.moment() or at("2025-03-09T10:00")
            feed.append(
                dict(
                    record,
                    edit_id=index * 5_000,
                    edit_type=edit_type,
                    synced_at=synced_at,
                )
            )
        feed += self.choices(feed, k=25)
        self.shuffle(feed)
        return feed

    def download(self, layers: dict[str, list[dict]]) -> list[dict]:
        """Generate lines that load to exactly ``layers``, mixed with stale and malformed ones."""
        current_records = [
            (layer, record) for layer, records in layers.items() for record in records
        ]
        lines = []
        for layer, record in self.sample(current_records, 90):
            invalid_value = self.choice(
                ["two", "3", 2.5, True, [1], {"n": 1}, 10**30, None]
            )
            mistyped_fields = dict.fromkeys(
                ["intNumRedds", "intNumCarcasses", "EditDate", "extra"], invalid_value
            )
            valid_json = feature_json(record)
            lines += [
                (layer, feature_json(record | mistyped_fields)),
                (layer, valid_json[: self.randrange(len(valid_json))]),
                (
                    layer,
                    valid_json
                    + self.choice(["}", " x", valid_json, f",{valid_json}", "]"]),
                ),
                (
                    layer,
                    self.choice(
                        [None, "", "null", "7", f"[{valid_json}]", '{"error":{}}']
                    ),
                ),
                (
                    layer,
                    feature_json(record | {"globalid": self.choice([None, 7, ["s1"]])}),
                ),
                (self.choice(["Surveys", "photos"]), valid_json),
            ]
        lines += [(layer, feature_json(record)) for layer, record in current_records]
        numbered_lines = [
            {"line_no": line_no, "layer": layer, "feature_json": text}
            for line_no, (layer, text) in enumerate(lines)
        ]
        self.shuffle(numbered_lines)
        return numbered_lines


def _build_coded_values() -> list[dict]:
    codes = {
        ("surveys", "strStreamFlow"): ["Low", "LOW", "High"],
        ("surveys", "strStream"): ["Alder", "Élan"],
        ("surveys", "objectid"): ["1"],
        ("live_fish", "strLiveSpecies"): SPECIES,
        ("live_fish", "ysnPairs"): ["yes", " no"],
        ("live_fish", "strlivesex"): ["M"],
        ("observers", "strLastName"): ["Reed"],
    }
    return [
        {"layer": layer, "field_name": field, "code": code}
        for (layer, field), allowed in codes.items()
        for code in allowed
    ]
