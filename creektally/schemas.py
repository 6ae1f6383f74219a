"""Declared schemas of the input tables. All timestamps are in UTC."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
FRACTION = DoubleType()
TIME = TimestampNTZType()


def fields(**types: DataType) -> list[StructField]:
    """Build nullable struct fields in the order given."""
    return [StructField(name, data_type) for name, data_type in types.items()]


def _audit_fields(timestamp_type: DataType) -> list[StructField]:
    return fields(
        CreationDate=timestamp_type, Creator=TEXT, EditDate=timestamp_type, Editor=TEXT
    )


def _edit_feed_schema(record_schema: StructType) -> StructType:
    return StructType(
        fields(edit_id=INTEGER, edit_type=TEXT, synced_at=TIME) + record_schema.fields
    )


# Longitude and latitude in degrees.
POINT = StructType(fields(x=FRACTION, y=FRACTION))

SURVEYS = StructType(
    fields(
        globalid=TEXT,
        objectid=INTEGER,
        strStream=TEXT,
        dtmDate=TIME,
        dtmManualTimeStart=TEXT,
        dtmManualTimeTurn=TEXT,
        dtmManualTimeEnd=TEXT,
        strTideStart=TEXT,
        strWeather=TEXT,
        strStreamFlow=TEXT,
        strViewingConditions=TEXT,
        strViewingConditionsComments=TEXT,
        ysnLiveFish=TEXT,
        ysnCarcasses=TEXT,
        strComments=TEXT,
        SHAPE=POINT,
    )
    + _audit_fields(TIME)
)

LIVE_FISH = StructType(
    fields(
        globalid=TEXT,
        objectid=INTEGER,
        parentglobalid=TEXT,
        strLiveSpecies=TEXT,
        strLiveSex=TEXT,
        ysnPairs=TEXT,
        ysnReddBuilding=TEXT,
        intNumRedds=INTEGER,
        strLiveFishRedd=TEXT,
        strReddID=TEXT,
        SHAPE=POINT,
    )
    + _audit_fields(TIME)
)

# The carcass layer stores its two audit timestamps as epoch milliseconds.
CARCASS_EPOCH_COLUMNS = ("CreationDate", "EditDate")
CARCASSES = StructType(
    fields(
        globalid=TEXT,
        objectid=INTEGER,
        parentglobalid=TEXT,
        strCarcassSpecies=TEXT,
        strCarcassSex=TEXT,
        strDecomposedFresh=TEXT,
        intNumCarcasses=INTEGER,
        ysnCountedLast=TEXT,
        SHAPE=POINT,
    )
    + _audit_fields(INTEGER)
)

OBSERVERS = StructType(
    fields(
        objectid=INTEGER,
        globalid=TEXT,
        strFirstName=TEXT,
        strLastName=TEXT,
        parentglobalid=TEXT,
    )
    + _audit_fields(TIME)
)

# The four record types in a snapshot or a service download.
LAYERS = {
    "surveys": SURVEYS,
    "live_fish": LIVE_FISH,
    "carcasses": CARCASSES,
    "observers": OBSERVERS,
}

TABLES = {
    **LAYERS,
    "survey_edits": _edit_feed_schema(SURVEYS),
    "live_fish_edits": _edit_feed_schema(LIVE_FISH),
    "carcass_edits": _edit_feed_schema(CARCASSES),
    "service_features": StructType(
        fields(line_no=INTEGER, layer=TEXT, feature_json=TEXT)
    ),
    "coded_values": StructType(
        fields(layer=TEXT, field_name=TEXT, code=TEXT, caption=TEXT)
    ),
}
