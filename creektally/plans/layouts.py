"""Names and column order of the published datasets, which downstream consumers rely on.

In tables that join records to their survey, the ``_x`` suffix marks the survey's column and ``_y``
the record's.
"""

from collections.abc import Iterable

from pyspark.sql.types import StructField, StructType

from creektally import schemas

METADATA = "Metadata"
LIVE_FISH = "Live Fish"
CARCASSES = "Carcasses"
OBSERVERS = "Observers"
LIVE_FISH_SUMMARY = "Live Fish Summary"
CARCASS_SUMMARY = "Carcass Summary"

# Backup dataset name for each layer.
BACKUP = {
    "surveys": METADATA,
    "live_fish": LIVE_FISH,
    "carcasses": CARCASSES,
    "observers": OBSERVERS,
}

_SURVEY_HEADER = """
    globalid strStream dtmDate_Pacific strFullName strTideStart strWeather dtmManualTimeStart
    dtmManualTimeTurn dtmManualTimeEnd dtmManualTimeTotal strStreamFlow strViewingConditions
    strViewingConditionsComments
"""

# The columns of the five report tables.
REPORT = {
    METADATA: f"{_SURVEY_HEADER} ysnLiveFish ysnCarcasses strComments CreationDate_Pacific".split(),
    LIVE_FISH: """
        globalid_x strStream dtmDate_Pacific ysnLiveFish globalid_y strLiveSpecies strLiveSex
        ysnPairs ysnReddBuilding intNumRedds strLiveFishRedd strReddID SHAPE CreationDate_Pacific_x
    """.split(),
    CARCASSES: """
        globalid_x strStream dtmDate_Pacific ysnCarcasses globalid_y strCarcassSpecies strCarcassSex
        strDecomposedFresh intNumCarcasses ysnCountedLast SHAPE CreationDate_Pacific
    """.split(),
    LIVE_FISH_SUMMARY: f"""
        {_SURVEY_HEADER} ysnLiveFish strLiveSpecies intLiveFish intMales intFemales intUnknown
        intReddBuilding dblPairs intNumRedds strComments
    """.split(),
    CARCASS_SUMMARY: f"""
        {_SURVEY_HEADER} ysnCarcasses strCarcassSpecies intTotalCarcasses intCountedLast
        intNewNumCarcasses intNewMales intNewFemales intNewJuveniles intNewUnknown strComments
    """.split(),
}

# The columns of the CSV extract and of the two review tables.
EXTRACT = (
    REPORT[LIVE_FISH]
    + "intReddBuilding dblPairs intMales intFemales intUnknown".split()
)
LIVE_FISH_REVIEW = """
    globalid_x strStream dtmDate_Pacific strLiveSpecies intLiveFish intMales intFemales intUnknown
    dblPairs intReddBuilding intNumRedds
""".split()
CARCASS_REVIEW = """
    globalid_x strStream dtmDate_Pacific strCarcassSpecies intNumCarcasses intCountedLast
    intNewMales intNewFemales intNewJuveniles intNewUnknown intNewNumCarcasses
""".split()

_TYPE_BY_PREFIX = {
    "int": schemas.INTEGER,
    "dbl": schemas.FRACTION,
    "SHAPE": schemas.POINT,
}


def build_schema(columns: Iterable[str]) -> StructType:
    """Build a published table's schema from its column name prefixes. Timestamps are strings."""

    def infer_type(name: str):
        matches = (
            dtype
            for prefix, dtype in _TYPE_BY_PREFIX.items()
            if name.startswith(prefix)
        )
        return next(matches, schemas.TEXT)

    return StructType([StructField(name, infer_type(name)) for name in columns])
