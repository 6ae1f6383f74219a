"""Configuration and output paths for a season run."""

import hashlib
from dataclasses import astuple, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import LOCAL_SUFFIX, LOCAL_ZONE, PROTOCOL_CUTOVER
from creektally.execution import get_input_roots
from creektally.functions import quoted
from creektally.plans import layouts
from creektally.sources import folders


@dataclass(frozen=True)
class SeasonOptions:
    """Report options that vary by region and edition.

    Attributes:
        prefix: Prefix for all output names.
        zone: Time zone for local dates and times.
        suffix: Suffix for columns in that time zone.
        cutover: UTC time from which newly created surveys follow the new protocol.
        report_format: ``parquet``, ``orc``, ``json`` or ``csv``, for the five report tables.
        legacy: Build the 2022 edition, which excludes sightings with no species from the summary,
            adds local-time copies of the carcass audit timestamps, and has no CSV extract.
        strict: Fail after the backup if a clock time is malformed or an observer name is incomplete.
        braced_ids: Match observers to surveys whose own ids are wrapped in braces.
    """

    prefix: str = "Spawning_Survey"
    zone: str = LOCAL_ZONE
    suffix: str = LOCAL_SUFFIX
    cutover: datetime = PROTOCOL_CUTOVER
    report_format: str = "parquet"
    legacy: bool = False
    strict: bool = False
    braced_ids: bool = False

    def pin(self, spark: SparkSession, folder: str) -> None:
        """Record a fingerprint of these options in ``folder``, raising if a different one exists."""
        serialized_options = repr(astuple(replace(self, strict=False)))
        _pin_state(
            spark, folder, "_OPTIONS-", serialized_options, "other report options"
        )

    def headers(self, columns: list[str]) -> list[str]:
        """Return the published column names, using this region's time zone suffix."""
        return [name.replace(LOCAL_SUFFIX, self.suffix) for name in columns]

    def report_headers(self, table: str) -> list[str]:
        """Return a report table's published column names for this edition."""
        *columns, last_column = layouts.REPORT[table]
        if self.legacy and table == layouts.CARCASSES:
            last_column += "_x"
        return self.headers([*columns, last_column])

    def publish(self, table: str, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and alias a report table's published columns, followed by ``extra_columns``."""
        aliases = zip(layouts.REPORT[table], self.report_headers(table))
        return df.selectExpr(
            *(f"{name} AS {quoted(header)}" for name, header in aliases), *extra_columns
        )


def pin_input(folder: str, *tables: DataFrame) -> None:
    """Record a fingerprint of the tables' input files in ``folder``, raising if it has changed."""
    spark = tables[0].sparkSession
    roots = {root for df in tables for root in get_input_roots(df)}
    # Only file metadata is read, and the executors reduce the listing to a single hash.
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    fingerprint = (
        roots
        and reader.load(list(map(folders.literally, roots))).agg(digest).collect()[0][0]
    )
    _pin_state(spark, folder, "_INPUT-", repr(fingerprint), "other input files")


def _pin_state(
    spark: SparkSession, folder: str, prefix: str, state: str, mismatch_reason: str
) -> None:
    marker = prefix + hashlib.sha256(state.encode()).hexdigest()[:16]
    if {
        name for name in folders.list_names(spark, folder) if name.startswith(prefix)
    } - {marker}:
        raise FileExistsError(f"{folder} was begun with {mismatch_reason}")
    folders.touch(spark, f"{folder}/{marker}")


def new_stamp() -> str:
    """Return the current system local time as ``YYYY-MM-DD_HHMM``."""
    return datetime.now().strftime("%Y-%m-%d_%H%M")


@dataclass(frozen=True)
class RunOutputs:
    """Output paths for one run under ``out``, all sharing the same timestamp."""

    out: str
    stamp: str = field(default_factory=new_stamp)
    options: SeasonOptions = SeasonOptions()

    @property
    def backup(self) -> str:
        """Path to the four-table backup."""
        return self._named("BKUP")

    @property
    def loaded_layers(self) -> str:
        """Path to the snapshot and quarantine table loaded from a service download."""
        return self._named("LOAD")

    def report(self, year: int) -> str:
        """Return the directory for the five report tables."""
        return self._named(year)

    def extract(self, year: int) -> str:
        """Return the directory for the CSV extract."""
        return f"{self._named(year)}.csv"

    def problems(self, year: int) -> str:
        """Return the path for malformed clock times, incomplete names and out-of-range timestamps."""
        return f"{self._named(year)}_problems"

    def all_paths(self, year: int) -> list[str]:
        """Return all paths written by a completed run of this edition."""
        extract_paths = [] if self.options.legacy else [self.extract(year)]
        return [self.backup, self.problems(year), *extract_paths, self.report(year)]

    def _named(self, label: int | str) -> str:
        return f"{self.out}/{self.options.prefix}_{label}_{self.stamp}"
