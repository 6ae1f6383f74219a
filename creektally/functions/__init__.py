"""Column expressions that use only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a top-level column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def stored_column(name: str) -> Column:
    """Return the top-level column with this exact name, treating dots literally."""
    return F.col(quoted(name))
