"""Cleaning of hand-entered names and ids."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creektally.functions import ColumnOrName, as_column

# All Unicode whitespace characters. The ideographic space, U+3000, has the highest code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def remove_braces(text: ColumnOrName) -> Column:
    """Remove every ``{`` and ``}``."""
    return F.replace(F.replace(text, F.lit("{")), F.lit("}"))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def coded_or_other(text: ColumnOrName, codes: Sequence[str]) -> Column:
    """Map values that are not in ``codes`` to ``other``, keeping the column's cardinality low."""
    text = as_column(text)
    return F.when(text.isin(*codes), text).otherwise("other")


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the stripped names with a space and remove braces. Return null if either is null."""
    return remove_braces(F.concat(strip(first_name), F.lit(" "), strip(last_name)))
