"""Text rules of the producer and the warehouse."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts; str.strip() removes exactly these.
UNICODE_SPACE = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (plain trim keeps tabs and newlines)."""
    return F.btrim(col, F.lit(UNICODE_SPACE))


def normalize_callsign(col: Column) -> Column:
    """NULL for a NULL or empty callsign, otherwise the text stripped of Unicode whitespace.

    An all-blank callsign becomes '' (it is not empty before stripping).
    """
    return F.when(col.isNull() | (col == F.lit("")), F.lit(None).cast("string")) \
        .otherwise(strip_unicode_space(col))


def sql_length(col: Column) -> Column:
    """Length in characters as a VARCHAR column checks it: trailing spaces do not count."""
    return F.char_length(F.rtrim(col))
