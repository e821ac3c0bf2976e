"""Typed values from parsed JSON (Spark VARIANT), with JSON's own kinds enforced.

A numeric column takes JSON numbers only, an integer column integers only, and a
text column takes JSON text or the text of a number. Anything else is NULL, so a
number sent as text never turns into a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")


def variant_double(v: Column) -> Column:
    """A JSON number as DOUBLE (NaN and infinities kept); NULL for any other kind."""
    return F.when(_is_number(_kind(v)), F.try_variant_get(v, "$", "double"))


def variant_integer(v: Column) -> Column:
    """A JSON integer as BIGINT; NULL for fractions, text and other kinds."""
    return F.when(_kind(v).isin(*_INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))


def variant_text(v: Column) -> Column:
    """JSON text as is, a JSON number as its text; NULL for other kinds."""
    kind = _kind(v)
    return F.when((kind == "STRING") | _is_number(kind), F.try_variant_get(v, "$", "string"))
