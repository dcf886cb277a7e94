"""Text expressions with the semantics of the record producers' string code.

The producers split with a regular expression that drops trailing empty
fields, and trim every character up to U+0020.  Spark's ``split`` keeps
trailing empty fields and ``trim`` removes only spaces, so both are restated
here as built-in column expressions (no Python on the rows).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(col: Column | str) -> Column:
    """Bytes to text.  Invalid UTF-8 sequences are kept as they are."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def utf8_strict(col: Column | str) -> Column:
    """Bytes to text, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(utf8(col))


def split_fields(col: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, dropping trailing empty fields.

    ``""`` gives ``[""]``; a string made only of delimiters gives ``[]``;
    leading and inner empty fields are kept.  Null gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    d = re.escape(delimiter)
    stripped = F.regexp_replace(c, f"(?:{d})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, d, -1))
    )


def words(col: Column | str) -> Column:
    """Lower-case, then split on single spaces: the array of words of a line.

    ``lower`` is the full Unicode mapping (final sigma included), as the
    session's case mapping provides.
    """
    c = F.col(col) if isinstance(col, str) else col
    return split_fields(F.lower(c), " ")


def control_trim(col: Column | str) -> Column:
    """Remove all leading and trailing characters from U+0000 to U+0020."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def or_null_text(col: Column | str) -> Column:
    """The text, or the word ``null`` where it is null (as printed records show)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit("null"))
