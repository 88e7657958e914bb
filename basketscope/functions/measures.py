"""Parsing of delivered measure text and normalisation of area codes.

Measures arrive as text.  A cell counts as a number only when, with
surrounding white space removed, it is a finite decimal number with an
optional sign, decimal point and exponent.  Everything else (NULL,
empty text, 'n/a', 'NaN', 'inf', stray words) becomes NULL.  The check
is a regular expression evaluated inside the JVM, followed by a cast
of the matching text, so parsing stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional point
# (or a point followed by digits), optional exponent.  \z is the very end: $
# would also match before a final line separator, which the cast rejects.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Most delivered numbers: few digits, no sign, exponent or white space.  They can be cast as they are.
PLAIN_NUMBER = r"^[0-9]{1,15}(\.[0-9]{0,15})?\z"

# White space removed from both ends of codes, names and measure text:
# space, tab, line feed, carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_edges(col: Column | str) -> Column:
    """Remove surrounding white space (a character-set trim, no regular expression)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalise_area_code(col: Column | str) -> Column:
    """Trim surrounding white space and upper-case an area code."""
    return F.upper(strip_edges(col))


def is_number_text(col: Column | str) -> Column:
    """True when the text, trimmed, is a finite decimal number."""
    return strip_edges(col).rlike(NUMBER_PATTERN)


def parse_measure(col: Column | str) -> Column:
    """Measure text to double; unreadable or non-finite text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    t = strip_edges(c)
    # Only text that matched the pattern reaches the cast, so the cast
    # cannot fail; a number too large for a double becomes infinite and
    # is dropped by the finiteness test.
    value = F.when(t.rlike(NUMBER_PATTERN), t).cast("double")
    return F.when(c.rlike(PLAIN_NUMBER), c.cast("double")).when(F.abs(value) < F.lit(float("inf")), value)


def readability(col: Column | str) -> Column:
    """'null' for NULL text, 'number' for readable text, else 'unreadable'."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(parse_measure(c).isNotNull(), F.lit("number"))
        .otherwise(F.lit("unreadable"))
    )
