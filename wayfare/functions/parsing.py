"""Typing of text feeds: WKT points, trip times and box bounds.

All checks are regular expressions and casts evaluated by Spark; a value that
does not parse becomes NULL instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number with optional sign, fraction and exponent, with outer spaces.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"

# After the first "POINT (": x runs to the last space before the last ")",
# y lies between that space and that ")".
POINT_MARKER = "POINT ("
POINT_BODY_PATTERN = r"(?s)^(.*) ([^ ]*)\)[^)]*$"

# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss with an optional fraction.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def finite_number(text: Column) -> Column:
    """The text as a finite double, or NULL when it is not a plain decimal number."""
    value = F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def _point_parts(text: Column) -> tuple[Column, Column]:
    body = F.try_element_at(F.split(text, r"POINT \(", 2), F.lit(2))
    x_text = F.regexp_extract(body, POINT_BODY_PATTERN, 1)
    y_text = F.regexp_extract(body, POINT_BODY_PATTERN, 2)
    return finite_number(x_text), finite_number(y_text)


def point_xy(text: Column) -> tuple[Column, Column]:
    """Longitude and latitude of a ``POINT (x y)`` text; both NULL unless both parse."""
    x, y = _point_parts(text)
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def point_is_valid(text: Column) -> Column:
    x, y = _point_parts(text)
    return F.coalesce(x.isNotNull() & y.isNotNull(), F.lit(False))


def feed_time(text: Column) -> Column:
    """A feed time as ``TIMESTAMP_NTZ``; NULL for any other form or an impossible date."""
    trimmed = F.trim(text)
    normalized = F.regexp_replace(trimmed, "T", " ")
    return F.when(trimmed.rlike(TIME_PATTERN), normalized.try_cast("timestamp_ntz"))


def feed_time_is_valid(text: Column) -> Column:
    return F.coalesce(feed_time(text).isNotNull(), F.lit(False))


def region_is_valid(text: Column) -> Column:
    return F.coalesce(F.length(F.trim(text)) > 0, F.lit(False))


def box_bound(text: Column) -> Column:
    """A box bound: trimmed decimal text as a finite double, else NULL."""
    return finite_number(text)
