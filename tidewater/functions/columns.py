"""Column expressions: null-safe arithmetic, rounding, hashing, geography and URL parts.

All are built from Spark's own functions, so they run inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: ColumnOrName, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The scaled value ``x * 10**places`` is rounded as a binary double, the way
    C's ``round`` does it: an exact half goes away from zero. NULL stays NULL.
    """
    factor = float(10 ** places)
    scaled = _col(c) * F.lit(factor)
    whole = F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled)).cast("double")
    rounded = F.when(F.abs(scaled - whole) >= 0.5, whole + F.signum(scaled)).otherwise(whole)
    # Values too large to carry a fraction are returned unchanged.
    return F.when(F.abs(scaled) >= 4.5e15, _col(c)).otherwise(rounded / F.lit(factor))


def coalesce_zero(c: ColumnOrName) -> Column:
    return F.coalesce(_col(c), F.lit(0.0))


def safe_add(*cols: ColumnOrName) -> Column:
    """Left-to-right sum with every NULL read as 0; never NULL."""
    return reduce(lambda a, b: a + b, [coalesce_zero(c) for c in cols])


def safe_subtract(*cols: ColumnOrName) -> Column:
    """First column minus the others, left to right, NULL read as 0; never NULL."""
    terms = [coalesce_zero(c) for c in cols]
    return reduce(lambda a, b: a - b, terms)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Quotient, or NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def largest_probability(*cols: ColumnOrName) -> Column:
    """The largest of the given probabilities, NULL read as 0."""
    return F.greatest(*[coalesce_zero(c) for c in cols])


def equal_width_bucket(c: ColumnOrName, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Histogram bucket of ``c``: 0 below ``min_value``, ``num_buckets + 1`` at or above
    ``max_value``, otherwise ``floor((c - min) / (max - min) * num_buckets) + 1``, so a
    value on an inner edge goes to the upper bucket."""
    x = _col(c)
    span = float(max_value - min_value)
    inner = F.floor((x - F.lit(float(min_value))) / F.lit(span) * F.lit(float(num_buckets))) + 1
    return (F.when(x < min_value, F.lit(0).cast("bigint"))
            .when(x >= max_value, F.lit(num_buckets + 1).cast("bigint"))
            .otherwise(inner.cast("bigint")))


# Mean Earth radius in miles and the mile-to-kilometre factor of the distance formula.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName,
                       lon2: ColumnOrName, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees; NULL if any is NULL."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = F.radians(_col(lat2)) - F.radians(_col(lat1))
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles


def double_text(c: ColumnOrName) -> Column:
    """A double as the shortest plain decimal with a digit after the point.

    Spark writes large and small magnitudes in scientific notation (``1.0E-4``);
    those are rewritten as plain decimals (``0.0001``) so the text does not depend on
    the magnitude. Other values keep Spark's text (``13.0``, ``-0.35``).
    """
    text = _col(c).cast("string")
    # Java writes a few doubles with more digits than they need: try fewer, then read them back.
    for digits in (16, 15):
        shorter = F.format_string(f"%.{digits - 1}E", _col(c))
        shorter = F.regexp_replace(F.regexp_replace(F.regexp_replace(shorter, r"0+E", "E"), r"\.E", ".0E"), r"E\+?(-?)0*(\d)", "E$1$2")
        text = F.when((F.length(_col(c).cast("string")) > 16) & (shorter.try_cast("double") == _col(c)), shorter).otherwise(text)
    part = lambda n: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", n)
    digits = F.concat(part(2), F.when(part(3) == "0", "").otherwise(part(3)))
    power = F.coalesce(part(4).try_cast("int"), F.lit(0))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    rest = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(F.instr(text, "E") > 0, F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(text)


def surrogate_key(parts: list[tuple[ColumnOrName, str]]) -> Column:
    """Lower-case hexadecimal MD5 of the parts joined by ``-``; a NULL part is empty.

    ``parts`` are (column, type name) pairs: dates are written ``YYYY-MM-DD``,
    doubles as :func:`double_text`, anything else as Spark casts it to text.
    """
    texts = []
    for c, kind in parts:
        if kind == "double":
            texts.append(F.coalesce(double_text(c), F.lit("")))
        elif kind == "date":
            texts.append(F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit("")))
        else:
            texts.append(F.coalesce(_col(c).cast("string"), F.lit("")))
    return F.md5(F.concat_ws("-", *texts))


# Schemes removed from the front of a link before its host is read.
HOST_SCHEMES = ("android-app://", "http://", "https://")
PATH_SCHEMES = ("http://", "https://")


def _strip(c: Column, marks: tuple[str, ...]) -> Column:
    for mark in marks:
        c = F.replace(c, F.lit(mark), F.lit(""))
    return c


def url_host(c: ColumnOrName) -> Column:
    """Host of a link: schemes removed, then the text before the first ``/`` and ``?``."""
    s = _strip(_col(c), HOST_SCHEMES)
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(c: ColumnOrName) -> Column:
    """Path of a link without the leading ``/`` or the query; a fragment is kept."""
    s = _strip(_col(c), PATH_SCHEMES)
    slash = F.instr(s, "/")
    question = F.instr(s, "?")
    start = (F.when(slash > 0, slash)
             .when(question > 0, question - 1)
             .otherwise(F.lit(-1)))
    tail = F.right(s, F.length(s) - start)
    return F.split_part(tail, F.lit("?"), F.lit(1))


def url_parameter(c: ColumnOrName, name: str) -> Column:
    """Text after ``name=`` up to the next ``name=`` and then the first ``&``; empty is NULL.

    It is a substring match, so ``id`` also matches ``uid=``.
    """
    after = F.split_part(_col(c), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))
