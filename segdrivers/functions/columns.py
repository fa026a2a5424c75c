"""Column expressions that turn raw survey text into typed values.

All are built-in Spark expressions, so they run inside whole-stage code
generation and push down where the optimizer allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segdrivers.schema import BUSINESS_CLASS, DISTANCE_CUTOFF, POSITIVE_OUTCOME, RATING_COLUMNS

# Text that is wholly a decimal number: optional sign, digits with an optional
# fraction, or a bare fraction. Thousands separators and words do not match.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same, allowing surrounding white space and capturing the number.
_PADDED_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def label(c: str | Column = "satisfaction") -> Column:
    """1 when the outcome text is exactly the positive value, else 0 (null included)."""
    return F.when(_col(c) == F.lit(POSITIVE_OUTCOME), F.lit(1)).otherwise(F.lit(0)).cast("int")


def class_group(c: str | Column = "travel_class") -> Column:
    """'Business' for exactly 'Business', 'Economy' for any other class, null for null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c == F.lit(BUSINESS_CLASS), F.lit("Business")
    ).otherwise(F.lit("Economy"))


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and apply `body` to it (a one-element transform)."""
    return F.transform(F.array(value), body)[0]


def read_number(c: str | Column) -> Column:
    """Stripped text read as a decimal number; null unless the whole text is a number.

    One regular-expression match per value: the captured number, or '' when
    the text is not wholly a number, which casts to null.
    """
    return F.regexp_extract(_col(c), _PADDED_NUMBER, 1).try_cast("double")


def distance(c: str | Column = "flight_distance") -> Column:
    """The typed distance as a double, null when unreadable."""
    return read_number(c)


def band(distance_col: str | Column) -> Column:
    """'short' at most the cut-off, 'long' above it, null without a distance."""
    d = _col(distance_col)
    return F.when(d <= F.lit(DISTANCE_CUTOFF), F.lit("short")).when(
        d > F.lit(DISTANCE_CUTOFF), F.lit("long")
    )


def rating_value(c: str | Column) -> Column:
    """A rating as an INT when its text is a whole number from 0 to 5 ('4.0' is 4), else null."""
    return _let(read_number(c), lambda x: F.when((x >= 0) & (x <= 5) & (x == F.floor(x)), x.cast("int")))


def hash_fraction_below(key: str | Column, salt: str, bound_hex8: str) -> Column:
    """True when the first 8 hex digits of md5('<salt>:<key>') sort below `bound_hex8`.

    A keyed, partition-independent pseudo-random draw: the same key always
    lands on the same side, on any cluster layout and in any engine.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    return F.substring(digest, 1, 8) < F.lit(bound_hex8)


# The 70/30 split with seed 10 as a keyed rule: the seed is the salt and
# 0.7 * 2**32 = 0xb3333333 the bound.
TRAIN_SALT = "10"
TRAIN_BOUND = "b3333333"
# A reproducible tenth of the training rows for quick exploratory fits.
SAMPLE_SALT = "sample"
SAMPLE_BOUND = "1999999a"


def is_train(key: str | Column = "response_id") -> Column:
    """The reproducible 70/30 train flag keyed on the response id."""
    return hash_fraction_below(key, TRAIN_SALT, TRAIN_BOUND)


def in_sample(key: str | Column = "response_id") -> Column:
    """The reproducible 10% exploratory sample keyed on the response id."""
    return hash_fraction_below(key, SAMPLE_SALT, SAMPLE_BOUND)


def all_present(columns=RATING_COLUMNS) -> Column:
    """True when none of the columns is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def nine_segments(class_col: str | Column = "class_group", band_col: str | Column = "band") -> Column:
    """Array of the segment names a row belongs to: 'all' plus up to three more."""
    g = _col(class_col)
    b = _col(band_col)
    # All possible arrays are constants, of which each row takes one.
    every = [["all", *[s for s in (klass, band_name, klass and band_name and f"{band_name}_{klass}") if s]]
             for klass in (None, "business", "economy") for band_name in (None, "short", "long")]
    place = (F.when(g == "Business", 3).when(g == "Economy", 6).otherwise(0)
             + F.when(b == "short", 1).when(b == "long", 2).otherwise(0))
    return F.array(*[F.array(*[F.lit(s) for s in names]) for names in every])[place]


def in_utc(ts: str | Column) -> Column:
    """A timestamp moved so that dates, months and hours taken from it are those of UTC in any session."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(in_utc(ts)), "month")


def month_text(ts: str | Column) -> Column:
    """The UTC month of a timestamp as 'YYYY-MM'."""
    return F.date_format(in_utc(ts), "yyyy-MM")


def month_number(ts: str | Column) -> Column:
    """UTC months since year 0, so that neighbouring months differ by one."""
    utc = in_utc(ts)
    return F.year(utc) * 12 + F.month(utc) - 1


def or_unknown(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit("unknown"))
