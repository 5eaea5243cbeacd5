"""Time parsing for crawl headers and posts.

Every rule returns a pair of columns ``(timestamp, rejected)``: a value that
cannot be a time at all is null but accepted, while a value of an accepted form
that names an impossible instant (month 13, second 60, year 0) rejects its
record. All instants are built in UTC, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.text import ASCII_SPACE, strip_unicode

# Seconds from the epoch to 0001-01-01 and to 10000-01-01: the range Spark's
# timestamps hold.
MIN_EPOCH_SECONDS = -62135596800
END_EPOCH_SECONDS = 253402300800

_EPOCH_FRACTION = r"^[0-9]+\.[0-9]+\z"
_EPOCH_WHOLE = r"^[0-9]+\z"
_SIX_GROUPS = r"^([0-9]+)[^0-9]+([0-9]+)[^0-9]+([0-9]+)[^0-9]+([0-9]+)[^0-9]+([0-9]+)[^0-9]+([0-9]+)"
_SIX_GROUPS_STRICT = _SIX_GROUPS + r"\z"
_SIX_GROUPS_FRACTION = _SIX_GROUPS + r"\.([0-9]{1,6})\z"


def with_crawl_time(df: DataFrame, raw: str = "raw_time", lenient: bool = False,
                    timestamp: str = "timestamp", rejected: str = "rejected",
                    zone: str = "UTC") -> DataFrame:
    """Add the parsed crawl header time and its rejection flag.

    Strict forms: ``digits.digits`` epoch seconds, or exactly six digit groups
    separated by non-digits (year, month, day, hour, minute, second, in ``zone``).
    With ``lenient`` also whole-second epochs and six groups followed by a
    fraction of one to six digits. Anything else is null and accepted; a form
    that names an impossible instant rejects.

    The rule is staged over three projections so that each intermediate value
    is computed once per row rather than inlined into every use.
    """
    s = F.col(raw)
    epoch_form = s.rlike(_EPOCH_FRACTION)
    if lenient:
        epoch_form = epoch_form | s.rlike(_EPOCH_WHOLE)
    form = F.when(epoch_form, F.lit("epoch")).when(s.rlike(_SIX_GROUPS_STRICT), F.lit("wall"))
    if lenient:
        form = form.when(s.rlike(_SIX_GROUPS_FRACTION), F.lit("fraction"))
    staged = df.withColumn("_ct_form", form).withColumn(
        "_ct_digits", F.when(F.col("_ct_form").isNotNull(), F.regexp_extract_all(s, F.lit("[0-9]+"), 0)))

    digits = F.transform("_ct_digits", lambda d: F.regexp_replace(d, "^0+(?=[0-9])", ""))
    fields = [F.when(F.length(F.get(digits, i)) <= 9, F.get(digits, i).try_cast("int")) for i in range(6)]
    y, mo, d, h, mi, sec = fields
    fraction = F.coalesce(F.get("_ct_digits", 6), F.lit("0"))
    seconds = F.when(F.col("_ct_form") == "fraction",
                     F.concat(sec.cast("string"), F.lit("."), fraction).try_cast("decimal(16,6)")) \
        .otherwise(sec.cast("decimal(16,6)"))
    valid_wall = (y.between(1, 9999) & mo.between(1, 12) & d.between(1, 31)
                  & h.between(0, 23) & mi.between(0, 59) & sec.between(0, 59))
    wall = F.when(valid_wall, F.try_make_timestamp(y, mo, d, h, mi, seconds, F.lit(zone)))
    epoch_seconds = s.try_cast("decimal(20,6)")
    epoch_ok = (epoch_seconds >= F.lit(MIN_EPOCH_SECONDS)) & (epoch_seconds < F.lit(END_EPOCH_SECONDS))
    epoch = F.when(epoch_ok, F.timestamp_seconds(epoch_seconds))
    candidate = F.when(F.col("_ct_form") == "epoch", epoch).when(F.col("_ct_form").isNotNull(), wall)
    staged = staged.withColumn("_ct_ts", candidate)
    bad = F.col("_ct_form").isNotNull() & F.col("_ct_ts").isNull()
    return (staged.withColumn(rejected, bad)
            .withColumn(timestamp, F.col("_ct_ts"))
            .drop("_ct_form", "_ct_digits", "_ct_ts"))


# A decimal number as text: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def epoch_text_to_timestamp(created_at: Column) -> tuple[Column, Column]:
    """Epoch seconds written as text (``1403954453.748556``, ``1.4E9``, padded
    with blanks) to an instant at microsecond precision. Null, empty, other
    text, non-finite values and instants outside years 1-9999 reject."""
    s = F.regexp_replace(created_at, rf"\A{ASCII_SPACE}+|{ASCII_SPACE}+\z", "")
    number = F.when(s.rlike(_DECIMAL_NUMBER), s.try_cast("decimal(38,6)"))
    in_range = (number >= F.lit(MIN_EPOCH_SECONDS)) & (number < F.lit(END_EPOCH_SECONDS))
    ok = number.isNotNull() & in_range
    ts = F.when(ok, F.timestamp_seconds(number.cast("decimal(18,6)")))
    return ts, F.coalesce(~ok, F.lit(True))


# Month and day then hour and minute, as post pages print them without a year.
_YEARLESS = r"^([0-9]{1,2})月([0-9]{1,2})日" + r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+" + r"([0-9]{1,2}):([0-9]{1,2})\z"


def yearless_post_time(date: Column, year: int = 2014) -> tuple[Column, Column]:
    """``M月D日 H:M`` in the given year, UTC. Relative dates (今天, 分钟前),
    dates with a year, impossible dates such as 2月29日 in a common year, or any
    other form give null and reject."""
    s = strip_unicode(date)
    parts = [F.regexp_extract(s, _YEARLESS, i).try_cast("int") for i in range(1, 5)]
    mo, d, h, mi = parts
    form = F.coalesce(s.rlike(_YEARLESS), F.lit(False))
    valid = form & mo.between(1, 12) & d.between(1, 31) & h.between(0, 23) & mi.between(0, 59)
    ts = F.when(valid, F.try_make_timestamp(F.lit(year), mo, d, h, mi, F.lit(0).cast("decimal(16,6)"), F.lit("UTC")))
    return ts, ts.isNull()


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
