"""Column expressions shared by the feature and evaluation jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stage names that mark a finished deal; compared exactly (case and spaces count).
WON_STAGE = "Closed Won"
LOST_STAGE = "Closed Lost"
# Display labels of the two classes, class 0 first.
CLASS_LABELS = ("Closed Lost", "Closed Won")

# Text hire dates are accepted only in these two shapes.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_closed(stage) -> Column:
    """Filter condition: stage exactly 'Closed Won' or 'Closed Lost'.

    A null stage gives null, which a filter drops like false; keeping the plain
    ``IN`` lets the condition reach the Parquet scan as a pushed filter.
    """
    return _c(stage).isin(WON_STAGE, LOST_STAGE)


def won_label(stage) -> Column:
    """1 for 'Closed Won', 0 otherwise."""
    return F.when(_c(stage) == WON_STAGE, 1).otherwise(0).cast("int")


def parse_local_timestamp(text) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` text as a zone-less timestamp.

    Any other shape, an impossible calendar date, empty text or null gives null;
    the expression never fails.
    """
    t = _c(text)
    return F.when(t.rlike(_DATE_TEXT), t.try_cast("timestamp_ntz"))


def parse_zoneless(text, pattern: str) -> Column:
    """Parse text in the given datetime pattern as a zone-less timestamp, null where it doesn't fit.

    The text is read as UTC and counted from 1970, so the session time zone can't move it.
    """
    instant = F.try_to_timestamp(F.concat(_c(text), F.lit(" +00:00")), F.lit(f"{pattern} XXX"))
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def clipped_log(x) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    v = _c(x).cast("double")
    return F.log1p(F.when(v < 0, F.lit(0.0)).otherwise(v))


def plus_one_ratio(num, den) -> Column:
    """num / (den + 1); null when either side is null or the denominator is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double") + F.lit(1.0))


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (toward zero), floored at 0.

    Null when either side is null.  Works on zone-less timestamps, so the session
    time zone does not matter.
    """
    zoneless = lambda c: _c(c).cast("timestamp_ntz")
    diff = F.extract(F.lit("DAY"), zoneless(end) - zoneless(start))
    return F.when(diff < 0, F.lit(0).cast("long")).otherwise(diff.cast("long"))


def flag(col) -> Column:
    """1 when the boolean is true, 0 when false or null."""
    return F.coalesce(_c(col).cast("boolean"), F.lit(False)).cast("int")


def calendar_parts(ts) -> dict[str, Column]:
    """Year, month, quarter and weekday (Monday 0 .. Sunday 6) of a local timestamp."""
    t = _c(ts)
    return {
        "created_year": F.year(t),
        "created_month": F.month(t),
        "created_quarter": F.quarter(t),
        "created_dow": F.weekday(t),
    }


def predicted_class(prob, threshold) -> Column:
    """1 when the probability reaches the threshold (equality counts as a win)."""
    return F.when(_c(prob) >= _c(threshold), 1).when(_c(prob).isNotNull(), 0).cast("int")


def predicted_label(cls) -> Column:
    return F.when(_c(cls) == 1, F.lit(CLASS_LABELS[1])).when(_c(cls) == 0, F.lit(CLASS_LABELS[0]))


def model_slug(name) -> Column:
    """File-safe slug: lower case, every space turned into '_'."""
    return F.replace(F.lower(_c(name)), F.lit(" "), F.lit("_"))


def slug(name: str) -> str:
    """Python form of :func:`model_slug` for file names."""
    return name.lower().replace(" ", "_")


def round_half_even(x, places: int = 4) -> Column:
    """Round to ``places`` decimals: scale, round halves to even, scale back."""
    scale = float(10 ** places)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def require_present(col, message: str) -> Column:
    """Filter condition that is always true but fails the job with ``message``
    when a row's value is null (used where a missing time would make history
    lookups meaningless)."""
    return F.coalesce(F.when(_c(col).isNull(), F.raise_error(F.lit(message))).cast("boolean"), F.lit(True))
