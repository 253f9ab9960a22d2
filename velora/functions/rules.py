"""Column expressions for the sale-event rules.

Every function here returns a ``Column`` built only from Spark's built-in
expressions, so the rules run inside whole-stage code generation and are
pushed as far down as Catalyst allows. None of them depends on the session's
ANSI mode or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional E-exponent. No thousands separators, no NaN/Infinity words.
PRICE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# 'YYYY-MM-DD', optionally 'T' or one space and hh:mm:ss with up to six fraction
# digits, then an optional 'Z' or +hh:mm / -hh:mm offset that is ignored.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

EVENT_FIELDS = (
    "sale_id",
    "vin_number",
    "model_name",
    "price",
    "currency",
    "country",
    "sale_timestamp",
    "is_electric",
)

REQUIRED_FIELDS = ("vin_number", "sale_id", "model_name")

_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs are content."""
    return F.trim(_col(c))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or empty after removing surrounding spaces."""
    c = _col(c)
    return c.isNull() | (strip_spaces(c) == "")


def non_blank(c: str | Column) -> Column:
    """True when the text is present and not only spaces (never NULL)."""
    c = _col(c)
    return c.isNotNull() & (strip_spaces(c) != "")


def price_value(c: str | Column = "price") -> Column:
    """The number a raw price text reads as, else NULL.

    Surrounding spaces are ignored. Text that is not a plain decimal number
    (``n/a``, ``12,500``, ``NaN``, ``Infinity``, blank) and numbers that
    overflow to infinity give NULL; junk never raises.
    """
    text = strip_spaces(c)
    number = F.when(text.rlike(PRICE_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) != F.lit(_INF), number)


def valid_price(c: str | Column = "price") -> Column:
    """True when the price reads as a finite number above zero (never NULL)."""
    return F.coalesce(price_value(c) > 0, F.lit(False))


def required_fields_present(cols: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """True when every required field is present and not blank (never NULL)."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & non_blank(name)
    return cond


def aggregatable() -> Column:
    """Guard applied to cleaned sales before per-model aggregation.

    Weaker than cleaning: a zero price or a blank ``sale_id`` still counts, a
    NULL price, a NULL ``sale_id`` or a blank ``model_name`` does not.
    """
    return F.coalesce(
        non_blank("model_name") & F.col("price").isNotNull() & F.col("sale_id").isNotNull(),
        F.lit(False),
    )


def sale_time(c: str | Column = "sale_timestamp") -> Column:
    """Parse sale time text into a zone-less timestamp, NULL when unreadable.

    The written wall-clock time is kept (midnight for a date alone); any zone
    suffix is ignored. Impossible calendar dates give NULL.
    """
    c = _col(c)
    day = F.regexp_extract(c, TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(c, TIMESTAMP_PATTERN, 2)
    text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(c.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def sale_date(c: str | Column = "sale_timestamp") -> Column:
    """Calendar date as written in the sale time text, NULL when unreadable."""
    return sale_time(c).cast("date")


def day_end_micros(day: str | Column) -> Column:
    """Microseconds since the epoch of the UTC midnight that ends ``day``."""
    return (F.unix_date(_col(day)).cast("long") + 1) * F.lit(86_400_000_000)


def nulls_last_order(cols) -> list[Column]:
    """Ascending sort keys with NULLs last, in the given column order."""
    return [_col(c).asc_nulls_last() for c in cols]
