"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sums of money are kept as longs in whole ticks, ten-thousandths of a currency
# unit: exact for values of up to four decimals, independent of the order in
# which partial sums are combined, and far cheaper to aggregate than wide
# decimals.  A long holds about 9e14 currency units, and an overflow raises
# rather than wraps.
TICKS_PER_UNIT = 10_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ticks(c: str | Column) -> Column:
    """A currency value as whole ticks (a long); NULL stays NULL."""
    return F.round(_col(c) * TICKS_PER_UNIT).cast("long")


def exact_sum(c: str | Column) -> Column:
    """Exact sum of the non-NULL values in ticks; NULL when there are none."""
    return F.sum(ticks(c))


def ticks_to_money(total: str | Column) -> Column:
    """Ticks as a currency amount (a double), rounded half away from zero to two decimals, or NULL."""
    return F.round(_col(total).cast(DecimalType(20, 0)) / F.lit(TICKS_PER_UNIT), 2).cast("double")


def money(c: str | Column) -> Column:
    """Exact sum of the non-NULL values, rounded once to two decimals, as a double; NULL when there are none."""
    return ticks_to_money(exact_sum(c))


def half_up_ratio(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Integer arithmetic keeps the result exact: the quotient is scaled by
    ``10**scale``, rounded on integers and divided once more, so the double
    returned is the one nearest to the exactly rounded decimal.  NULL when the
    denominator is zero or either side is NULL.
    """
    whole = DecimalType(20, 0)
    n = _col(numerator).cast(whole)
    d = _col(denominator).cast(whole)
    factor = 10**scale
    # decimal(20,0) / decimal(20,0) keeps 18 fractional digits, so the floor
    # below is the exact integer quotient for any count or sum of money.
    magnitude = (F.abs(n) * F.lit(2 * factor) + F.abs(d)) / (F.abs(d) * F.lit(2))
    rounded = F.floor(magnitude).cast("long") * F.signum(n).cast("long") * F.signum(d).cast("long")
    return F.when(d != 0, rounded / F.lit(float(factor)))


def now_text() -> Column:
    """The current time as text, ``yyyy-MM-dd HH:mm:ss``; the same in all rows of a query."""
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")


def name_key(c: str | Column) -> Column:
    """Key for names and types compared ignoring case and trailing spaces.

    Leading spaces and accents stay significant.  NULL stays NULL, so it never
    matches anything in an equi-join.
    """
    return F.lower(F.rtrim(_col(c)))


def customer_phone(phone: str | Column, area_code: str = "516") -> Column:
    """Seven-digit phone number ``p`` as ``(516)ppp-pppp``.

    The tail takes characters 4 to 10, so longer numbers overflow the curated
    14-character limit and are caught by the length check.
    """
    p = _col(phone).cast("string")
    return F.concat(F.lit(f"({area_code})"), F.substring(p, 1, 3), F.lit("-"), F.substring(p, 4, 7))


def branch_phone(phone: str | Column) -> Column:
    """Ten-digit phone number as ``(XXX)XXX-XXXX``; digits past the tenth are cut."""
    p = _col(phone).cast("string")
    return F.concat(
        F.lit("("), F.substring(p, 1, 3), F.lit(")"), F.substring(p, 4, 3), F.lit("-"), F.substring(p, 7, 4)
    )


def street_address(apt: str | Column, street: str | Column, sep: str = " , ") -> Column:
    """Apartment and street joined by ``sep``; NULL when either part is NULL."""
    return F.concat(_col(apt), F.lit(sep), _col(street))


def _two_digits(part: str | Column) -> Column:
    text = _col(part).cast("string")
    return F.when(F.length(text) == 1, F.concat(F.lit("0"), text)).otherwise(text)


def timeid(year: str | Column = "YEAR", month: str | Column = "MONTH", day: str | Column = "DAY") -> Column:
    """Text date ``yyyyMMdd`` from unpadded parts, without a calendar check.

    A one-character month or day gets a leading ``0``; NULL in any part gives
    NULL.  Because it is text, ``20180230`` is kept as it is.
    """
    return F.concat(_col(year).cast("string"), _two_digits(month), _two_digits(day))


def month_of(timeid_col: str | Column = "TIMEID") -> Column:
    """Calendar month ``MM`` of a TIMEID; years are pooled."""
    return F.substring(_col(timeid_col), 5, 2)


def year_month_of(timeid_col: str | Column = "TIMEID") -> Column:
    """``yyyyMM`` of a TIMEID; years are kept apart."""
    return F.substring(_col(timeid_col), 1, 6)


def event_date(year: str | Column = "YEAR", month: str | Column = "MONTH", day: str | Column = "DAY") -> Column:
    """The event date, or NULL when a part is NULL or the parts are no real date.

    The first of the month is always a valid date once year and month are in
    range, so the day is checked against that month's last day (leap years
    included) and the date is built by adding days: nothing can raise.
    """
    y, m, d = _col(year), _col(month), _col(day)
    first = F.make_date(y.cast("int"), m.cast("int"), F.lit(1))
    in_range = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    month_start = F.when(in_range, first)
    valid = d <= F.dayofmonth(F.last_day(month_start))
    return F.when(valid, F.date_add(month_start, (d - 1).cast("int")))


DAY_MICROS = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / DAY_MICROS).cast("int"))


def delay_days(received_at: str | Column, event: str | Column) -> Column:
    """Whole days from the event date to the UTC date of ``received_at``."""
    return F.datediff(utc_date(received_at), _col(event))


def arrived_days_after(received_at: str | Column, event: str | Column, days: int) -> Column:
    """True when ``received_at`` is at least ``days`` days after 00:00 UTC of the event date."""
    limit = (F.unix_date(_col(event)).cast("long") + days) * DAY_MICROS
    return F.unix_micros(_col(received_at)) >= limit
