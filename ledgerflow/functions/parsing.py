"""Column functions that read the text-typed source columns.

The source database stores numbers, dates and prices as text. Every report
reads them with the same rules, so the rules live here once, as built-in
Spark expressions that stay inside whole-stage code generation:

* a *whole number* is text that, trimmed of blanks, is a plain decimal with an
  optional sign and a fractional part of zeros only (``7``, ``-2``, ``5.0``);
* a *plain decimal* is the same shape with any fractional digits, a dot as the
  separator (``1250.00``; ``1,5`` and ``12abc`` are not numbers);
* a *sale time* is ``yyyy-MM-dd HH:mm:ss`` or a bare ``yyyy-MM-dd`` (midnight)
  naming a real calendar instant, without time zone.

Anything else reads as NULL. ``\\z`` anchors the end of the text, so a trailing
line break is not accepted silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of readable text: whole numbers, plain dot decimals, sale times.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
SALE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# The text the price export writes for a missing price.
MISSING_PRICE_TEXT = "nan"

PRICE_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column) -> Column:
    """BIGINT from text such as ``' 7'``, ``'-2'`` or ``'5.0'``; NULL otherwise."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(WHOLE_NUMBER_PATTERN),
        F.regexp_extract(t, r"^[+-]?[0-9]+", 0).try_cast("bigint"),
    )


def plain_decimal(c: str | Column, dtype: str = PRICE_TYPE) -> Column:
    """Decimal from trimmed dot-decimal text; ``'nan'``, ``'1,5'``, ``''`` give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(dtype))


def sale_time(c: str | Column) -> Column:
    """TIMESTAMP_NTZ from ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` text."""
    t = _col(c)
    return F.when(t.rlike(SALE_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def calendar_day(c: str | Column) -> Column:
    """DATE of a ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text, time dropped."""
    return F.to_date(sale_time(c))


def month_label(ts: str | Column) -> Column:
    """``yyyy-MM`` label of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_label(ts: str | Column) -> Column:
    """Two-digit day of month, ``01`` to ``31``."""
    return F.date_format(_col(ts), "dd")


def is_blank(c: str | Column) -> Column:
    """True for NULL or text that is empty after trimming blanks."""
    t = _col(c)
    return t.isNull() | (F.trim(t) == F.lit(""))


def nullify_sentinel(c: str | Column, sentinel: str = MISSING_PRICE_TEXT) -> Column:
    """NULL where the text equals the sentinel exactly, the value otherwise."""
    return F.nullif(_col(c), F.lit(sentinel))


def first_present(*cols: str | Column) -> Column:
    """First non-NULL of the given columns, in order."""
    return F.coalesce(*[_col(c) for c in cols])


def list_price(price_start: str | Column = "price_start",
               price_start2: str | Column = "price_start2",
               price_test: str | Column = "price_test") -> Column:
    """The product's list price: the first readable of its three candidates."""
    return first_present(plain_decimal(price_start), plain_decimal(price_start2),
                         plain_decimal(price_test))
