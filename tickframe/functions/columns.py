"""Column expressions shared by the jobs; all run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text that reads fully as a finite number: sign, digits, optional
# fraction and exponent.  Anything else ("n/a", "Infinity", "NaN") is junk.
# what counts as white space around a symbol, non-breaking spaces included
WHITE_SPACE = " \t\n\v\f\r\u0085\u00a0\u2007\u202f"
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def col_(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c) -> Column:
    """Vendor symbol to the store's form: white space at its ends removed, upper case, '.' becomes '-'."""
    return F.translate(F.upper(F.btrim(col_(c), F.lit(WHITE_SPACE))), ".", "-")


def finite(c) -> Column:
    """NaN and +/-infinity become NULL; other values pass unchanged."""
    x = col_(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_number(c) -> Column:
    """A string that reads fully as a finite decimal number, else NULL."""
    s = col_(c)
    return F.when(s.rlike(DECIMAL_PATTERN), finite(F.trim(s).try_cast("double")))


def safe_div(num, den) -> Column:
    """Division that yields NULL for a zero or NULL denominator."""
    return F.try_divide(col_(num), col_(den))


def month_end(c) -> Column:
    """Calendar month end of a date."""
    return F.last_day(col_(c))


def month_index(c) -> Column:
    """Months since year 0, for calendar range frames over monthly rows."""
    d = col_(c)
    return F.year(d) * 12 + F.month(d)


def guarded_corr(x, y) -> Column:
    """Pearson correlation over rows where both are non-null; NULL for a
    constant side or fewer than two rows (no division error under ANSI)."""
    sxy = F.regr_sxy(col_(y), col_(x))
    sxx = F.regr_sxx(col_(y), col_(x))
    syy = F.regr_syy(col_(y), col_(x))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
