"""String column functions: white-space strip, root domain and date-partition parts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The 29 white-space code points that Python's str.strip() removes:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# URL authority: the text after '//' up to the next '/', '?' or '#', where '//' starts the string
# or follows a scheme (a letter, then letters, digits, '+', '-' or '.', then ':').
AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (the 29 code points above); inner characters stay.

    Null stays null; callers coalesce where they want ''."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def root_domain(url: Column | str, keep_single_label: bool = False) -> Column:
    """Last two dot-separated labels of the URL authority, else ''.

    Port, user info, case and trailing dots are kept and there is no public-suffix logic:
    ``https://www.bbc.co.uk/x`` gives ``co.uk`` and ``https://a.example.com:8443/x`` gives
    ``example.com:8443``. A URL with no authority, or an authority with no dot, gives ''
    (or the authority itself with ``keep_single_label=True``). Null gives ''.
    """
    authority = F.regexp_extract(F.coalesce(_col(url), F.lit("")), AUTHORITY_PATTERN, 1)
    single = authority if keep_single_label else F.lit("")
    return F.when(authority.contains("."), F.substring_index(authority, ".", -2)).otherwise(single)


def date_parts(run_date: Column | str) -> tuple[Column, Column, Column]:
    """Zero-padded year, month and day strings of a ``YYYY-MM-DD`` date string."""
    d = F.to_date(_col(run_date), "yyyy-MM-dd")
    return (F.date_format(d, "yyyy"), F.date_format(d, "MM"), F.date_format(d, "dd"))


def day_path(root: str, run_date: Column | str) -> Column:
    """``root/year=YYYY/month=MM/day=DD`` for a ``YYYY-MM-DD`` date column."""
    y, m, d = date_parts(run_date)
    return F.concat(F.lit(root.rstrip("/") + "/year="), y, F.lit("/month="), m, F.lit("/day="), d)


def as_date(run_date: Column | str) -> Column:
    """A ``YYYY-MM-DD`` string as a DATE (null if malformed).

    ISO date strings sort like the dates they name, so ``min``/``max`` over this column agree with
    the string order, and being fixed-width they aggregate in a hash aggregate instead of a sort.
    """
    return F.try_to_date(_col(run_date), "yyyy-MM-dd")


def iso_date(d: Column | str) -> Column:
    """A DATE back to its ``YYYY-MM-DD`` string."""
    return F.date_format(_col(d), "yyyy-MM-dd")
