"""Column expressions for cleaning: canonical labels, date parsing, safe ratios and rounding.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.presets import CANONICAL_LABELS

# Accepted date layouts: ISO yyyy-MM-dd and US MM/dd/yyyy, checked by shape
# first so that the parser never sees loosely matching text.
_DATE_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical(c: str | Column, labels: tuple[str, ...]) -> Column:
    """The canonical label of a text value, compared after trimming and ignoring case.

    Unknown, empty and null texts become null.
    """
    mapping = F.create_map(*chain.from_iterable((F.lit(v.lower()), F.lit(v)) for v in labels))
    return F.try_element_at(mapping, F.lower(F.trim(col_of(c))))


def canonical_column(name: str) -> Column:
    """Canonical label of one of the banking category columns."""
    return canonical(name, CANONICAL_LABELS[name]).alias(name)


def parse_date(c: str | Column) -> Column:
    """A date from text in yyyy-MM-dd or MM/dd/yyyy form; anything else, including
    impossible calendar dates, becomes null."""
    text = F.trim(col_of(c))
    parsed = None
    for pattern, layout in _DATE_LAYOUTS:
        attempt = F.when(text.rlike(pattern), F.try_to_date(text, layout))
        parsed = attempt if parsed is None else F.coalesce(parsed, attempt)
    return parsed


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null when either is null, the divisor is 0, or the result is not finite."""
    num, den = col_of(numerator), col_of(denominator)
    q = F.try_divide(num, den)
    finite = ~(F.isnan(q) | (F.abs(q) == F.lit(float("inf"))))
    return F.when((den != 0) & finite, q)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals half to even on the scaled value, as NumPy and pandas do."""
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def null_if_nan(c: str | Column) -> Column:
    """NaN compares greater than everything in Spark; treat it as missing instead."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)
