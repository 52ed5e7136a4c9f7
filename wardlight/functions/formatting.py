"""Display formats for report cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.text import _col


def format_count(c) -> Column:
    """Integer with comma thousands separators: ``1,234``."""
    return F.format_number(_col(c).cast("long"), 0)


def format_one_decimal(c, digits: int = 1) -> Column:
    """Round half to even and show exactly ``digits`` decimals; NULL stays NULL."""
    col = _col(c)
    return F.when(col.isNotNull(), F.format_string(f"%.{digits}f", F.bround(col, digits)))


def format_count_percent(n, percent) -> Column:
    """``1,234 (56.7%)``; NULL when the percent is NULL."""
    return F.when(
        _col(percent).isNotNull(),
        F.concat(format_count(n), F.lit(" ("), format_one_decimal(percent), F.lit("%)")),
    )


def format_median_iqr(q1, median, q3, digits: int = 1) -> Column:
    """``M (Q1 to Q3)`` with each value rounded half to even; NULL without a median."""
    return F.when(
        _col(median).isNotNull(),
        F.concat(
            format_one_decimal(median, digits),
            F.lit(" ("),
            format_one_decimal(q1, digits),
            F.lit(" to "),
            format_one_decimal(q3, digits),
            F.lit(")"),
        ),
    )
