"""Text and category recoding.

Entry-form text distinguishes a blank answer (the empty string) from a
missing one (NULL).  These helpers make that distinction explicit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """A blank answer means missing: ``""`` becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def blank_to_label(c, label: str) -> Column:
    """Read a blank or missing "not recorded" box as ``label`` (e.g. ``Recorded``)."""
    return F.coalesce(blank_to_null(c), F.lit(label))


def is_present(c) -> Column:
    """True when a value is neither NULL nor blank text; never NULL."""
    col = _col(c)
    return F.coalesce(col.cast("string") != F.lit(""), F.lit(False))


def recode_values(c, mapping: dict) -> Column:
    """Relabel or merge values; values not in ``mapping`` pass through."""
    col = _col(c)
    out = None
    for src, dst in mapping.items():
        out = (F.when(col == F.lit(src), F.lit(dst)) if out is None
               else out.when(col == F.lit(src), F.lit(dst)))
    return col if out is None else out.otherwise(col)


def binary_indicator(c, ones, zeros) -> Column:
    """1 for values in ``ones``, 0 for values in ``zeros``, NULL otherwise."""
    col = _col(c)
    return (
        F.when(col.isin(list(ones)), F.lit(1))
        .when(col.isin(list(zeros)), F.lit(0))
        .cast("int")
    )


def presence_label(c, present: str, absent: str) -> Column:
    """Label whether a value exists; never NULL."""
    return F.when(_col(c).isNotNull(), F.lit(present)).otherwise(F.lit(absent))
