"""Column-set operators: projection, selection, masking, overrides and levels."""

from __future__ import annotations

import fnmatch
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, mapping: dict[str, str],
                    constants: dict[str, object] | None = None) -> DataFrame:
    """Rename and order columns (``source -> target``) and add constants, in one select."""
    cols = [F.col(src).alias(dst) for src, dst in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def select_matching(df: DataFrame, include: Sequence[str] = ("*",),
                    exclude: Sequence[str] = (), dtype: str | None = None,
                    span: tuple[str, str] | None = None) -> DataFrame:
    """Columns chosen by name patterns, type, or a first:last span of the schema."""
    names = df.columns
    if span:
        first, last = names.index(span[0]), names.index(span[1])
        names = names[first:last + 1]
    types = dict(df.dtypes)
    chosen = [
        n for n in names
        if any(fnmatch.fnmatchcase(n, p) for p in include)
        and not any(fnmatch.fnmatchcase(n, p) for p in exclude)
        and (dtype is None or types[n] == dtype)
    ]
    return df.select(*chosen)


def deidentify(df: DataFrame, identifiers: Sequence[str]) -> DataFrame:
    """Drop identifying columns once they are no longer needed for linkage."""
    return df.drop(*identifiers)


def mask_ineligible(df: DataFrame, columns: Sequence[str], ineligible: Column) -> DataFrame:
    """Take rows out of the given measures' denominators by setting them NULL."""
    cond = F.coalesce(ineligible, F.lit(False))
    return df.withColumns({c: F.when(cond, F.lit(None)).otherwise(F.col(c)) for c in columns})


def override_where(column: str, rules: Sequence[tuple[Column, object]]) -> Column:
    """Overwrite a column by conditions on others; the last matching rule wins.

    A condition that is NULL assigns nothing, like a missing match.
    """
    out = F.col(column)
    for cond, value in rules:
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(value)).otherwise(out)
    return out


def categorical_levels(column: str, levels: Sequence[str]) -> tuple[Column, Column]:
    """A category with a declared domain and order.

    Returns ``(value, position)``: the value where it is one of ``levels``
    (others become NULL) and its 1-based position for sorting; the first
    level is the reference.
    """
    arr = F.array(*[F.lit(v) for v in levels])
    value = F.when(F.col(column).isin(list(levels)), F.col(column))
    position = F.when(value.isNotNull(), F.array_position(arr, F.col(column)).cast("int"))
    return value, position
