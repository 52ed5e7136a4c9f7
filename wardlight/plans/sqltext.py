"""Small text helpers shared by the reference SQL constants (DuckDB dialect)."""


def pct(n: str, d: str, digits: int = 1) -> str:
    """SQL for ``100 n / d`` rounded half to even from integer arithmetic."""
    scale = 10 ** digits
    num = f"(CAST({n} AS BIGINT) * {100 * scale})"
    den = f"CAST({d} AS BIGINT)"
    q = f"({num} // {den})"
    r = f"({num} % {den})"
    up = f"(2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1))"
    rounded = f"({q} + CASE WHEN {up} THEN 1 ELSE 0 END)"
    if digits == 0:
        return f"CASE WHEN {den} > 0 THEN CAST({rounded} AS INTEGER) END"
    return f"CASE WHEN {den} > 0 THEN CAST({rounded} AS DOUBLE) / {scale} END"


WEEKDAY_VALUES = ("SELECT * FROM (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), "
                  "('Thursday'), ('Friday'), ('Saturday'), ('Sunday')) t(weekday)")
