"""Column expressions shared by the operators.

Conventions used throughout the library:

- Money stays DECIMAL while it is added or subtracted, so sums are exact.
- Ratios are taken in doubles; a zero or null divisor gives NULL (``ratio``),
  never an error under ANSI mode and never infinity.
- ``rnd`` rounds half away from zero, as financial reports do.
- Bands are tested in order and NULL falls through to the last label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col_of(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(c: ColumnOrName) -> Column:
    """Cast to double."""
    return col_of(c).cast("double")


def nz(c: ColumnOrName, zero: object = 0) -> Column:
    """NULL counts as zero."""
    return F.coalesce(col_of(c), F.lit(zero))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den in doubles, NULL when den is zero or NULL."""
    return F.try_divide(dbl(num), dbl(den))


def rnd(c: ColumnOrName, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, returning a double.

    The value is first taken to 12 decimals, so a tie that binary doubles
    cannot represent exactly (a mean of 10.09, 10.10 and 10.095 is stored as
    10.094999...) still rounds away from zero. Values too large for that
    decimal, and NaN or infinity, are rounded as doubles.
    """
    x = dbl(c)
    return F.coalesce(F.round(x.try_cast("decimal(38,12)"), places).cast("double"), F.round(x, places))


def rnd_bounded(c: ColumnOrName, places: int) -> Column:
    """``rnd`` for values known to be below 1e26 in magnitude (money from DECIMAL(20,4) inputs).

    Uses its argument once, so nesting it (as a loan schedule's steps do)
    keeps the expression small.
    """
    return F.round(dbl(c).cast("decimal(38,12)"), places).cast("double")


def first_present(*cols: ColumnOrName) -> Column:
    return F.coalesce(*[col_of(c) for c in cols])


def band(value: ColumnOrName, rules: Sequence[tuple[str, float, str]], otherwise: str) -> Column:
    """Label ``value`` by the first matching ``(op, limit, label)`` rule.

    ``op`` is one of ``<``, ``<=``, ``>``, ``>=``. NULL matches no rule and
    gets ``otherwise``.
    """
    v = col_of(value)
    ops = {
        "<": lambda x, y: x < y,
        "<=": lambda x, y: x <= y,
        ">": lambda x, y: x > y,
        ">=": lambda x, y: x >= y,
    }
    expr = None
    for op, limit, label in rules:
        test = ops[op](v, F.lit(limit))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def status_light(value: ColumnOrName, green: float, amber: float, higher_is_better: bool = True) -> Column:
    """GREEN / AMBER / RED traffic light; a NULL metric is RED."""
    op = ">=" if higher_is_better else "<="
    return band(value, [(op, green, "GREEN"), (op, amber, "AMBER")], "RED")


# --------------------------------------------------------------------------
# The same helpers as SQL text, for projections with many columns: a whole
# ``selectExpr`` is one call into the JVM instead of one per function.


def dbl_sql(expr: str) -> str:
    return f"CAST(({expr}) AS DOUBLE)"


def nz_sql(expr: str) -> str:
    """NULL counts as zero (keeps the input's type)."""
    return f"coalesce({expr}, 0)"


def ratio_sql(num: str, den: str) -> str:
    """num / den in doubles, NULL when den is zero or NULL (as ``ratio``)."""
    return f"try_divide({dbl_sql(num)}, {dbl_sql(den)})"


def rnd_sql(expr: str, places: int) -> str:
    """Round half away from zero on the value taken to 12 decimals (as ``rnd``)."""
    x = dbl_sql(expr)
    return (f"coalesce(CAST(round(try_cast({x} AS DECIMAL(38,12)), {places}) AS DOUBLE), "
            f"round({x}, {places}))")
