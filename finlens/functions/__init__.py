"""Shared column expressions, as Columns and as SQL text."""

from finlens.functions.exprs import (
    band,
    col_of,
    dbl,
    dbl_sql,
    first_present,
    nz,
    nz_sql,
    ratio,
    ratio_sql,
    rnd,
    rnd_bounded,
    rnd_sql,
    status_light,
)

__all__ = [
    "band", "col_of", "dbl", "dbl_sql", "first_present", "nz", "nz_sql", "ratio", "ratio_sql", "rnd", "rnd_bounded",
    "rnd_sql", "status_light",
]
