"""Numeric flags and simple derived numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so every later step sees one kind of missing value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def equals_flag(c: Column | str, value) -> Column:
    """1 when the column equals ``value`` exactly, else 0 (NULL gives 0)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def presence_flag(c: Column | str) -> Column:
    """1 when the value is not NULL (an empty string counts as present)."""
    return _col(c).isNotNull().cast("int")


def family_size(sibsp: Column | str, parch: Column | str) -> Column:
    """Siblings and spouses plus parents and children plus one."""
    return (_col(sibsp) + _col(parch) + F.lit(1)).cast("int")


def is_alone(size: Column | str) -> Column:
    """1 when the family size is exactly 1; NULL gives 0."""
    return equals_flag(size, 1)


def fill_constant(c: Column | str, value) -> Column:
    """Replace NULL by a fixed literal; no statistic is computed."""
    return F.coalesce(_col(c), F.lit(value))


def cohort_flag(sex: Column | str, age: Column | str, limit: float = 16.0,
                female: str = "female") -> Column:
    """Women and children: sex exactly ``female``, or age strictly below ``limit``.

    NULL sex is not female and NULL age is not below the limit, so the flag is
    never NULL.
    """
    is_female = _col(sex).eqNullSafe(F.lit(female))
    is_child = F.coalesce(_col(age) < F.lit(limit), F.lit(False))
    return is_female | is_child
