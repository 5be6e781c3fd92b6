"""One-hot encoding with declared or fitted vocabularies, and layout alignment."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def level_name(prefix: str, level) -> str:
    """Column name of one level: lower-case, non-alphanumerics as ``_``."""
    text = re.sub(r"[^0-9a-zA-Z]+", "_", str(level)).strip("_").lower()
    return f"{prefix}_{text}"


def one_hot_columns(c: Column | str, prefix: str, levels: Sequence, drop_first: bool = True
                    ) -> list[Column]:
    """0/1 columns, one per level (the first dropped); NULL and unknown values give 0."""
    x = F.col(c) if isinstance(c, str) else c
    use = list(levels)[1:] if drop_first else list(levels)
    return [x.eqNullSafe(F.lit(lv)).cast("int").alias(level_name(prefix, lv)) for lv in use]


def one_hot(df: DataFrame, specs: Sequence[tuple[str, str, Sequence]], drop_first: bool = True,
            keep: bool = False) -> DataFrame:
    """Replace each ``(column, prefix, levels)`` by its one-hot columns."""
    added = []
    for col, prefix, levels in specs:
        added += one_hot_columns(col, prefix, levels, drop_first)
    base = [c for c in df.columns if keep or c not in {s[0] for s in specs}]
    return df.select(*base, *added)


@dataclass(frozen=True)
class Vocabulary:
    """Levels of categorical columns, sorted, as learned from a table."""

    levels: dict[str, tuple]

    def specs(self, prefixes: dict[str, str] | None = None) -> list[tuple[str, str, tuple]]:
        prefixes = prefixes or {}
        return [(c, prefixes.get(c, c), lv) for c, lv in self.levels.items()]

    def columns(self, prefixes: dict[str, str] | None = None, drop_first: bool = True
                ) -> list[str]:
        names = []
        for _, prefix, lv in self.specs(prefixes):
            use = lv[1:] if drop_first else lv
            names += [level_name(prefix, x) for x in use]
        return names


def fit_vocabulary(df: DataFrame, cols: Sequence[str]) -> Vocabulary:
    """Distinct non-NULL values of each column, sorted, in one aggregate.

    ``collect_set`` merges map-side, so only the distinct values travel.  The driver gets as
    many values as the encoded table will have columns.
    """
    row = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return Vocabulary({c: tuple(row[c]) for c in cols})


def select_features(df: DataFrame, base: Sequence[str], prefixes: Sequence[str] = (),
                    keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, the ``base`` columns, then every column starting with a prefix.

    Prefixed columns follow their order in ``df``, as one-hot columns are laid out.
    """
    chosen = list(base)
    chosen += [c for c in df.columns
               if c not in chosen and any(c.startswith(p) for p in prefixes)]
    return df.select(*keep, *chosen)


def align_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                  fill=0) -> DataFrame:
    """Force a layout: absent columns become ``fill``, extras go, order follows ``columns``."""
    have = set(df.columns)
    out = [F.col(k) for k in keep]
    for c in columns:
        out.append(F.col(c) if c in have else F.lit(fill).cast("int").alias(c))
    return df.select(*out)
