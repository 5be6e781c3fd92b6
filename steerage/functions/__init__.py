"""Column -> Column expressions.  All run inside whole-stage code generation."""

from steerage.functions.text import (
    strip_ws,
    title_extract,
    surname,
    ticket_prefix,
    ticket_stem,
    cabin_deck,
    group_key,
)
from steerage.functions.flags import (
    equals_flag,
    presence_flag,
    family_size,
    is_alone,
    fill_constant,
    cohort_flag,
    nan_to_null,
)
from steerage.functions.bins import bin_labels, FAMILY_BINS, AGE_BINS

__all__ = [
    "strip_ws",
    "title_extract",
    "surname",
    "ticket_prefix",
    "ticket_stem",
    "cabin_deck",
    "group_key",
    "equals_flag",
    "presence_flag",
    "family_size",
    "is_alone",
    "fill_constant",
    "cohort_flag",
    "nan_to_null",
    "bin_labels",
    "FAMILY_BINS",
    "AGE_BINS",
]
