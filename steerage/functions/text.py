"""Text features of names, tickets and cabins.

Java regular expressions run inside the JVM; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII space and controls,
# the information separators 0x1C-0x1F, NEL, and every Unicode separator.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_STRIP = rf"^{_WS}+|{_WS}+\z"

# A title is the text after a comma and before the next period.
_TITLE = r",\s*([^.]+)\."
# Any decimal digit, ASCII or not.
_DIGIT = r"\p{Nd}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (Unicode included) from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP, "")


def title_extract(name: Column | str) -> Column:
    """Honorific between the first usable comma and the next period, trimmed.

    NULL when the name has no such comma or the trimmed text is empty.
    'Aa, B, Mr. C' gives 'B, Mr'; case and inner spaces are kept.
    """
    raw = F.regexp_extract(_col(name), _TITLE, 1)
    return F.nullif(strip_ws(raw), F.lit(""))


def surname(name: Column | str) -> Column:
    """Text before the first comma (the whole name when there is none), trimmed."""
    return strip_ws(F.substring_index(_col(name), ",", 1))


def ticket_prefix(ticket: Column | str) -> Column:
    """Ticket with every digit removed, then trimmed: 'A/5. 1234' gives 'A/.'."""
    return strip_ws(F.regexp_replace(_col(ticket), _DIGIT, ""))


def ticket_stem(ticket: Column | str) -> Column:
    """Trailing digit run without its last digit; '' when there is none.

    Consecutive tickets of one family ('...120', '...121') share a stem.
    """
    return F.regexp_extract(
        F.coalesce(_col(ticket), F.lit("")), rf"({_DIGIT}*){_DIGIT}\z", 1
    )


def cabin_deck(cabin: Column | str, default: str = "U") -> Column:
    """First character of the cabin; ``default`` when it is NULL or empty."""
    c = _col(cabin)
    return F.coalesce(F.nullif(F.substring(c, 1, 1), F.lit("")), F.lit(default))


def group_key(surname_col: Column | str, pclass: Column | str, stem: Column | str) -> Column:
    """Travel-group key ``surname-class-stem``; NULL when any part is NULL."""
    return F.concat(
        _col(surname_col),
        F.lit("-"),
        _col(pclass).cast("string"),
        F.lit("-"),
        _col(stem),
    )
