"""Column cleansing rules for application snapshots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that snapshot files append to a direction for long-term projects
# (" — долгосрочный проект", with an em dash, U+2014), and the phrase that flags
# such a project wherever it appears.
LONG_TERM_MARKER = " — долгосрочный проект"
LONG_TERM_PHRASE = "долгосрочный проект"

# Runs of ASCII white space: space, tab, newline, CR, form feed, vertical tab.
_ASCII_SPACE_RUN = r"[ \t\n\r\f\x0B]+"

# White space stripped around identifiers: everything Python's str.strip()
# removes (the Unicode White_Space set plus the four ASCII separators
# U+001C..U+001F).
_UNICODE_SPACE = (
    r"[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_SPACE = rf"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$"

# Longest identifier that is worth a registry lookup.
MAX_IDENTIFIER_LENGTH = 300


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_direction(c: Column | str, marker: str = LONG_TERM_MARKER) -> Column:
    """Remove every long-term marker, then collapse white space runs, then trim."""
    removed = F.replace(_col(c), F.lit(marker), F.lit(""))
    return F.trim(F.regexp_replace(removed, _ASCII_SPACE_RUN, " "))


def flag_long_term(c: Column | str, phrase: str = LONG_TERM_PHRASE) -> Column:
    """True when the uncleaned direction contains the phrase; NULL stays NULL."""
    return _col(c).contains(phrase)


def split_amount(
    amount: Column | str, winner: Column | str, previous: Column | str
) -> tuple[Column, Column]:
    """Split the single snapshot amount into (requested, granted).

    Winners report the granted amount; their requested amount is the value
    carried forward from history (``previous``).  Everyone else reports the
    requested amount and has nothing granted.
    """
    won = _col(winner) == F.lit(True)
    requested = F.when(won, _col(previous)).otherwise(_col(amount))
    granted = F.when(won, _col(amount))
    return requested, granted


def strip_identifier(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (as Python's strip)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_identifier(c: Column | str, max_len: int = MAX_IDENTIFIER_LENGTH) -> Column:
    """Stripped identifier, or NULL when that leaves '' or is over ``max_len``."""
    s = strip_identifier(c)
    return F.when((s != "") & (F.length(s) <= max_len), s)
