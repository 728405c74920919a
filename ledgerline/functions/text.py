"""Column functions for cleaning free text keyed by people.

White space here means every character Python's ``str.isspace`` accepts: the
Unicode White_Space set (tab, no-break space, ideographic space, ...) plus the
four ASCII separators U+001C to U+001F, which Java's Unicode ``\\s`` leaves out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character, as a Java regular-expression class.
WS_CHAR = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS_CHAR + "+"
_WS_EDGES = r"(?U)^" + WS_CHAR + "+|" + WS_CHAR + "+$"
_WS_DOUBLE = r"(?U)" + WS_CHAR + "{2,}"
# Telling that a text is plain takes a fraction of the time that Unicode white space does, and most texts
# are. Only others can hold white space besides single spaces, or any white space at all.
_UNEVEN = r"[^ -~]|  "
_UNPRINTED = r"[^!-~]"

# A letter, digit or underscore: what may not touch a whole-word keyword.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def normalize_text(c: Column) -> Column:
    """Collapse each white-space run to one space and strip both ends; NULL stays NULL."""
    return F.trim(F.when(c.rlike(_UNEVEN), F.regexp_replace(c, WS_RUN, " ")).otherwise(c))


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends only, keeping inner runs as they are."""
    return F.when(c.rlike(_UNPRINTED), F.regexp_replace(c, _WS_EDGES, "")).otherwise(c)


def has_ws_run(c: Column) -> Column:
    """True where the text holds two or more consecutive white-space characters."""
    return c.rlike(_WS_DOUBLE)


def upper_norm(c: Column) -> Column:
    """Normalized and upper-cased: the form codes and descriptions are compared in."""
    return F.upper(normalize_text(c))


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def whole_word_pattern(keywords: list[str]) -> str:
    """A Java regex matching any keyword not directly touched by a letter, digit or ``_``."""
    alternation = "|".join(_escape_regex(k) for k in sorted(set(keywords)))
    return f"(?U)(?<!{_WORD_CHAR})(?:{alternation})(?!{_WORD_CHAR})"
