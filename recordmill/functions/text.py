"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters deleted before storage: U+0000-U+0008, U+000B, U+000C,
# U+000E-U+001F and U+007F.  Tab, newline and carriage return are white space
# and are collapsed instead.
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F]"
# Java's \s with UNICODE_CHARACTER_CLASS is the Unicode White_Space property.
WHITE_SPACE_RUN = "(?U)\\s+"
OUTER_WHITE_SPACE = "(?U)^\\s+|\\s+$"

MAX_VALUE_LENGTH = 10000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Delete control characters, collapse white space runs to one space, trim.

    NULL becomes ''.  Idempotent.
    """
    no_ctrl = F.regexp_replace(F.coalesce(_col(c), F.lit("")), CONTROL_CHARS, "")
    return F.trim(F.regexp_replace(no_ctrl, WHITE_SPACE_RUN, " "))


def strip_white_space(c: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(_col(c), OUTER_WHITE_SPACE, "")


def cap_length(c: Column | str, max_length: int = MAX_VALUE_LENGTH) -> Column:
    """Keep the first ``max_length`` characters, then strip white space.

    Truncation happens first, so trailing spaces past the cap never count.
    NULL becomes ''.
    """
    return strip_white_space(F.substring(F.coalesce(_col(c), F.lit("")), 1, max_length))


def normalize_identity(c: Column | str) -> Column:
    """Lower-case and remove leading and trailing U+0020 spaces (only those)."""
    return F.trim(F.lower(_col(c)))


def is_blank(text: Column) -> Column:
    """Whether a text holds nothing but Unicode white space."""
    return F.regexp_replace(text, "(?U)\\s+", "") == F.lit("")
