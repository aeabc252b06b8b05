"""Column expressions for names typed by people.

All of these are built-in Spark expressions (JVM side, inside whole-stage
codegen); no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace stripped around names: tab, line feed, vertical tab, form
# feed, carriage return, the four information separators U+001C-U+001F, space,
# next line U+0085, no-break space U+00A0, ogham space U+1680, the spaces
# U+2000-U+200A, line and paragraph separators U+2028-U+2029, narrow no-break
# space U+202F, medium mathematical space U+205F and ideographic space U+3000.
WHITESPACE_CLASS = (
    "[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding Unicode whitespace; null stays null."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def strip_or_empty(c: Column) -> Column:
    """Trimmed text with null read as the empty string."""
    return F.coalesce(strip_ws(c), F.lit(""))


def match_key(artist: Column, track: Column) -> Column:
    """The identity of a saved or recommended track: the trimmed pair,
    lower-cased, as one struct so it can be compared and joined on."""
    return F.struct(F.lower(strip_or_empty(artist)).alias("k_artist"),
                    F.lower(strip_or_empty(track)).alias("k_track"))


def slug(c: Column) -> Column:
    """Identifier-safe form of a segment name.

    Lower-cases the trimmed text, turns every character that is not a letter
    or digit into '_', collapses runs of '_', strips '_' at both ends and
    falls back to 'group' for an empty result.
    """
    s = F.regexp_replace(F.lower(strip_ws(c)), "[^\\p{L}\\p{N}]", "_")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.when(s == "", F.lit("group")).otherwise(s)
