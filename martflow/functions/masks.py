"""Payment-purpose masks as column predicates.

A mask is a SQL LIKE pattern: ``%`` matches any run of characters, newlines
included, ``_`` one character, and every other character itself, case
sensitively.  A backslash in a mask is a literal character, so it is doubled
before Spark sees the pattern (Spark's LIKE uses backslash as its escape).

Masks are configuration, not data: a list of a few dozen patterns read from
the parameter table.  They become literal LIKE predicates, which Catalyst
simplifies (``%abc%`` to a substring test, ``abc%`` to a prefix test) and
compiles into the generated code of the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace trimmed from both ends of a configured mask or list item.
EDGE_WHITESPACE = r"^\s+|\s+$"
BYTE_ORDER_MARK = "\ufeff"


def like_pattern(mask: str) -> str:
    """Spark LIKE pattern for a mask whose backslashes are literal."""
    return mask.replace("\\", "\\\\")


def any_of(conditions: Sequence[Column]) -> Column:
    """OR of conditions as a balanced tree (keeps expression depth logarithmic)."""
    if not conditions:
        return F.lit(False)
    items = list(conditions)
    while len(items) > 1:
        paired = [items[i] | items[i + 1] for i in range(0, len(items) - 1, 2)]
        if len(items) % 2:
            paired.append(items[-1])
        items = paired
    return items[0]


def mask_hits(text: Column, masks: Sequence[str]) -> list[Column]:
    """One LIKE predicate per mask (NULL for NULL text)."""
    return [text.like(like_pattern(m)) for m in masks]


def matches_any_mask(text: Column, masks: Sequence[str]) -> Column:
    """True when ``text`` matches at least one mask; False for NULL text."""
    return F.coalesce(any_of(mask_hits(text, masks)), F.lit(False))


def contains_any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """True when ``text`` contains a keyword as a literal substring (NULL for NULL text)."""
    return any_of([text.contains(k) for k in keywords])


def trimmed(value: Column) -> Column:
    """``value`` without whitespace at either end."""
    return F.regexp_replace(value, EDGE_WHITESPACE, "")
