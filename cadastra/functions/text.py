"""String rules of the registry as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Language codes of the multilingual labels, in the position order of their
# '::::'-joined segments; the first is the default language.
LANGUAGES = ("en-US", "it-IT", "ru-RU")
LABEL_SEPARATOR = "::::"


def localized(col: Column | str, position: int) -> Column:
    """The segment of a multilingual label for the language at ``position`` (1-based).

    An empty or missing segment falls back to the default language's, and an
    empty default falls back to the whole text.  Null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, LABEL_SEPARATOR, -1)
    seg = F.try_element_at(parts, F.lit(position))
    default = F.try_element_at(parts, F.lit(1))
    return F.coalesce(F.nullif(seg, F.lit("")), F.nullif(default, F.lit("")), c)


def name_tokens(col: Column | str) -> Column:
    """Lower-cased text split on every character outside a-z and 0-9, empties dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(F.lower(c), "[^a-z0-9]", -1), lambda t: t != "")


def tokens_match(tokens: Column, text: Column) -> Column:
    """The registry's name matcher: at least one token, each a substring of the
    lower-cased text.  A null text never matches."""
    low = F.lower(text)
    return (text.isNotNull() & (F.size(tokens) > 0)
            & F.forall(tokens, lambda t: F.instr(low, t) > 0))


def valid_title_name(first: Column | str, last: Column | str) -> Column:
    """Title-number form: the first part starts with upper-case N and the last
    part is ASCII digits only.  Null parts are invalid."""
    f = F.col(first) if isinstance(first, str) else first
    la = F.col(last) if isinstance(last, str) else last
    return F.coalesce(f.startswith("N") & la.rlike(r"\A[0-9]+\z"), F.lit(False))


def valid_parcel_name(first: Column | str, last: Column | str) -> Column:
    """Lot and plan form: first part digits, optionally after 'Lot '; last part
    'DP ' or 'SP ' then digits and spaces with at least one digit."""
    f = F.col(first) if isinstance(first, str) else first
    la = F.col(last) if isinstance(last, str) else last
    return F.coalesce(
        f.rlike(r"\A(Lot )?[0-9]+\z") & la.rlike(r"\A(DP|SP) [0-9 ]*[0-9][0-9 ]*\z"),
        F.lit(False))


def joined_sorted(col: Column, sep: str) -> Column:
    """Distinct non-null strings of an array, sorted, joined by ``sep``; null when empty."""
    arr = F.array_sort(F.array_distinct(F.filter(col, lambda x: x.isNotNull())))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))
