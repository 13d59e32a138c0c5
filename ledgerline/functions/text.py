"""String helpers shared by the staging models and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-width split point after every character that is neither a letter nor a
# digit, so each piece starts a new word.
_WORD_BREAK = r"(?<=[^\p{L}\p{N}])"


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, a NULL part counting as empty."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def title_case(s: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest, keeping every other character (spaces included).

    Spark's ``initcap`` only starts words after white space, so 'mary-jane'
    would stay 'Mary-jane'. Splitting after each non-alphanumeric character
    first makes hyphens and apostrophes word breaks too.
    """
    pieces = F.split(s, _WORD_BREAK, -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalise_label(s: Column) -> Column:
    """Trimmed, lower-cased label, so ' Settled' and 'settled' compare equal."""
    return F.lower(F.trim(s))


def method_label(s: Column) -> Column:
    """Payment method as a token: trimmed, lower-cased, inner spaces as '_',
    'unknown' when missing ('Mobile Money' -> 'mobile_money')."""
    return F.coalesce(F.regexp_replace(normalise_label(s), " ", "_"), F.lit("unknown"))
