"""Normalisation of usernames and full names for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactweave.functions.text import lower_case


def name_key(username: Column | str) -> Column:
    """Return the case-insensitive join key for a username. Only Unicode lowercasing is applied."""
    return lower_case(username)


def cleaned_name(username: Column | str) -> Column:
    """Trim spaces and tabs from a username, strip a leading ``@``, then lowercase it and normalise it to NFC."""
    stripped = F.regexp_replace(F.btrim(username, F.lit(" \t")), "^@", "")
    return _normalize_nfc(name_key(stripped))


def normalize_text(text: Column | str) -> Column:
    """Collapse whitespace, trim and lowercase free text; return null if the result is empty."""
    return F.nullif(lower_case(F.trim(F.regexp_replace(text, r"\s+", " "))), F.lit(""))


def normalize_full_name(full_name: Column | str) -> Column:
    """Normalise a full name, putting the given name first: ``Doe,  JANE`` becomes ``jane doe``."""
    return normalize_text(F.regexp_replace(full_name, r"^([^,]*),(.*)$", "$2 $1"))


def given_name(name: Column | str) -> Column:
    """Return the first word of a ``normalize_full_name`` result, or null if it is an initial."""
    return _null_if_initial(F.substring_index(name, " ", 1))


def family_name(name: Column | str) -> Column:
    """Return the last word of a ``normalize_full_name`` result, or null if it is an initial or the only word."""
    return F.when(
        F.contains(name, F.lit(" ")), _null_if_initial(F.substring_index(name, " ", -1))
    )


def _null_if_initial(word: Column) -> Column:
    return F.when(~word.rlike(r"^.\.?$"), word)


def _normalize_nfc(text: Column) -> Column:
    """Normalise text to Unicode NFC using Spark's bundled ICU library, as there is no built-in function."""
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(text.rlike(r"\P{ASCII}"), normalized).otherwise(text)
