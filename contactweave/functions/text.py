"""General-purpose string expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ELLIPSIS = "..."


def lower_case(text: Column | str) -> Column:
    """Lowercase text with full Unicode case mapping. Spark's plain ``lower`` depends on the executor's locale."""
    column = F.col(text) if isinstance(text, str) else text
    # Unlike collate(), a cast allows a join's null filters to be pushed down to the scan.
    return F.lower(column.cast("string collate UNICODE")).cast("string")


def abbreviate(text: Column | str, width: int) -> Column:
    """Truncate text longer than ``width`` characters to that width, including a trailing ellipsis."""
    truncated = F.concat(F.substring(text, 1, width - len(_ELLIPSIS)), F.lit(_ELLIPSIS))
    return F.coalesce(F.when(F.length(text) > width, truncated), text)


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams, or an empty array for text shorter than three characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def count_shared_trigrams(text: Column | str, other: Column | str) -> Column:
    """Count the distinct character trigrams that two strings have in common."""
    return F.array_size(
        F.filter(trigrams(text), lambda trigram: F.contains(other, trigram))
    )


def deletion_variant_hashes(
    text: Column | str, positions: Column | None = None
) -> Column:
    """Return the distinct hashes of the text and its single-character deletion variants.

    ``positions`` is an array of the 1-based character positions eligible for deletion. Defaults to all positions.
    """

    def hash_variant(position: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(text, position - 1), F.substr(text, position + 1))
        )

    positions = F.sequence(F.lit(1), F.length(text)) if positions is None else positions
    return F.array_distinct(F.transform(F.array_prepend(positions, 0), hash_variant))
