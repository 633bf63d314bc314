"""String trimming and normalization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayrank.functions.sql import literal_map

# All Unicode whitespace characters; U+3000 is the highest. Spark's trim only removes ASCII spaces by default.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def canonical_spelling(
    text: Column | str, canonical_values: Iterable[str], default: str | None = None
) -> Column:
    """Return the canonical value that matches the text case-insensitively, or ``default`` if none does."""
    lookup = literal_map({value.lower(): value for value in canonical_values}, "string")
    return F.coalesce(F.try_element_at(lookup, F.lower(text)), F.lit(default))
