"""Cleaning rules for keys, codes and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"


def normalize_key(text: Column | str) -> Column:
    """Normalize a string key for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def normalize_key_sql(expression: str) -> str:
    """Return the SQL equivalent of ``normalize_key`` for use in view definitions."""
    return f"lower(rtrim({expression}))"


def _map_code_to_label(code: Column | str, labels: Mapping[str, str]) -> Column:
    entries = [
        F.lit(part) for key, label in labels.items() for part in (key.lower(), label)
    ]
    return F.try_element_at(F.create_map(*entries), F.lower(F.trim(code)))


def decode(
    code: Column | str, labels: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map a code to its label, ignoring case and padding. Unknown or null codes get ``default``."""
    return F.coalesce(_map_code_to_label(code, labels), F.lit(default))


def standardize(
    text: Column, synonyms: Mapping[str, str], blank_label: str = UNKNOWN
) -> Column:
    """Replace known synonyms and blanks. Other values pass through untrimmed."""
    return F.coalesce(
        _map_code_to_label(text, synonyms),
        F.when(F.trim(text) != "", text),
        F.lit(blank_label),
    )


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove a case-insensitive ``prefix`` and trim the rest. Other values are unchanged."""
    has_prefix = F.lower(F.substring(text, 1, len(prefix))) == prefix.lower()
    return F.when(has_prefix, F.trim(F.substr(text, F.lit(len(prefix) + 1)))).otherwise(
        text
    )


def remove_separator(text: Column | str, separator: str) -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(text, F.lit(separator), F.lit(""))


def is_padded(text: Column) -> Column:
    """Check for leading or trailing spaces. Tabs and non-breaking spaces don't count."""
    return text.startswith(" ") | text.endswith(" ")


def padded_side(text: Column) -> Column:
    """Classify space padding as ``leading``, ``trailing`` or ``both``, or null if unpadded."""
    leading = text.startswith(" ")
    trailing = text.endswith(" ")
    return (
        F.when(leading & trailing, "both")
        .when(leading, "leading")
        .when(trailing, "trailing")
    )


def strip_trailing_char(text: Column, character: str) -> Column:
    """Remove a single trailing ``character``, if present."""
    return F.when(text.endswith(character), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
