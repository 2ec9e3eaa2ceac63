"""Case and spelling normalization for names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules, regardless of the executor locale.

    Under the default collation, ``lower`` follows the JVM's locale for non-ASCII text, so a Turkish
    locale would produce a dotless i in such names.
    """
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_spelling(text: Column) -> Column:
    """Lowercase a name and remove spaces and hyphens so that spelling variants match."""
    return F.translate(lower_case(text), " -", "")


def normalized_name_key(text: Column) -> Column:
    """Return a comparison key that ignores case, whitespace and Unicode normalization form."""
    return F.collate(F.regexp_replace(text, r"(?U)\s+", ""), "UNICODE_CI")
