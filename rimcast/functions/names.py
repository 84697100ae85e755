"""Normalize player names for use as join keys across box scores, rosters and injury reports."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace, translate, trim
from pyspark.sql.types import StringType

# ASCII equivalents of letters that have no Unicode decomposition.
ASCII_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "ø": "o",
    "đ": "d",
    "ł": "l",
    "Æ": "AE",
    "Ø": "O",
    "Đ": "D",
    "Ł": "L",
}

# Team pages append this suffix to the names of players on two-way contracts.
TWO_WAY_SUFFIX = r"\s*\(TW\)\s*$"


@arrow_udf(StringType())
def plain_spelling(names: pa.Array) -> pa.Array:
    """Strip precomposed and combining accents, preserving case, whitespace and other scripts.

    Spark has no Unicode normalization, so this uses vectorized Arrow kernels.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_normalize(names, "NFKD"), r"\p{M}", ""
    )
    for letter, replacement in ASCII_REPLACEMENTS.items():
        normalized = pc.replace_substring(normalized, letter, replacement)
    return normalized


@arrow_udf(StringType())
def composed(names: pa.Array) -> pa.Array:
    """Normalize names to Unicode NFC so that precomposed and combining accents compare equal."""
    normalized = [
        name and unicodedata.normalize("NFC", name) for name in names.to_pylist()
    ]
    return pa.array(normalized, pa.string())


def without_two_way_suffix(name: Column) -> Column:
    """Strip the trailing "(TW)" from a roster name."""
    return regexp_replace(name, TWO_WAY_SUFFIX, "")


def loose_spelling(name: Column) -> Column:
    """Trim a name and lowercase its ASCII letters, for detecting typos."""
    return translate(
        trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
