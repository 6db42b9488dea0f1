"""The canonical identity key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .names import KEY_FIELDS

KEY_SEPARATOR = "||"
NO_KEY_TEXT = "no_key"


def key_text(fields: Column, values: Column) -> Column:
    """Text hashed into the key.

    ``fields`` is the array of key fields the record's file has (any order);
    ``values`` a map from field name to value.  Present fields keep their slot
    in the fixed order name, email, phone, dob, with '' for a missing value.
    """
    ordered = F.filter(F.array(*[F.lit(f) for f in KEY_FIELDS]), lambda f: F.array_contains(fields, f))
    joined = F.array_join(F.transform(ordered, lambda f: F.coalesce(F.try_element_at(values, f), F.lit(""))), KEY_SEPARATOR)
    return F.when(F.size(ordered) == 0, F.lit(NO_KEY_TEXT)).otherwise(joined)


def key_field_list(fields: Column) -> Column:
    """Comma-joined names of the key fields used, in hashing order."""
    ordered = F.filter(F.array(*[F.lit(f) for f in KEY_FIELDS]), lambda f: F.array_contains(fields, f))
    return F.array_join(ordered, ",")


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(text, 256)
