"""Field-name normalisation and the alias rules for contact columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORE_COLUMNS = ["name", "first_name", "last_name", "email", "phone", "dob"]
IDENTITY_COLUMNS = ["name", "first_name", "last_name", "email", "phone"]
KEY_FIELDS = ["name", "email", "phone", "dob"]

# Alias rules, applied in this order; a rename happens only when the target
# is not yet among the file's fields (earlier renames included).
COLUMN_ALIASES = [
    ("fname", "first_name"),
    ("lname", "last_name"),
    ("full_name", "name"),
    ("email_address", "email"),
    ("e_mail", "email"),
    ("phone_number", "phone"),
    ("mobile", "phone"),
    ("date_of_birth", "dob"),
    ("birth_date", "dob"),
]


def normalize_field_name(c: Column | str) -> Column:
    """Lower-case; every char that is not a Unicode letter, digit or '_' becomes '_';
    runs of '_' collapse; outer '_' are stripped.  Idempotent."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(F.lower(col), "[^\\p{L}\\p{Nd}_]", "_")
    s = F.regexp_replace(s, "_+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def resolve_aliases(fields: Column) -> Column:
    """Map an array of a file's normalised field names to their resolved names.

    Returns an array aligned with ``fields``.  The rules are folded in order
    with ``aggregate``, so the expression stays linear in the number of rules.
    """
    rules = F.array(*[F.struct(F.lit(s).alias("src"), F.lit(t).alias("tgt")) for s, t in COLUMN_ALIASES])

    def step(acc, rule):
        present = F.array_contains(acc, rule["src"]) & ~F.array_contains(acc, rule["tgt"])
        renamed = F.transform(acc, lambda f: F.when(f == rule["src"], rule["tgt"]).otherwise(f))
        return F.when(present, renamed).otherwise(acc)

    return F.aggregate(rules, fields, step)


def dedupe_names(names: Column) -> Column:
    """Suffix repeated names with '_2', '_3', ... in order of appearance, passing over suffixed names in use."""
    def unused(taken: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(names) + 1), lambda i: F.concat(name, F.lit("_"), i.cast("string")))
        free = F.filter(numbered, lambda n: ~F.array_contains(taken, n) & ~F.array_contains(names, n))
        return F.when(F.array_contains(taken, name), F.get(free, F.lit(0))).otherwise(name)

    return F.aggregate(names, F.array().cast("array<string>"), lambda taken, name: F.array_append(taken, unused(taken, name)))
