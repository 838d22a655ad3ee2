"""Column expressions for cleaning and normalizing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    reflect,
    regexp_replace,
    trim,
    when,
)

from claimhouse.schema import IDENTIFIER_PLACEHOLDERS

# The silver layer treats anything other than ASCII letters, digits and spaces as a special character.
SPECIAL_CHARACTER = "[^a-zA-Z0-9 ]"


def has_text(col_name: str) -> Column:
    """Return a predicate matching rows where the column is neither null nor empty."""
    return col(col_name) != ""


def nullify_placeholder(col_name: str) -> Column:
    """Replace placeholder identifiers with null to prevent false matches."""
    return when(~col(col_name).isin(*IDENTIFIER_PLACEHOLDERS), col(col_name))


def replace_special_characters(col_name: str) -> Column:
    """Cast the column to string and replace each special character with a space."""
    return regexp_replace(col(col_name).cast("string"), SPECIAL_CHARACTER, " ")


def normalize_category(col_name: str) -> Column:
    """Trim and lowercase a category, returning ``unknown`` if it is null or blank."""
    return coalesce(nullif(lower(trim(col_name)), lit("")), lit("unknown"))


def normalize_name(col_name: str) -> Column:
    """Normalize a name's Unicode form, case, punctuation and whitespace for matching.

    Spark has no NFKC function, so this calls its bundled ICU library directly.
    """
    nfkc_text = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), col(col_name), lit(True)
    )
    match_key = trim(regexp_replace(lower(nfkc_text), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return when(col(col_name).isNotNull(), match_key)
