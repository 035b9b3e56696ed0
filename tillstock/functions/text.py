"""Normalisation of codes, names and keys entered by ERP users."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstock.vocabulary import NO_SELLER, PLACEHOLDER

# Most keys start with a visible ASCII character, so the range check short-circuits the regex.
_IS_BLANK = r"({0} is null or {0} not between '!' and '~' and {0} not rlike r'(?U)\S')"


def code_text(column: str) -> Column:
    """Normalise a code for comparison: upper-case it and trim spaces, but not tabs."""
    return F.expr(f"upper(trim({column}))")


def seller_label(column: str) -> Column:
    """Trim the seller name, falling back to ``NO_SELLER`` if it is null or empty."""
    return F.expr(f"coalesce(nullif(trim({column}), ''), '{NO_SELLER}')")


def reason_text(column: str) -> Column:
    """Upper-case free text for keyword matching, keeping accents and treating null as empty."""
    return F.expr(f"upper(coalesce({column}, ''))")


def reason_contains(column: str, *keywords: str) -> Column:
    """Check whether a column normalised by :func:`reason_text` contains any of the keywords."""
    return F.expr(
        " or ".join(f"contains({column}, '{keyword}')" for keyword in keywords)
    )


def is_blank(column: str) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace."""
    return F.expr(_IS_BLANK.format(column))


def variant_key(variant_column: str, product_column: str) -> Column:
    """Return the variant code unchanged, or a per-product placeholder if it is blank."""
    placeholder = f"concat(coalesce({product_column}, ''), '{PLACEHOLDER}')"
    return F.expr(
        f"if({_IS_BLANK.format(variant_column)}, {placeholder}, {variant_column})"
    )


def add_text_guard(column: str) -> Column:
    """Prefix text with an apostrophe so spreadsheets do not parse ``3-6`` as a date."""
    return F.concat(F.lit("'"), column)


def strip_text_guard(column: str) -> Column:
    """Strip all leading apostrophes."""
    return F.ltrim(column, F.lit("'"))
