"""Validation and decoding of binary columns in the database's four charsets.

Spark decodes neither Windows-1252 nor code page 850 by default. Both are single-byte encodings,
so bytes are decoded as ISO-8859-1 and the characters that differ are translated. Translation is
slow, so it is applied only to values that contain such a character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstock.vocabulary import CHARSETS

# Python's codec for each single-byte charset.
_CODECS = {"WIN1252": "cp1252", "ISO8859_1": "latin-1", "DOS850": "cp850"}


def charsets_to_try(preferred: str | None = None) -> list[str]:
    """Return the supported charsets in default order, with ``preferred`` first if given."""
    if preferred not in (None, *CHARSETS):
        raise ValueError(f"the charset must be one of {', '.join(CHARSETS)}")
    return sorted(CHARSETS, key=lambda charset: charset != preferred)


def _build_translation_map(charset: str) -> dict[str, str]:
    """Map each byte's ISO-8859-1 character to its ``charset`` character, or '' if unassigned."""
    return {
        chr(byte): bytes([byte]).decode(_CODECS[charset], "ignore")
        for byte in range(256)
    }


def is_ascii(column: str) -> Column:
    """Check whether a string or binary value is ASCII, which all the charsets decode alike."""
    text = F.col(column).cast("string")
    return F.is_valid_utf8(text) & (F.length(text) == F.octet_length(text))


def is_valid_in(column: str, charset: str) -> Column:
    """Check whether binary values can be decoded with ``charset``. Nulls count as valid."""
    if charset not in _CODECS:
        return F.expr(f"is_valid_utf8(cast(`{column}` as string)) is not false")
    unassigned_bytes = [
        ord(byte)
        for byte, character in _build_translation_map(charset).items()
        if not character
    ]
    if not unassigned_bytes:
        return F.lit(True)
    has_unassigned = " or ".join(
        f"contains(`{column}`, x'{byte:02x}')" for byte in unassigned_bytes
    )
    return F.expr(f"({has_unassigned}) is not true")


def decode_as(column: str, charset: str) -> Column:
    """Decode binary values to strings. The values must be valid in ``charset``."""
    if charset not in _CODECS:
        return F.col(column).cast("string")
    text = F.decode(column, "ISO-8859-1")
    replacements = {
        old: new
        for old, new in _build_translation_map(charset).items()
        if new not in ("", old)
    }
    if replacements:
        pattern = "".join(rf"\x{ord(old):02x}" for old in replacements)
        translated = F.translate(
            text, "".join(replacements), "".join(replacements.values())
        )
        text = F.when(text.rlike(f"[{pattern}]"), translated).otherwise(text)
    return F.when(is_ascii(column), F.col(column).cast("string")).otherwise(text)
