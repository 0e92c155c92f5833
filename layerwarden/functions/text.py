"""Text helpers for the checks: byte-exact, with ASCII-only case rules and no implicit trimming."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType

REPLACEMENT_CHARACTER = "�"

# Uppercase Cyrillic letters and their visually identical Latin counterparts.
CYRILLIC_HOMOGLYPHS = "АВЕКМНОРСТХ"
LATIN_HOMOGLYPHS = "ABEKMHOPCTX"

# The symbol that replaces a run of each character class in ``text_shape``. Non-ASCII must come
# last, or its symbol would be matched as an uppercase letter.
SHAPE_SYMBOLS = {"[0-9]+": "9", "[A-Z]+": "A", "[a-z]+": "a", r"[^\x00-\x7F]+": "U"}


def is_text_type(data_type: DataType) -> bool:
    """Return whether the type is string or binary, which stores text that may be malformed."""
    return isinstance(data_type, (StringType, BinaryType))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def matches_pattern(text: Column, pattern: str) -> Column:
    """Apply a case-insensitive SQL LIKE. ASCII patterns use ASCII case folding, which avoids the
    seconds that Spark takes to load its Unicode case tables."""
    return (
        ascii_lower(text).like(pattern.lower())
        if pattern.isascii()
        else text.ilike(pattern)
    )


def normalize_homoglyphs(text: Column) -> Column:
    """Normalize a code: trim it, uppercase ASCII letters and map Cyrillic homoglyphs to Latin."""
    return F.translate(
        F.trim(text),
        ascii_lowercase + CYRILLIC_HOMOGLYPHS,
        ascii_uppercase + LATIN_HOMOGLYPHS,
    )


def text_shape(text: Column) -> Column:
    """Return the format mask of a value, e.g. 'A-9' for 'TX-0042'."""
    for pattern, symbol in SHAPE_SYMBOLS.items():
        text = F.regexp_replace(text, pattern, symbol)
    return text


def is_malformed(value: Column) -> Column:
    """Return whether a string or binary value is invalid UTF-8, or null for null input."""
    return ~F.is_valid_utf8(value.cast("string"))


def repair_utf8(value: Column) -> Column:
    """Replace each run of invalid UTF-8 with a single U+FFFD, leaving valid strings unchanged."""
    text = value.cast("string")
    repaired = F.regexp_replace(
        F.make_valid_utf8(text), f"{REPLACEMENT_CHARACTER}+", REPLACEMENT_CHARACTER
    )
    return F.when(is_malformed(text), repaired).otherwise(text)


def decode_code_page(value: Column, code_page: str) -> Column:
    """Decode bytes in an ASCII-compatible single-byte code page, given by its Python codec name.

    Spark supports few charsets, so the bytes are decoded as Latin-1, which maps each byte to one
    character, and then translated to the code page's characters.
    """
    non_ascii_bytes = bytes(range(0x80, 0x100))
    return F.translate(
        F.decode(value.cast("binary"), "ISO-8859-1"),
        non_ascii_bytes.decode("latin-1"),
        non_ascii_bytes.decode(code_page, errors="replace"),
    )
