"""Column expressions for text handling that follow Python string rules.

Spark's ``trim`` removes only ASCII spaces; exported documents also carry
tabs, no-break spaces and other Unicode white space, so trimming here uses a
regular expression over the full white-space set of Python's ``str.strip``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, as a Java regex class.
WHITESPACE = r"[\s\x1c-\x1f\x85\xa0  -     　]"

_DIGITS = r"\p{Nd}(?:_?\p{Nd})*"
# Text that Python's float() accepts: signed decimals with optional exponent,
# digits of any script, and nan / inf / infinity. Matched on lower-cased text.
NUMERIC_TEXT = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?$"
    r"|^[+-]?(?:nan|inf|infinity)$"
)


# The same characters as a plain set, for btrim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def utrim(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (no regular expression)."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def lit_map(mapping: dict[str, str]) -> Column:
    """A literal MapType column built from a Python dict."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup(mapping: dict[str, str], key: Column) -> Column:
    """Value for ``key`` in a literal map, or null when absent."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.try_element_at(lit_map(mapping), key)
