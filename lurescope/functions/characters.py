"""Character sets and character-counting expressions.

The sets list every character instead of using ranges: Java compiles a plain character list
into one table lookup, but tests ranges sequentially, which is about twice as slow.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHANUMERIC = string.ascii_letters + string.digits
WORD_CHARS = ALPHANUMERIC + "_'"
TOKEN_CHARS = WORD_CHARS + "$#@"

# Unicode whitespace plus the four ASCII separator control characters. Spark's trim only strips U+0020.
WHITESPACE_CHARS = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def count_occurrences(text: Column | str, characters: str) -> Column:
    """Count occurrences of a small set of ASCII ``characters`` without using a regex."""
    stripped = text
    for character in characters:
        stripped = F.replace(stripped, F.lit(character))
    return F.octet_length(text) - F.octet_length(stripped)


def is_ascii(text: Column | str) -> Column:
    """Check whether the text contains only single-byte characters."""
    return F.octet_length(text) == F.length(text)
