"""Parsing of the catalogue's list text, such as ``['Vegan', "it's", 'Oil Free']``.

A list is ``[``, zero or more quoted elements separated by commas and optional spaces,
and ``]``. An element is quoted with straight single or double quotes; inside it
commas do not split and the other quote kind is an ordinary character. ``\\xNN``
stands for the character with that code. Anything else, such as curly quotes, is
not a list, and parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosewater.functions.expressions import ColumnOrName, _col

_ELEMENT = r"""'[^']*'|"[^"]*\""""
_LIST_PATTERN = rf"^\[(?:(?:{_ELEMENT})(?: *, *(?:{_ELEMENT}))*+)?\]$"
_ESCAPE = r"\\x([0-9a-fA-F]{2})"


def decode_hex_escapes(column: ColumnOrName) -> Column:
    """Replaces every ``\\xNN`` in a text by the character with code NN."""
    c = _col(column)
    pieces = F.split(c, _ESCAPE, -1)
    codes = F.regexp_extract_all(c, F.lit(_ESCAPE), 1)
    tail = F.zip_with(
        codes,
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1))),
        lambda code, piece: F.concat(F.chr(F.conv(code, 16, 10).cast("long")), piece),
    )
    return F.when(
        c.rlike(_ESCAPE), F.concat(F.element_at(pieces, 1), F.array_join(tail, ""))
    ).otherwise(c)


def is_list_text(column: ColumnOrName) -> Column:
    """True when the text is a well-formed list."""
    return _col(column).rlike(_LIST_PATTERN)


def parse_list(column: ColumnOrName) -> Column:
    """List text to ``array<string>``; ``[]`` gives an empty array, malformed text NULL."""
    c = _col(column)
    quoted = F.regexp_extract_all(c, F.lit(f"({_ELEMENT})"), 1)
    elements = F.transform(
        quoted, lambda e: decode_hex_escapes(F.substring(e, F.lit(2), F.length(e) - 2))
    )
    return F.when(is_list_text(c), elements)
