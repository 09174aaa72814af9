"""CSV text held in a column: splitting, unquoting and number tests as column expressions.

Bulletin files arrive as lines of text.  These helpers split a line into
cells the way a CSV reader with double-quote quoting does (commas inside
quotes do not split, ``""`` inside quotes is one quote) and test cells for
numbers, all with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for a comma inside quotes while a line is split; no text holds this non-character.
_INNER_COMMA = "\uffff"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number: optional sign and digits.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_cells(line) -> Column:
    """Raw cells of a CSV line (quotes still in place); an empty line is one empty cell."""
    text = _col(line)
    # seen from the end, every second piece between quotes lies inside them
    pieces = F.reverse(F.split(text, '"', -1))
    masked = F.transform(pieces, lambda p, i: F.when(i % 2 == 1, F.translate(p, ",", _INNER_COMMA)).otherwise(p))
    cells = F.split(F.array_join(F.reverse(masked), '"'), ",", -1)
    quoted = F.transform(cells, lambda c: F.translate(c, _INNER_COMMA, ","))
    return F.when(F.contains(text, F.lit('"')), quoted).otherwise(F.split(text, ",", -1))


def unquote(cell) -> Column:
    """Cell text without its enclosing double quotes, with ``""`` turned into ``"``."""
    c = _col(cell)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = F.regexp_replace(F.substring(c, 2, F.greatest(F.length(c) - 2, F.lit(0))), '""', '"')
    return F.when(quoted, inner).otherwise(c)


def cell(cells, pos) -> Column:
    """Unquoted cell at 0-based ``pos`` (a number or a column); NULL when the line is shorter."""
    p = F.lit(pos) if isinstance(pos, int) else _col(pos)
    return unquote(F.get(_col(cells), p))


def is_decimal(text) -> Column:
    """True when the text, trimmed of blanks, is a decimal number."""
    return F.coalesce(F.trim(_col(text)).rlike(DECIMAL_PATTERN), F.lit(False))


def is_whole(text) -> Column:
    """True when the text, trimmed of blanks, is a whole number."""
    return F.coalesce(F.trim(_col(text)).rlike(WHOLE_PATTERN), F.lit(False))


def whole_part(text) -> Column:
    """A number's whole part; whole numbers keep all their digits."""
    t = F.trim(_col(text))
    return F.coalesce(t.try_cast("long"), t.try_cast("double").cast("long"))


def last_position(cells, test) -> Column:
    """0-based position of the last cell for which ``test(cell)`` holds, NULL if none."""
    return F.array_max(F.transform(_col(cells), lambda c, i: F.when(test(unquote(c)), i)))
