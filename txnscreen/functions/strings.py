"""Whitespace trimming and template formatting for string columns."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, ltrim

# The code points with Unicode's White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; by default `trim` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_start(text: Column) -> Column:
    return ltrim(text, lit(WHITE_SPACE))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each {name} placeholder in `template` with its column; null if any substituted value is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts += [lit(literal), values[name]] if name else [lit(literal)]
    return concat(*parts)
