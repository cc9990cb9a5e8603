"""Parse sizes and pack counts from product names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import ColumnOrName, to_column
from shelfwatch.functions.numbers import number

# Maps each unit name to its base unit and conversion factor.
UNITS = {
    "gram": ("g", 1.0),
    "g": ("g", 1.0),
    "ml": ("ml", 1.0),
    "litre": ("ml", 1000.0),
    "liter": ("ml", 1000.0),
    "l": ("ml", 1000.0),
    "kilogram": ("g", 1000.0),
    "kg": ("g", 1000.0),
    "gr": ("g", 1.0),
    "mg": ("g", 0.001),
    "lembar": ("sheet", 1.0),
}

# Patterns for a title's size and for the pack count after "isi" (contains), in order of precedence.
# Lookarounds replace \b, which in Java would treat accented letters as word characters.
_SIZE_PATTERN = rf"(?<!\w)(\d+(?:[.,]\d+)?)\s?({'|'.join(UNITS)})(?!\w)"
_PACK_TOKEN_PATTERN = r"(?<!\w)isi(?!\w)\s*(\S+)"
_PACK_COUNT_PATTERNS = (r"(\d+)x\s*\d", r"(\d+)pc|pcs|bks|sachet", r"^(\d+)\z")


def _regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def size(name: ColumnOrName) -> Column:
    """Extract the first number followed by a unit, as a raw string; null if there is none."""
    return _regexp_extract_or_null(F.lower(name), _SIZE_PATTERN)


def parse_size(name: ColumnOrName) -> tuple[Column, Column]:
    """Parse the size in a name as (base unit, quantity), so `1,5 kg` becomes (`g`, 1500)."""
    unit = F.regexp_extract(F.lower(name), _SIZE_PATTERN, 2)
    base_unit, factor = (
        F.map_from_arrays(F.lit(list(UNITS)), F.lit(list(values)))[unit]
        for values in zip(*UNITS.values())
    )
    return base_unit, F.translate(size(name), ",", ".").cast("double") * factor


def extract_pack_token(title: ColumnOrName) -> Column:
    """Extract the token after `isi`, replacing non-alphanumerics with spaces; empty if absent."""
    return F.regexp_replace(
        F.regexp_extract(F.lower(title), _PACK_TOKEN_PATTERN, 1), "[^a-z0-9]", " "
    )


def pack_count(token: ColumnOrName) -> Column:
    """Parse the pack count from `extract_pack_token` output; 1 by default, null past 15 digits."""
    token = to_column(token)
    digits = F.coalesce(
        *(_regexp_extract_or_null(token, pattern) for pattern in _PACK_COUNT_PATTERNS),
        F.lit("1"),
    )
    return F.when(token != "", number(digits)).otherwise(1)
