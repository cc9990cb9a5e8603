"""Small synthetic inputs with expected results calculated by hand from each query's rules."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from tests.builders import at, sighting


@dataclass(frozen=True)
class Example:
    """A test case with input tables and the expected output rows for `columns` (all by default)."""

    tables: dict[str, list]
    expected: list[tuple]
    columns: tuple[str, ...] = ("*",)


def day(day_num: int) -> date:
    return at(day_num).date()


def cost(cogs: int | str | None, on: int = 15, product_id: int = 1) -> tuple:
    return product_id, day(on), None if cogs is None else Decimal(cogs)


def history_row(
    listing_id: str | None, price: int | str = 2400, on: int = 15, hour=1, **overrides
) -> dict:
    return sighting(
        listing_id=listing_id, price=str(price), scraped_at=at(on, hour), **overrides
    )


def multipack_title(pack_count: int) -> str:
    return f"Mirasa Goreng 85g isi {pack_count}"


def title_with_similarity(similarity: int) -> str:
    """Build a title containing the keyword's ten trigrams, padded to the given similarity score."""
    return "Mirasa Goreng 85g " + "x" * {52: 9, 49: 10, 31: 22, 30: 23}[similarity]
