"""Word lists and thresholds that control what is searched, matched and reported."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    """Business rules shared by all jobs. All thresholds are exclusive lower bounds."""

    # Catalog status of products that are available for sale.
    on_sale_status: str = "SOURCE"

    # Name substrings that identify house brands and test products, which no other seller offers.
    blocked_words: tuple[str, ...] = ("nuvako", "1nterstellar", "test")

    # Top-level categories that are inactive or have no retail goods, spelled as in the catalog.
    blocked_categories: tuple[str, ...] = (
        "Special Deals [OFF]",
        "Official Merchandise",
        "[OFF} Kesehatan",
        "Nuvako Kitchen ( Raw Material )",
        "Internal Warehouse",
        "Diskon s.d 40%",
        "Tiket",
        "Voucher Langganan",
    )

    # Seller cities close enough to buy from. Sellers with a blank city are also included.
    service_cities: tuple[str, ...] = (
        "Jakarta Selatan",
        "Jakarta Pusat",
        "Jakarta Barat",
        "Jakarta Timur",
        "Jakarta Utara",
        "Bogor",
        "Kab. Bogor",
        "Depok",
        "Tangerang",
        "Tangerang Selatan",
        "Kab. Tangerang",
        "Bekasi",
        "Kab. Bekasi",
        "",
    )

    # Units and marketing terms that do not help identify the product in a title.
    stop_words: tuple[str, ...] = (
        "g",
        "kg",
        "ml",
        "l",
        "gr",
        "nuvako",
        "goods",
        "daun",
        "murah",
        "promo",
        "diskon",
        "termurah",
    )

    # Other retailers, whose names are shortened to reduce their weight in similarity scores.
    retailers: tuple[str, ...] = (
        "segari",
        "sayurbox",
        "happyfresh",
        "alfamart",
        "indomaret",
    )

    # Name similarity thresholds (0 to 99) for a possible match and a high-confidence match.
    match_similarity: int = 30
    clear_similarity: int = 50

    # Savings thresholds, as a fraction of our cost, to shortlist a listing and to report an offer.
    shortlist_gap: float = 0.10
    report_gap: float = 0.03

    # Stock level, in units, above which an offer is worth buying from.
    ample_stock: int = 50

    # Title of the category facet that lists brands.
    brand_facet: str = "Merek"

    # Sales channel assigned to price book rows.
    channel: str = "marketplace"

    # SQL conditions that a job's rows must satisfy to be published, keyed by output table.
    audits: Mapping[str, Sequence[str]] = field(default_factory=dict, hash=False)


DEFAULT_RULES = Rules()
