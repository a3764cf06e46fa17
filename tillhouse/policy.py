"""The store's business rules that are not kept in rule tables."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date
from decimal import Decimal

# Labels that appear in stored tables and reports.
UNKNOWN_CUSTOMER = "Unknown"
RETAIL = "Retail"
WHOLESALE = "Wholesale"
BY_PIECE = "Each"
BY_WEIGHT = "PerPound"
NO_COHORT = "AssignCohort"


@dataclass(frozen=True)
class Site:
    """A store location. `last_day` is its inclusive end date, or None if it is still in use."""

    location_id: int
    name: str
    sqft: int
    last_day: date | None = None


@dataclass(frozen=True)
class Policy:
    """Store-level configuration shared by all jobs: ids, names, dates and thresholds."""

    # The store's sites, in chronological order.
    sites: tuple[Site, ...] = (
        Site(1, "First site", 800, date(2021, 9, 19)),
        Site(2, "Second site", 1200),
    )

    # A customer is classified as wholesale if their spend on a single product in these categories
    # exceeds the threshold. Exempt products are in these categories but are also sold at retail.
    wholesale_categories: tuple[str, ...] = ("Whls_Grocery", "Whls_Selling Supplies")
    wholesale_exempt_products: tuple[int, ...] = (86,)
    wholesale_threshold: Decimal = Decimal(75)

    # Substring of a product name that identifies a trade size.
    trade_size_marker: str = "WHLS"

    # Placeholder product assigned to lines with a null product id.
    placeholder_product_id: int = 2000
    placeholder_product_name: str = "No Product"
    placeholder_subcategory_id: int | None = 26

    # Category of locally made products.
    local_category_id: int = 8

    # Categories included in the monthly trend report.
    trend_categories: tuple[str, ...] = ("Grocery", "Body Care", "Local Love")

    # The store's own loyalty cards, which would distort per-customer metrics.
    house_accounts: tuple[str, ...] = ("100000001",)

    # The analysis period. Recency is measured from its last day.
    first_day: date = date(2019, 1, 1)
    last_day: date = date(2021, 12, 31)

    def __post_init__(self) -> None:
        end_dates = [site.last_day or date.max for site in self.sites]
        if not end_dates or end_dates != sorted(set(end_dates)):
            raise ValueError("sites must be given in the order in which they were left")
        if self.first_day > self.last_day:
            raise ValueError("first_day must not be after last_day")

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=str)

    @classmethod
    def from_json(cls, text: str) -> Policy:
        """Parse a policy from JSON, using defaults for omitted fields."""
        parsers = {
            "sites": lambda sites: [_parse_site(**site) for site in sites],
            "wholesale_threshold": lambda amount: Decimal(str(amount)),
            "first_day": date.fromisoformat,
            "last_day": date.fromisoformat,
        }
        fields = {}
        for name, value in json.loads(text).items():
            value = parsers[name](value) if name in parsers else value
            fields[name] = tuple(value) if isinstance(value, list) else value
        return cls(**fields)


def _parse_site(
    location_id: int, name: str, sqft: int, last_day: str | None = None
) -> Site:
    return Site(
        location_id, name, sqft, date.fromisoformat(last_day) if last_day else None
    )
