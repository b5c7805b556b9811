"""Campaign configuration: reporting period, markets and business rules."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date, timedelta
from typing import Any

APPLICATION_PAGES = (
    "error",
    "hub",
    "amount_input",
    "simulation",
    "term_selection",
    "payments_detail",
    "accept",
    "congrats",
)


def _default_card_keys() -> dict[str, str]:
    return {
        "fixed_term": "card_fixed_term",
        "sales_pct": "card_sales_pct",
        "express": "card_express",
        "seller_line": "card_seller_line",
    }


def _default_application_paths() -> dict[str, list[str]]:
    """Return page paths by product. Express has no hub; sales_pct may use the fixed-term hub."""
    return {
        "fixed_term": [f"/fixed_term/{page}" for page in APPLICATION_PAGES],
        "sales_pct": [f"/sales_pct/{page}" for page in APPLICATION_PAGES]
        + ["/fixed_term/hub"],
        "express": [f"/express/{page}" for page in APPLICATION_PAGES if page != "hub"],
    }


def _default_line_steps() -> dict[str, int]:
    return {
        "/seller_line/amount_input": 2,
        "/seller_line/term_selection": 3,
        "/seller_line/accept": 4,
        "/seller_line/congrats": 5,
    }


@dataclass(frozen=True)
class Campaign:
    """Configuration for a pipeline run. String values are matched exactly."""

    # Reporting period, inclusive. No dataset uses the system clock, so runs are reproducible.
    start_date: date = date(2026, 1, 21)
    run_date: date = date(2026, 6, 15)
    # Earliest date whose exchange rate can be used as a month-end rate.
    fx_start: date = date(2026, 1, 1)
    # A credit is attributed to the card if it is granted at most this many days after a touch.
    attribution_days: int = 5

    sites: Sequence[str] = ("SA", "SB", "SC", "SD")
    # Promoted products, in display order, mapped to their keys in the click log.
    card_keys: Mapping[str, str] = field(default_factory=_default_card_keys)

    # Path and component that identify a card view in the tracking log.
    view_path: str = "/summary/component"
    view_component: str = "credit_card"
    # Application page paths in the navigation log, by product. Products may share a page.
    application_paths: Mapping[str, Sequence[str]] = field(
        default_factory=_default_application_paths
    )
    # The only product whose application is recorded in the tracking log instead.
    line_product: str = "seller_line"
    line_payload: str = "long_term"
    line_steps: Mapping[str, int] = field(default_factory=_default_line_steps)

    # Customer type and business unit that make a customer eligible in a site and month.
    seller_type: str = "SELLER"
    online_unit: str = "online"

    # Rules that define an offer in the overall lending metrics.
    not_long_term_products: Sequence[str] = ("express", "vehicle", "consumer")
    renewal_marker: str = "RENEW"
    renewal_product: str = "fixed_term"
    express_type: int = 4
    ended_version_statuses: Sequence[str] = ("CANCELLED", "EXPIRED", "CANCELLED-MODIF")
    consumer_product: str = "consumer"
    consumer_sites: Sequence[str] = ("SA", "SB", "SC")
    closed_offer_status: str = "CLOSED"

    # Rules that define an origination in the overall lending metrics.
    void_credit_statuses: Sequence[str] = ("CANCELLED", "ANNULLED", "PENDING")
    not_loan_products: Sequence[str] = ("vehicle",)
    refinancing_marker: str = "REFI"
    purchase_statuses: Sequence[str] = ("PROCESSED", "PENDING", "NORMAL")

    def __post_init__(self) -> None:
        if self.run_date < self.start_date:
            raise ValueError(
                f"run_date {self.run_date} is before start_date {self.start_date}"
            )
        if self.attribution_days < 0:
            raise ValueError("attribution_days must not be negative")
        if not self.sites or not self.products:
            raise ValueError("a campaign needs at least one site and one product")
        for product in self.products:
            if not (product.isascii() and product.isidentifier()):
                raise ValueError(f"product {product!r} cannot be used as a column name")

    @property
    def products(self) -> tuple[str, ...]:
        """The promoted products in display order."""
        return tuple(self.card_keys)

    def month_end(self, months_back: int) -> date:
        """Return the last day of the month ``months_back`` (at least 1) before the run month."""
        day = self.run_date
        for _ in range(months_back):
            day = day.replace(day=1) - timedelta(days=1)
        return day

    def as_of(self, run_date: date) -> Campaign:
        """Return a copy of the campaign with a different run date."""
        return replace(self, run_date=run_date)

    def settings(self) -> dict[str, Any]:
        """Return all settings as JSON values, to record the config used for a stored result."""
        return json.loads(json.dumps(asdict(self), default=date.isoformat))

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Campaign:
        """Create a campaign from settings that override the defaults. Dates may be ISO strings."""
        defaults = {setting.name: setting.default for setting in fields(cls)}
        unknown_keys = sorted(settings.keys() - defaults.keys())
        if unknown_keys:
            raise ValueError(f"unknown campaign settings: {', '.join(unknown_keys)}")
        parsed_dates = {
            name: date.fromisoformat(str(value))
            for name, value in settings.items()
            if isinstance(defaults[name], date)
        }
        return cls(**{**settings, **parsed_dates})

    @classmethod
    def from_toml(cls, path: str) -> Campaign:
        """Load a campaign from a TOML file whose top-level keys override the defaults."""
        with open(path, "rb") as file:
            return cls.from_settings(tomllib.load(file))


CAMPAIGN = Campaign()
