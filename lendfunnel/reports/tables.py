"""Tables with total rows: the spreadsheet summary and the site-by-product details."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import any_of, literal, record, explode_records
from lendfunnel.functions.ratios import average_ticket
from lendfunnel.operators.slices import ALL
from lendfunnel.reports.funnels import STANDARD_STEPS
from lendfunnel.reports.headlines import TICKET_USD_EXPR, conversion_rate_expr
from lendfunnel.reports.slices import is_all

_SITE_AND_PRODUCT_EXPRS = [
    f"IF({is_all(key)}, 'TOTAL', {key}) AS {key}" for key in ("site", "product")
]


def sheet_summary(slices_df: DataFrame, campaign: Campaign) -> DataFrame:
    """Return overall, per-product and per-site totals for each site and month filter.

    Per-site rows ignore the site filter so that sites can be compared with each other.
    """

    def build_row_struct(
        section: str, label: str, condition: str, site_filter: str = "site"
    ) -> str:
        return record(
            site_filter=site_filter,
            section=literal(section),
            label=label,
            shown=condition,
        )

    is_all_products = is_all("product")
    is_site_total = f"{is_all_products} AND NOT {is_all('site')}"
    row_structs = [
        *(
            build_row_struct(section, "'Total'", is_all_products)
            for section in ("overall", "product", "site")
        ),
        build_row_struct("product", "product", f"NOT {is_all_products}"),
        *(
            build_row_struct("site", "site", is_site_total, literal(site))
            for site in (*campaign.sites, ALL)
        ),
    ]
    return (
        slices_df.selectExpr("*", explode_records(row_structs))
        .filter("shown")
        .selectExpr(
            "site_filter",
            "month AS month_filter",
            "section",
            "label",
            "offered",
            "originated",
            conversion_rate_expr(2),
            "offer_usd",
            "credit_usd",
        )
    )


def monthly_detail(slices_df: DataFrame) -> DataFrame:
    """Return monthly funnel counts and USD amounts by site and product for each month filter."""
    return _filter_detail_rows(slices_df).selectExpr(
        "month",
        *_SITE_AND_PRODUCT_EXPRS,
        *STANDARD_STEPS.values(),
        conversion_rate_expr(2),
        "offer_usd",
        "credit_usd",
        TICKET_USD_EXPR,
    )


def cohort_detail(slices_df: DataFrame) -> DataFrame:
    """Return the cohort funnel by site and product for each month filter and currency."""
    currency_unpivot_expr = explode_records(
        [
            record(
                currency="'USD'", offer_amount="offer_usd", credit_amount="credit_usd"
            ),
            record(currency="'LC'", offer_amount="offer_lc", credit_amount="credit_lc"),
        ]
    )
    return (
        _filter_detail_rows(slices_df)
        .selectExpr("*", currency_unpivot_expr)
        .selectExpr(
            "month",
            "currency",
            *_SITE_AND_PRODUCT_EXPRS,
            *STANDARD_STEPS.values(),
            conversion_rate_expr(2),
            "offer_amount",
            "credit_amount",
            f"{average_ticket('credit_amount', 'originated')} AS ticket",
        )
    )


def _filter_detail_rows(slices_df: DataFrame) -> DataFrame:
    """Keep the grand total and any site-product rows that have offers or originations."""
    is_all_sites = is_all("site")
    is_all_products = is_all("product")
    return slices_df.filter(
        any_of(
            f"{is_all_sites} AND {is_all_products}",
            f"NOT {is_all_sites} AND NOT {is_all_products} AND (offered != 0 OR originated != 0)",
        )
    )
