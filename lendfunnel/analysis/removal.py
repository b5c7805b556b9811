"""Multi-touch attribution by removal effect (Anderl et al., "Mapping the customer journey", 2016).

A seller's journey is the sequence of products they clicked, up to their first credit. Each site's
journeys define a first-order Markov chain. A product's removal effect is the relative drop in
conversion probability when reaching that product ends the journey without a conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendfunnel.config import Campaign
from lendfunnel.functions.expressions import (
    array_literal,
    literal,
    record,
    explode_records,
)
from lendfunnel.operators.grouping import summarize
from lendfunnel.plans.activity import SELLER

START, WON, LOST = "(start)", "(won)", "(lost)"


def count_transitions(click_days: DataFrame, credits: DataFrame) -> DataFrame:
    """Count state transitions (``moves``) per site, ``origin`` and ``target``."""
    conversions = summarize(credits, SELLER, won_on="min(created_date)")
    journey_window = (
        f"OVER (PARTITION BY {', '.join(SELLER)} ORDER BY click_date, product)"
    )
    terminal_state = f"IF(won_on IS NULL, {literal(LOST)}, {literal(WON)})"
    steps = (
        click_days.join(conversions, SELLER, "left")
        .filter("won_on IS NULL OR click_date <= won_on")
        .selectExpr(
            "site",
            "product",
            f"lag(product, 1, {literal(START)}) {journey_window} AS previous",
            f"IF(lead(product) {journey_window} IS NULL, {terminal_state}, NULL) AS ending",
        )
    )
    transitions = explode_records(
        [
            record(origin="previous", target="product"),
            record(origin="product", target="ending"),
        ]
    )
    return summarize(
        steps.selectExpr("site", transitions).filter("target IS NOT NULL"),
        ["site", "origin", "target"],
        moves="count(*)",
    )


def compute_removal_effects(transitions: DataFrame, campaign: Campaign) -> DataFrame:
    """Compute each site's conversion probability with and without each product in its journeys."""
    transition_probability = "moves / sum(moves) OVER (PARTITION BY site, origin)"
    chains = summarize(
        transitions.selectExpr("*", f"{transition_probability} AS chance"),
        ["site"],
        chances="map_from_entries(collect_list(struct(array(origin, target), chance)))",
        clicked=f"array_remove(collect_set(origin), {literal(START)})",
    )
    return (
        chains.selectExpr("site", "chances", "explode(clicked) AS product")
        .selectExpr(
            "site",
            "product",
            f"{_conversion_probability(campaign, removed='NULL')} AS win_probability",
            f"{_conversion_probability(campaign, removed='product')} AS win_without",
        )
        .selectExpr(
            "*", "1 - try_divide(win_without, win_probability) AS removal_effect"
        )
    )


def _conversion_probability(campaign: Campaign, removed: str) -> str:
    """Build an expression that solves a site's Markov chain exactly by state elimination.

    The transition matrix has a row for each product and START, and a column for each product and
    WON. Eliminating state k redistributes its incoming probability over its successors.
    """
    n = len(campaign.products)
    matrix = f"""transform({array_literal([*campaign.products, START])}, origin ->
        transform({array_literal([*campaign.products, WON])}, target ->
            IF(origin = {removed}, 0D, coalesce(chances[array(origin, target)], 0D))))"""
    row_update = "zip_with(line, m[k], (direct, onward) -> direct + line[k] * onward / (1 - m[k][k]))"
    solved = f"reduce({array_literal(range(n))}, {matrix}, (m, k) -> transform(m, line -> {row_update}))"
    return f"{solved}[{n}][{n}]"
