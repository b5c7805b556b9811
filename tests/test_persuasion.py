"""Tests for the card's per-seller treatment effects, evaluated on the trial's later offers."""

import duckdb
import pytest

from lendfunnel.models.queries import persuadable_sellers
from lendfunnel.sources.tables import get_table_path
from tests.building import day
from tests.comparing import query_definition_rows, rows
from tests.messy import generate_messy_tables


def make_trial_participants(*groups):
    """Build synthetic trial participants from (size, borrower count, attributes) tuples."""
    defaults = {"site": "SA", "withheld": False, "created_date": day("03-01")}
    sellers = [
        defaults
        | {"credit_date": day("06-01") if n < n_borrowers else None}
        | attributes
        for size, n_borrowers, attributes in groups
        for n in range(size)
    ]
    return [seller | {"cust_id": n} for n, seller in enumerate(sellers)]


def make_scoring_group(**attributes):
    return 1, 0, {"created_date": day("05-01")} | attributes


def collect_treatment_effects(spark, source_dir):
    return [
        effect
        for _, effect in rows(
            persuadable_sellers(spark, source_dir), "cust_id", "effect"
        )
    ]


def gain(sellers_pdf):
    return (
        sellers_pdf.converted[~sellers_pdf.withheld].mean()
        - sellers_pdf.converted[sellers_pdf.withheld].mean()
    )


def test_top_quintile_has_higher_uplift_and_site_effects_are_calibrated(
    spark, large_dir
):
    scored_pdf = persuadable_sellers(spark, large_dir).toPandas().sort_values("cust_id")
    expected = duckdb.sql(f"""
        SELECT cust_id, site, withheld,
               coalesce(credit_date BETWEEN created_date AND DATE '2026-06-15', false)
        FROM '{get_table_path(large_dir, "card_holdout")}'
        WHERE site IN ('SA', 'SB', 'SC', 'SD')
          AND created_date BETWEEN '2026-05-01' AND '2026-06-15'
        ORDER BY cust_id""")
    assert (
        list(scored_pdf.drop(columns="effect").itertuples(False, None))
        == expected.fetchall()
    )
    assert scored_pdf.effect.between(-1, 1).all()
    top_quintile_pdf = scored_pdf.nlargest(-(-len(scored_pdf) // 5), "effect")
    assert gain(top_quintile_pdf) >= 3 * gain(scored_pdf) > 0
    lift_rows = query_definition_rows(
        "holdout_lift", large_dir, "site, product, extra_conversions / shown"
    )
    lift_by_site = {
        site: lift for site, product, lift in lift_rows if product == "ALL" != site
    }
    assert scored_pdf.groupby("site").effect.mean().to_dict() == pytest.approx(
        lift_by_site, abs=0.025
    )


def test_recovers_positive_zero_and_negative_treatment_effects(spark, sources):
    borrowers_by_segment = {
        "SMB": (400, 100),
        "BIG SELLERS": (600, 600),
        "LONGTAIL": (100, 300),
    }
    groups = [
        (2000, 2 * n_borrowers, {"segment": segment, "withheld": withheld})
        for segment, borrowers_by_arm in borrowers_by_segment.items()
        for withheld, n_borrowers in zip((False, True), borrowers_by_arm)
    ]
    source_dir = sources(
        card_holdout=make_trial_participants(
            *groups, *(make_scoring_group(segment=s) for s in borrowers_by_segment)
        )
    )
    assert collect_treatment_effects(spark, source_dir) == pytest.approx(
        [0.3, 0, -0.2], abs=0.05
    )


def test_effects_do_not_leak_treatment_or_outcomes_of_scored_sellers(
    spark, messy_dir, sources
):
    sellers = generate_messy_tables(seed=1)["card_holdout"]
    for row in sellers:
        if row["created_date"] and row["created_date"] >= day("05-01"):
            row.update(
                withheld=not row["withheld"], view_date=None, credit_date=day("06-15")
            )
    baseline_effects = collect_treatment_effects(spark, messy_dir)
    assert len(set(baseline_effects)) > 1 and all(
        -1 <= effect <= 1 for effect in baseline_effects
    )
    assert collect_treatment_effects(
        spark, sources(card_holdout=sellers)
    ) == pytest.approx(baseline_effects)


@pytest.mark.parametrize(
    "earlier",
    [[], [(9, 4, {})], [(9, 0, {}), (9, 0, {"withheld": True})]],
    ids=["no history", "one arm", "no borrower"],
)
def test_effect_is_zero_with_insufficient_training_data(spark, sources, earlier):
    assert collect_treatment_effects(
        spark,
        sources(
            card_holdout=make_trial_participants(
                *earlier, make_scoring_group(product="unseen")
            )
        ),
    ) == [0]


def test_empty_trial_returns_no_rows(spark, empty_dir):
    assert collect_treatment_effects(spark, empty_dir) == []
