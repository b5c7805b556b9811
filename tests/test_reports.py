"""Unit tests for report metrics, using hand-built cubes."""

import pytest

from lendfunnel.operators.slices import select_slice
from lendfunnel.reports.dashboards import Reports
from lendfunnel.reports.slices import get_slice_keys
from lendfunnel.sources.snapshots import CUBE_LAYOUTS
from tests.building import day
from tests.comparing import rows

DEFAULT_CELL = {"site": "SA", "month": day("02-01"), "product": "fixed_term"}


@pytest.fixture
def reports(spark):
    def build_reports(**cubes):
        return Reports(
            {
                name: spark.createDataFrame(
                    [DEFAULT_CELL | cell for cell in cells], CUBE_LAYOUTS[name].schema
                )
                for name, cells in cubes.items()
            }
        )

    return build_reports


def pick(report_df, *columns, **choices):
    """Collect the given columns from one report slice. Unspecified filters default to "ALL"."""
    default_filters = dict.fromkeys(get_slice_keys(report_df), "ALL")
    return rows(select_slice(report_df, **default_filters | choices), *columns)


def test_conversion_rate_is_rounded_from_exact_quotient(reports):
    dashboards = reports(
        monthly_cube=[{"offered": 80, "originated": 23}], exposure_cube=[]
    )
    assert pick(dashboards.monthly_dashboard(), "cvr") == [(28.75,)]
    assert pick(dashboards.origination_dashboard(), "cvr") == [(28.8,)]


def test_month_filter_options_distinguish_years(reports):
    options_df = reports(
        monthly_cube=[{"month": day("2027-02-01")}, {}]
    ).filter_options()
    assert rows(
        options_df.filter("dimension = 'month'"), "position", "value", "label"
    ) == [
        (0, "ALL", "Todos"),
        (1, "2026-02", "Febrero"),
        (2, "2027-02", "Febrero"),
    ]


def test_null_new_user_flag_is_old_for_offers_and_unknown_for_credits(reports):
    dashboards = reports(
        monthly_cube=[
            {"user_status": s, "originated": 1} for s in ("1", "NEW", "0", None, "?")
        ],
        cohort_cube=[
            {"first_credit": flag, "originated": 1} for flag in (1, 1, 0, None)
        ],
    )
    assert pick(
        dashboards.origination_dashboard(), "new_originated", "old_originated"
    ) == [(2, 2)]
    assert pick(
        dashboards.new_old_dashboard(), "old_originated", "lift", "new_mix"
    ) == [(1, 2.0, 66.7)]


def test_total_views_deduplicate_viewers_across_products(reports):
    exposure_cells = [
        {"views_all": 10, "views": 7, "clicks": 9},
        {"views_all": 10, "views": 6, "clicks": 8, "product": "express"},
    ]
    dashboards = reports(monthly_cube=[{"offered": 20}], exposure_cube=exposure_cells)
    assert pick(dashboards.monthly_dashboard(), "views", "clicks") == [(10, 17)]
    assert pick(dashboards.monthly_dashboard(), "views", product="express") == [(6,)]
    assert pick(
        dashboards.origination_funnel(), "sellers", product="express", step_no=2
    ) == [(10,)]


def test_loan_term_step_requires_term_page_or_later_step(reports):
    step_paths = [
        (2, None),
        (3, None),
        (3, "/fixed_term/term_selection"),
        (4, None),
        (None, None),
    ]
    dashboards = reports(
        cohort_cube=[{"step": s, "path": p, "offered": 1} for s, p in step_paths]
    )
    counts = dict(pick(dashboards.placement_funnel(), "step_name", "sellers"))
    assert (
        counts["Oferta"],
        counts["Loan Amount"],
        counts["Loan Term"],
        counts["R&C"],
    ) == (5, 3, 2, 1)


def test_largest_drop_breaks_ties_by_earliest_step(reports):
    cells = [
        {"offered": 80, "views": 30, "clicks": 10},
        {"offered": 10, "step": 5, "originated": 10},
    ]
    drop_df = reports(cohort_cube=cells).largest_drop()
    assert pick(drop_df, "step_name", "drop_pct") == [("Views", 67)]
    assert pick(drop_df, "step_name", site="SB") == []


def test_insights_default_to_first_site_and_product_for_empty_slice(reports):
    insights_df = reports(
        monthly_cube=[{"site": "SC", "offered": 4, "originated": 1}]
    ).insights()
    assert pick(insights_df, "best_site", "best_cvr") == [("SC", 25.0)]
    empty_slice = pick(
        insights_df, "best_site", "top_product", site="SD", product="express"
    )
    assert empty_slice == [("SA", "fixed_term")]


def test_penetration_is_uncapped_and_null_without_universe_total(reports):
    dashboards = reports(
        cohort_cube=[{"offered": 1}, {"offered": 1, "product": "express"}],
        universe_cube=[{"all_offered": 1}],
    )
    assert pick(dashboards.penetration(), "offered_pct", "usd_pct") == [(200.0, None)]


def test_cube_filter_applies_to_report_without_that_slice_key(reports):
    cells = [{"offered": 3, "segment": "2.SMB"}, {"offered": 5}]
    smb_reports = reports(cohort_cube=cells, universe_cube=[]).within(
        segment="2.SMB", site="ALL"
    )
    total = pick(
        smb_reports.cohort_detail(),
        "offered",
        site="TOTAL",
        product="TOTAL",
        currency="LC",
    )
    assert total == [(3,)]


def test_rejects_unknown_filter(reports):
    with pytest.raises(ValueError, match="not country"):
        reports().within(country="SA")


TWO_SITE_CELLS = [
    {"offered": 30, "originated": 3, "credit_usd": 100},
    {
        "site": "SB",
        "product": "express",
        "offered": 10,
        "originated": 2,
        "credit_usd": 300,
    },
]


def test_summary_lists_all_sites_but_totals_only_selected_site(reports):
    summary_df = reports(monthly_cube=TWO_SITE_CELLS).sheet_summary()
    slice_df = select_slice(summary_df, site_filter="SB", month_filter="ALL").filter(
        "offered > 0"
    )
    assert rows(slice_df, "section", "label", "offered", "cvr") == [
        ("overall", "Total", 10, 20),
        ("product", "Total", 10, 20),
        ("product", "express", 10, 20),
        ("site", "SA", 30, 10),
        ("site", "SB", 10, 20),
        ("site", "Total", 10, 20),
    ]


def test_site_comparison_computes_share_of_all_sites(reports):
    comparison_df = reports(monthly_cube=TWO_SITE_CELLS).site_comparison()
    assert pick(comparison_df, "offered_share", "originated_share", site="SB") == [
        (25, 40)
    ]
    assert pick(comparison_df, "offered_share", "originated_share", site="SC") == [
        (0, 0)
    ]


def test_cohort_insights_and_product_mix_apply_segment_filter(reports):
    cells = [TWO_SITE_CELLS[0] | {"segment": "2.SMB"}, TWO_SITE_CELLS[1]]
    dashboards = reports(cohort_cube=cells)
    insight_cols = ("best_site", "best_cvr", "top_product", "credit_usd")
    assert pick(dashboards.cohort_insights(), *insight_cols) == [
        ("SB", 20, "fixed_term", 400)
    ]
    segment_insights = pick(
        dashboards.cohort_insights(), *insight_cols, segment="2.SMB"
    )
    assert segment_insights == [("SA", 10, "fixed_term", 100)]
    mix_df = dashboards.cohort_product_mix()
    share_cols = ("originated_share", "usd_share")
    assert pick(mix_df, *share_cols, product="fixed_term") == [(60, 25)]
    assert pick(mix_df, *share_cols, product="fixed_term", segment="2.SMB") == [
        (100, 100)
    ]


def test_stage_conversion_is_computed_per_product(reports):
    cells = [
        {"offered": 6, "views": 3, "clicks": 1},
        {"offered": 2, "views": 2, "clicks": 2, "step": 2, "originated": 1},
        {"product": "express", "offered": 100},
    ]
    pct_cols = [
        f"{step}_pct"
        for step in ("views", "clicks", "simulator", "review", "originated")
    ]
    conversion_df = reports(cohort_cube=cells).stage_conversion()
    assert pick(conversion_df, *pct_cols, product="fixed_term") == [
        (62.5, 37.5, 25, 0, 12.5)
    ]


def test_monthly_largest_drop_breaks_ties_by_earliest_step(reports):
    dashboards = reports(
        monthly_cube=[{"offered": 95}, {"offered": 5, "step": 4, "originated": 4}],
        exposure_cube=[{"views_all": 80, "views": 20, "clicks": 20}],
    )
    assert pick(dashboards.monthly_largest_drop(), "step_name", "drop_pct") == [
        ("Clicks", 75)
    ]


def test_placement_panels_apply_user_class_filter_to_cohorts_but_not_universe(reports):
    base_cell = {"segment": "2.SMB", "entity_type": "person", "step": 4}
    panels_df = reports(
        cohort_cube=[
            base_cell
            | {"first_credit": 1, "offered": 1, "originated": 1, "credit_usd": 50},
            base_cell
            | {"first_credit": 0, "offered": 3, "originated": 3, "credit_usd": 75},
            base_cell | {"step": 2, "offered": 4},
            {"offered": 12},
        ],
        universe_cube=[
            {"all_offered": 40, "all_originated": 10, "all_credit_usd": 500}
        ],
    ).placement_panels()
    metric_cols = (
        "offered",
        "review",
        "cvr",
        "ticket_usd",
        "offered_pct",
        "usd_pct",
        "new_pct",
    )
    filters = {"month": "2026-02", "product": "fixed_term", "segment": "2.SMB"}
    assert pick(panels_df, *metric_cols) == [(20, 4, 20, 31, 50, 25, 25)]
    assert pick(panels_df, *metric_cols, user_class="NEW") == [
        (1, 1, 100, 50, 2.5, 10, 100)
    ]
    assert pick(panels_df, *metric_cols, **filters, entity_type="person") == [
        (8, 4, 50, 31, 20, 25, 25)
    ]
    assert pick(panels_df, *metric_cols, **filters, entity_type="company") == [
        (0, 0, 0, 0, 0, 0, None)
    ]
