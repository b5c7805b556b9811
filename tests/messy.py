"""Generate random source tables with as many edge cases as the schemas allow.

Values come from small pools, so ties, duplicate keys and boundary dates are common. Every nullable
column contains some nulls, and the data is skewed: one customer has about a third of all rows.
"""

import random
from datetime import datetime, time, timedelta

from lendfunnel.config import APPLICATION_PAGES, CAMPAIGN
from tests.building import LINE_PAYLOAD, VIEW_PAYLOAD, day

CUSTOMERS = [7] * 7 + [0, -3, 2**53 + 1, *range(10, 21)]
SITES = ["SA"] * 8 + ["SB"] * 3 + ["SD", "SX", "sa", "SA "]
PRODUCTS = [
    *CAMPAIGN.products * 3,
    "consumer",
    "consumer",
    "vehicle",
    "invoice_advance",
    "Express",
]
DAYS = [
    day(start) + timedelta(offset)
    for start in (
        "2025-12-30",
        "01-19",
        "01-27",
        "02-26",
        "03-04",
        "05-13",
        "05-29",
        "06-13",
    )
    for offset in range(5)
]
AMOUNTS = [0, 0.25, 0.5, 0.5, -0.5, 1.5, 100, 100, -250.75, 1234.56, 98765432.1]
USER_STATUSES = [
    "1",
    "0",
    "NEW",
    "OLD",
    "new",
    "",
    " 1 ",
    'a,"b"\nñ\\',
    "x\r\ny",
    "ALL",
    "#",
]

# Synthetic payloads that are deliberately malformed or misleading.
EDGE_CASE_PAYLOADS = [
    '{"component_id":"credit_card","slot":3}',
    '{"slot":3,"component_id":"credit\\u005fcard"}',
    ' {\n"component\\u005fid" : "credit_card" } ',
    '{"component_id":"credit_card","credit_line":"long_term"}',
    '{"component_id":"credit_card","session":"cut of',
    '{"component_id":"credit_card"} trailing',
    "{'component_id':'credit_card'}",
    '[{"component_id":"credit_card"}]',
    '{"inner":{"component_id":"credit_card","credit_line":{"product":"long_term"}}}',
    '{"credit_line":{"product":"long_term"},"months":',
    '{"credit_line":[{"product":"long_term"}]}',
    '{"component_id":"Credit_Card"}',
    "{}",
    "null",
    "",
]


def generate_messy_tables(seed):
    """Return a mapping from each source table name to its rows as a list of dicts."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.04 else rng.choice(values)

    def make_timestamp(event_date):
        return event_date and datetime.combine(
            event_date, rng.choice([time.min, time(12), time.max])
        )

    def make_table(size, make_row, with_duplicates=True):
        records = [
            {"cust_id": choice_or_null(CUSTOMERS), "site": choice_or_null(SITES)}
            | make_row(n)
            for n in range(size)
        ]
        return (
            records + rng.choices(records, k=size // 8) if with_duplicates else records
        )

    def make_log_fields(date_column, event_date):
        load_delay = timedelta(rng.choice([0, 0, 0, 3, 45]))
        return {
            date_column: event_date,
            "loaded_ts": make_timestamp((event_date or DAYS[0]) + load_delay),
        }

    def make_tracking_event(_):
        path = choice_or_null(
            [CAMPAIGN.view_path] * 9 + [*CAMPAIGN.line_steps, "/seller_line/hub"]
        )
        valid_payload = VIEW_PAYLOAD if path == CAMPAIGN.view_path else LINE_PAYLOAD
        return make_log_fields("event_date", rng.choice(DAYS)) | {
            "usr": choice_or_null([{"user_id": choice_or_null(CUSTOMERS)}]),
            "path": path,
            "event_data": choice_or_null([valid_payload] * 15 + EDGE_CASE_PAYLOADS),
        }

    def make_click(_):
        return make_log_fields("click_date", choice_or_null(DAYS)) | {
            "card_key": f"card_{choice_or_null(PRODUCTS)}"
        }

    def make_visit(_):
        id_format = rng.choice(
            ["{}"] * 12 + [" {}", "0{}", "+{}", "{}.0", "{}\n", "guest", ""]
        )
        return make_log_fields("nav_date", choice_or_null(DAYS)) | {
            "cust_id": choice_or_null(
                [id_format.format(rng.choice(CUSTOMERS))] * 20 + ["9" * 25, "-0"]
            ),
            "step": choice_or_null([None, -1, 0, 1, 1, 2, 2, 3, 3, 3, 4, 5, 9]),
            "path": choice_or_null(
                [f"/{rng.choice(PRODUCTS)}/{rng.choice(APPLICATION_PAGES)}"]
            ),
        }

    def make_lending_fields():
        return {
            "product": choice_or_null(PRODUCTS),
            "created_date": choice_or_null(DAYS),
            "amount_lc": choice_or_null(AMOUNTS),
            "amount_usd": choice_or_null(AMOUNTS),
        }

    def make_offer(n):
        return make_lending_fields() | {
            "offer_id": n,
            "category": choice_or_null(["standard", "standard", "Early renewal"]),
            "is_duplicate": choice_or_null([0] * 9 + [1]),
            "user_status": choice_or_null(USER_STATUSES),
            "status": choice_or_null(["APPROVED", "CLOSED", "closed"]),
            "expiry_date": choice_or_null([*DAYS, day("2099-12-31")]),
            "finished_date": choice_or_null(DAYS),
        }

    offers = make_table(700, make_offer, with_duplicates=False)

    def make_credit(n):
        accepted_offer = rng.choice(offers[:400])
        return {
            **make_lending_fields(),
            **{
                key: accepted_offer[key]
                for key in ("cust_id", "site", "product")
                if rng.random() < 0.9
            },
            "credit_id": n,
            "offer_id": choice_or_null([accepted_offer["offer_id"]] * 9 + [-1]),
            "first_credit": choice_or_null([0, 0, 1, 1, 2]),
            "status": choice_or_null(
                ["ACTIVE", "PAID", "PAID", "CANCELLED", "pending"]
            ),
            "product_code": choice_or_null(["STD", "STD", "X_REFI", "refi"]),
            "old_credit_id": choice_or_null([None, n - 1, n - 1, n - 1, n + 1, 5, -9]),
            "renewal_site": choice_or_null(SITES),
            "additional_lc": choice_or_null(AMOUNTS),
        }

    credits = make_table(700, make_credit, with_duplicates=False)
    credits += [
        original | {"credit_id": 1000 + n, "first_credit": choice_or_null([0, 1])}
        for n, original in enumerate(credits[:150])
    ]

    def make_snapshot_factory(**value_pools):
        months = [202512, *range(202601, 202607)] * 4 + [202613, 0]
        return lambda _: {"month_id": rng.choice(months)} | {
            column: choice_or_null(values) for column, values in value_pools.items()
        }

    def make_offer_version(_):
        return {
            "offer_id": choice_or_null(range(-5, 40)),
            "valid_from": choice_or_null(DAYS),
            "valid_to": choice_or_null([*DAYS, day("2099-12-31")]),
            "status": choice_or_null(
                ["ACTIVE", "ACTIVE", "EXPIRED", "CANCELLED-MODIF", "expired"]
            ),
            "amount_lc": choice_or_null(AMOUNTS),
            "product_type": choice_or_null([4, 4, 4, 1]),
        }

    def make_purchase(_):
        return {
            "purchase_ts": make_timestamp(choice_or_null(DAYS)),
            "amount_lc": choice_or_null(AMOUNTS),
            "status": choice_or_null(
                ["processed", "Pending", "NORMAL", "normal ", "rejected"]
            ),
        }

    def make_entity(cust_id):
        accounts = [
            choice_or_null(
                [{"site": choice_or_null(SITES), "created_date": choice_or_null(DAYS)}]
            )
            for _ in range(rng.randrange(9))
        ]
        entity_type = choice_or_null(["person", "person", "company", "ALL"])
        return {
            "cust_id": cust_id,
            "entity_type": entity_type,
            "card_accounts": choice_or_null([accounts]),
        }

    def make_holdout_participant(n):
        dates = {
            column: choice_or_null(DAYS) for column in ("view_date", "credit_date")
        }
        return (
            make_lending_fields()
            | dates
            | {"cust_id": n, "withheld": rng.random() < 0.3}
        )

    make_segment_snapshot = make_snapshot_factory(
        segment=["LONGTAIL", "SMB", "BIG SELLERS", "OTHER", "smb"],
        cust_type=["SELLER"] * 5 + ["BUYER", "seller"],
    )
    return {
        "tracks": make_table(2500, make_tracking_event),
        "card_clicks": make_table(1500, make_click),
        "nav_steps": make_table(900, make_visit),
        "offers": offers,
        "credits": credits,
        "seller_segments": make_table(500, make_segment_snapshot),
        "seller_units": make_table(
            500, make_snapshot_factory(unit=["online"] * 5 + ["transfers", "Online"])
        ),
        "entities": [make_entity(cust_id) for cust_id in sorted(set(CUSTOMERS) - {10})],
        "fx_rates": [
            {
                "site": site,
                "rate_date": rate_date,
                "rate": choice_or_null([0, 2, 3, 3, 6, 0.125, 712.345678]),
            }
            for site in sorted(set(SITES))
            for rate_date in DAYS
            if rng.random() < 0.7
        ],
        "debt_history": make_table(
            120,
            lambda _: {
                "snapshot_ts": make_timestamp(choice_or_null(DAYS)),
                "balance_lc": choice_or_null(AMOUNTS),
            },
        ),
        "offer_versions": make_table(150, make_offer_version),
        "card_purchases": make_table(600, make_purchase),
        "card_holdout": make_table(
            200, make_holdout_participant, with_duplicates=False
        ),
    }
