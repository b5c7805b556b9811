"""Builders for small, synthetic source tables used in tests.

Unless overridden, rows default to customer 1, site SA and the fixed-term product.
"""

import json
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendfunnel.sources.tables import ALL_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
    "struct<user_id:bigint>": pa.struct([("user_id", pa.int64())]),
    "array<struct<site:string,created_date:date>>": pa.list_(
        pa.struct([("site", pa.string()), ("created_date", pa.date32())])
    ),
}
VIEW_PAYLOAD = json.dumps({"component_id": "credit_card"})
LINE_PAYLOAD = json.dumps({"credit_line": {"product": "long_term"}})


def day(date_str):
    """Parse a full ISO date, or ``MM-DD`` as a date in 2026."""
    return date_str and date.fromisoformat(
        date_str if len(date_str) == 10 else f"2026-{date_str}"
    )


def parse_date_at_noon(date_str):
    return datetime.combine(day(date_str), time(12))


def write_table(path, name, records):
    """Write dicts to one Parquet file using the named table's schema. Omitted columns are null."""
    columns = {}
    for column, data_type in ALL_TABLES[name].columns.items():
        values = [record.get(column) for record in records]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[column] = pa.array(values, ARROW_TYPES[data_type])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_sources(folder, **tables):
    """Write every source table, empty unless provided, and return the folder path."""
    for name in ALL_TABLES:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def sellers(*cust_ids, site="SA", months=range(202601, 202607), segment="SMB"):
    """Build the segment and unit snapshot rows that make the given customers eligible."""
    keys = [
        {"cust_id": c, "site": site, "month_id": m} for c in cust_ids for m in months
    ]
    return {
        "seller_segments": [
            {**key, "segment": segment, "cust_type": "SELLER"} for key in keys
        ],
        "seller_units": [{**key, "unit": "online"} for key in keys],
    }


def view(date_str, cust_id=1, **overrides):
    return {
        "event_date": day(date_str),
        "site": "SA",
        "usr": {"user_id": cust_id},
        "path": "/summary/component",
        "event_data": VIEW_PAYLOAD,
        "loaded_ts": parse_date_at_noon(date_str),
    } | overrides


def make_credit_line_visit(date_str, page, cust_id=1):
    return view(date_str, cust_id, path=f"/seller_line/{page}", event_data=LINE_PAYLOAD)


def click(date_str, product="fixed_term", **overrides):
    return {
        "cust_id": 1,
        "site": "SA",
        "click_date": day(date_str),
        "card_key": f"card_{product}",
        "loaded_ts": parse_date_at_noon(date_str),
    } | overrides


def touches(*dates):
    """Build ``tracks`` and ``card_clicks`` rows with one view and one click per date."""
    return {
        "tracks": [view(d) for d in dates],
        "card_clicks": [click(d) for d in dates],
    }


def visit(date_str, step, path, **overrides):
    return {
        "cust_id": "1",
        "site": "SA",
        "nav_date": day(date_str),
        "step": step,
        "path": path,
        "loaded_ts": parse_date_at_noon(date_str),
    } | overrides


def offer(offer_id, date_str, amount=1000, **overrides):
    return {
        "offer_id": offer_id,
        "cust_id": 1,
        "site": "SA",
        "product": "fixed_term",
        "created_date": day(date_str),
        "category": "standard",
        "amount_lc": amount,
        "amount_usd": amount,
        "is_duplicate": 0,
        "user_status": "1",
        "status": "APPROVED",
    } | overrides


def credit(credit_id, date_str, amount=100, **overrides):
    return {
        "credit_id": credit_id,
        "offer_id": 1,
        "cust_id": 1,
        "site": "SA",
        "product": "fixed_term",
        "created_date": day(date_str),
        "amount_lc": amount,
        "amount_usd": amount,
        "first_credit": 1,
        "status": "ACTIVE",
        "product_code": "STD",
    } | overrides


def make_offer_version(offer_id, start_date, end_date, **overrides):
    return {
        "offer_id": offer_id,
        "cust_id": 1,
        "site": "SA",
        "valid_from": day(start_date),
        "valid_to": day(end_date),
        "status": "ACTIVE",
        "amount_lc": 1000,
        "product_type": 4,
    } | overrides


def make_debt_snapshot(date_str, balance, cust_id=1):
    return {
        "cust_id": cust_id,
        "snapshot_ts": parse_date_at_noon(date_str),
        "balance_lc": balance,
    }


def rate(date_str, value, site="SA"):
    return {"site": site, "rate_date": day(date_str), "rate": value}


def make_purchase(date_str, amount, **overrides):
    return {
        "cust_id": 1,
        "site": "SA",
        "purchase_ts": parse_date_at_noon(date_str),
        "amount_lc": amount,
        "status": "processed",
    } | overrides


def make_cardholder(*opening_dates, cust_id=1):
    accounts = [{"site": "SA", "created_date": day(d)} for d in opening_dates]
    return {"cust_id": cust_id, "entity_type": "person", "card_accounts": accounts}
