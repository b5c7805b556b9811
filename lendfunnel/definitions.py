"""Reference SQL definitions of the queries.

Each package's ``sql`` folder defines its queries for the default campaign in DuckDB SQL. The
definitions are deliberately unoptimised, using pairwise joins and explicit calendars, and the tests
compare the Spark jobs against them. A file declares its dependencies in ``-- uses:`` lines.
``name as of 2026-05-31`` provides ``earlier_name``, the same definition for a different run date.
``name loaded by 2026-05-31`` provides ``name_20260531``, which additionally reads only the log rows
loaded on or before that date.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from lendfunnel.config import CAMPAIGN
from lendfunnel.plans.events import EVENT_DATE_COLUMNS

_USES = "-- uses:"
_AS_OF = " as of "
_LOADED_BY = " loaded by "


def get_definition_sql(name: str) -> str:
    """Build a self-contained statement for a definition, over views named after source tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        if _AS_OF in cte_name:
            cte_name, run_date = cte_name.split(_AS_OF)
            ctes[f"earlier_{cte_name}"] = _get_definition_as_of(cte_name, run_date)
            return
        if _LOADED_BY in cte_name:
            cte_name, cutoff_date = cte_name.split(_LOADED_BY)
            load_filter = f"loaded_ts::DATE <= '{cutoff_date}'"
            log_ctes = (
                f"{log} AS (FROM main.{log} WHERE {load_filter})"
                for log in EVENT_DATE_COLUMNS
            )
            statement = f"WITH {', '.join(log_ctes)}\nFROM ({_get_definition_as_of(cte_name, cutoff_date)})"
            ctes[f"{cte_name}_{cutoff_date.replace('-', '')}"] = statement
            return
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES):
                for dependency in line.removeprefix(_USES).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = sql

    add_cte(name)
    ctes_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {ctes_sql}\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    """Return the names of all definitions, including those used only as dependencies."""
    return sorted(_find_sql_files())


def _get_definition_as_of(name: str, run_date: str) -> str:
    return get_definition_sql(name).replace(str(CAMPAIGN.run_date), run_date)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
