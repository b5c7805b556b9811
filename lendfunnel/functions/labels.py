"""Display labels for cubes and dashboards."""

from __future__ import annotations

from lendfunnel.functions.expressions import recode

# Seller segments and application stages. The leading digit makes them sort in business order.
SEGMENT_LABELS = {
    "LONGTAIL": "1.LONGTAIL",
    "SMB": "2.SMB",
    "BIG SELLERS": "3.BIG SELLERS",
}
STAGE_LABELS = {
    0: "0.ERROR",
    1: "1.ADMIN",
    2: "2.ONBOARDING",
    3: "3.SIMULADOR",
    4: "4.RYC",
    5: "5.CONGRATS",
}
NOT_ENTERED_LABEL = "0.SIN INGRESO"

# Month names and the "no filter" label are in Spanish, the language of the dashboards.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
NO_FILTER_LABEL = "Todos"

# The sources use two encodings each for first-time and returning borrowers.
NEW, OLD = "NEW", "OLD"
USER_CLASSES = {"1": NEW, "NEW": NEW, "0": OLD, "OLD": OLD}


def stage_label(step: str) -> str:
    """Map an application step to its label. Unknown and null steps map to "not entered"."""
    return recode(step, STAGE_LABELS, NOT_ENTERED_LABEL)


def month_name(day: str) -> str:
    """Return the month name for a date, or ``?`` if the date is null."""
    return recode(f"month({day})", dict(enumerate(MONTH_NAMES, start=1)), "?")


def strip_sort_prefix(label: str) -> str:
    """Remove the sort prefix (a digit and a dot) from a label."""
    return f"regexp_replace({label}, '^[0-9][.]', '')"


def user_class(flag: str) -> str:
    """Normalise a borrower flag to ``NEW`` or ``OLD``, or null if it is not recognised."""
    return recode(f"CAST({flag} AS STRING)", USER_CLASSES)
