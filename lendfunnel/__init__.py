"""Funnel, attribution and penetration analytics for a lending campaign, on PySpark."""

from lendfunnel.config import CAMPAIGN, Campaign

__all__ = ["CAMPAIGN", "Campaign"]
