"""Batch jobs that keep stored outputs up to date."""
