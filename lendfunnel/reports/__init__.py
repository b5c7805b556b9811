"""Dashboard metrics, precomputed from the cubes for every filter combination.

Reports sum cube rows without deduplicating customers, so a seller counts once per product and
month. Local-currency amounts are summed across sites without conversion, so they are only
meaningful for a single site.
"""
