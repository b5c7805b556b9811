"""Analyses that supplement the cubes: audits, timing, reach and loan histories."""
