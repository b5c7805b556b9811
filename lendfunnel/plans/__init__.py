"""Lazy DataFrame transformations that build the four cubes from the source tables."""
