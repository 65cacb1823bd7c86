"""Operators on DataFrames of points, whose vectors are in a ``features ARRAY<DOUBLE>`` column."""
