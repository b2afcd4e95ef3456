"""Operators: DataFrame-to-DataFrame transforms of the fleet model."""
