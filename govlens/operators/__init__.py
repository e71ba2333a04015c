"""Governance operators: DataFrame in, DataFrame out."""
