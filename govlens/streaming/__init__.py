"""Lineage reports maintained from the event stream."""
