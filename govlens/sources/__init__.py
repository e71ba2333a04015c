"""Readers, loaders and writers for the governance inputs and reports."""
