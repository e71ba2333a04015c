"""Operators for preparing training text at corpus scale: duplicates, leaks, secrets, licences, quality, mixing and chat data."""
