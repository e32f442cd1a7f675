"""Operators for preparing training text: search, de-duplication, filtering, tokens and packing."""
