"""Reusable DataFrame transformations, all composable with ``DataFrame.transform``."""
