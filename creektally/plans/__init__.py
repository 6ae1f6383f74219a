"""Counting rules, tables and output jobs for the season report."""
