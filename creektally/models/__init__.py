"""Fitted curves, trends, estimates and predictions.

Models are fitted from sums aggregated in Spark, so training scales like any grouped aggregation and
the results are deterministic.
"""
