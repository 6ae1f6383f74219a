"""Individual steps of the season job, runnable in isolation.

Each function applies a single step to full input tables and returns the result, usually alongside
the input values. Use them to trace a value in the report without running the whole job.
"""
