"""Season reports, data checks and run analytics for fish spawning surveys, on PySpark."""

__version__ = "0.1.0"
