"""Cross-survey analytics: abundance, run timing, effort, redds and crews.

These queries use the data as entered: orphan records are excluded, resubmitted records are not
deduplicated, and names and codes are matched exactly. Live fish are counted only on visits that
pass ``filter_countable_visits``. Records are aggregated per visit or per day before any window
function, so a window partition has at most one row per calendar day and species.
"""
