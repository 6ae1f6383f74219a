"""Constants for the monitoring programme: time zones, protocol cutover and form codes."""

from datetime import datetime

# Source timestamps are UTC. Reports show local time in columns with this suffix.
UTC = "UTC"
LOCAL_ZONE = "US/Pacific"
LOCAL_SUFFIX = "_Pacific"

# Surveys created at or after this UTC timestamp (local midnight) use the new counting protocol.
PROTOCOL_CUTOVER = datetime(2021, 11, 5, 7)

# Coded values stored by the field forms. The counting rules require an exact match.
YES, NO = "yes", "no"
MALE = "M"
FEMALE = "F"
JUVENILE = "J"
UNKNOWN_SEX = "Unk"
FRESH, DECOMPOSED = "Fresh", "Decomposed"
REDD_LABELS = ("Live Fish and Redd", "Redd")
SPECIES = ("Chum", "Coho", "Chinook", "Pink", "Steelhead")
FLOWS = ("Low", "Moderate", "High", "Flood")
VIEWING_CONDITIONS = ("Excellent", "Good", "Fair", "Poor")

# The edit type that deletes a record. All other types are upserts.
DELETE = "delete"
