"""Default reference times for the named queries, fixed to keep results reproducible.

Each query also accepts its reference time as an argument. Jobs do not use these defaults: they use
the supplied time or the current time.
"""

from datetime import UTC, date, datetime

# The first daily load in the landing area, and the next scheduled load after the last one.
BEFORE_LOADS = datetime(2025, 3, 2, 6, tzinfo=UTC)
AFTER_LOADS = datetime(2025, 3, 30, 6, tzinfo=UTC)
# Midpoint of the load period.
MID_LOADS = datetime(2025, 3, 16, tzinfo=UTC)
# When the legacy warehouse was migrated.
MIGRATION = datetime(2024, 3, 1, 6, tzinfo=UTC)

# Models are trained on data before these cutoffs and evaluated on data after them.
HOLDOUT_START = datetime(2024, 7, 1, tzinfo=UTC)
HOLDOUT_END = datetime(2025, 1, 1, tzinfo=UTC)
FORECAST_START = date(2025, 1, 1)
