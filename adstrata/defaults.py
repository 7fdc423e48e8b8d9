"""Default job parameters.

The values are fixed so that a job called without arguments is reproducible. Jobs accept them as
keyword arguments, and the scheduled commands pass the actual current time.
"""

from datetime import date, datetime, timezone

# The job's run timestamp, written to `loaded_at` and `last_synced_at`.
NOW = datetime(2025, 6, 6, 6, tzinfo=timezone.utc)

# The reference date for lookback windows.
AS_OF = NOW.date()

# The cutoff between the backfill and the incremental load in two-step jobs.
BACKFILL_END = datetime(2025, 5, 20, tzinfo=timezone.utc)

# Models train on dates before this one and score the rest.
SCORING_START_DATE = date(2025, 5, 20)

# The timestamp for point-in-time reconstruction of the hierarchy.
POINT_IN_TIME = datetime(2025, 4, 30, 12, tzinfo=timezone.utc)

# The tenants that receive extracts.
TENANTS = ("alder", "birch", "cedar")
