"""Run parameters shared by the scheduled jobs."""

from __future__ import annotations

# The scheduled run instant used when a caller passes none; jobs never read the
# wall clock, so a rerun with the same instant reproduces the same tables.
RUN_AS_OF = "2026-03-01 12:00:00"

# Instant at which the live activity counters are evaluated by default.
COUNTERS_AT = "2026-02-28 18:00:00"

# The day from which churn is foretold: four weeks before the run, so that it can be judged.
CHURN_AS_OF = "2026-02-01 00:00:00"
