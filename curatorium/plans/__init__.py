"""End-to-end jobs: each reads a catalog, returns its result rows and the table changes it makes."""

import datetime as _dt

# Default run time and actor of the jobs when a caller gives none; results never read the clock.
RUN_TIME = _dt.datetime(2026, 1, 15, 12, 0, 0)
