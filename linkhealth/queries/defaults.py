"""Default run settings for queries."""

from datetime import date

from linkhealth.settings import RunSettings

# A fixed run date keeps results on stored tables reproducible. The CLI defaults to today instead.
DEFAULT_SETTINGS = RunSettings(run_date=date(2024, 1, 30))
