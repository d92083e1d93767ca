"""Fixed dates used by the named queries to replay historical warehouse loads.

Jobs never read the wall clock for business logic: they take ``run_at`` or ``today`` from the caller,
so every run is reproducible. The named queries pass in the dates below.
"""

from datetime import date, datetime

TODAY = date(2025, 4, 1)

RUN_TIMES = (datetime(2024, 7, 1), datetime(2025, 1, 1), datetime(2025, 4, 1))
