"""Default parameters of the jobs.

A job run without arguments reports as the studio's manager for these
periods; pass other values to report on other days, months or viewers.
"""

from __future__ import annotations

import datetime as dt

from lessonbook.operators.scope import Viewer

MANAGER_VIEW = Viewer.manager(1)
INSTRUCTOR_VIEW = Viewer.instructor(2)

PERIOD_START = dt.date(2025, 2, 1)
PERIOD_END = dt.date(2025, 2, 28)
REPORT_DAY = dt.date(2025, 2, 10)

FIRST_MONTH = dt.date(2024, 1, 1)
LAST_MONTH = dt.date(2025, 12, 1)

DROP_IN_START = dt.date(2025, 1, 1)
DROP_IN_END = dt.date(2025, 3, 31)

MAKEUP_REF_DATE = dt.date(2024, 2, 1)
BACKLOG_AS_OF = dt.date(2025, 12, 31)

AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)
CHALLENGE_PURGE_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
