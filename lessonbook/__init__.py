"""lessonbook: analytics and batch data jobs for studios that run recurring lessons.

Plan pricing, earnings and attendance reports, make-up ledgers, progress-note
trends, request validation, batch change application and check-in processing,
all as Spark DataFrame jobs over whole tables.
"""

__version__ = "0.1.0"
