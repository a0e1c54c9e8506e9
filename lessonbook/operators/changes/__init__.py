"""Batch change application: a table of requests applied to a stored table at once.

Each operator returns the new table and one outcome per request. Rules that
hold across all of them:

* invalid requests are set aside first;
* among requests for the same key, the lowest ``seq`` wins for inserts and
  claims and the highest for updates and upserts, decided with partial
  ``min``/``max`` aggregates and a semi join rather than per-key windows;
* conflicts are tested against the stored table as it was before the batch;
* a new row's id is ``max(stored id) + seq`` (``seq`` is unique), so ids are
  fresh, deterministic and need no global numbering.
"""
