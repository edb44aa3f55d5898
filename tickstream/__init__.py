"""tickstream: exchange trade analytics on Spark.

The package turns a raw exchange trade feed into per-symbol minute and hour
bars and last prices, keeps them in keyed tables that are safe to replay
into, and answers the time-windowed trade reports over those tables.

Layout:

* ``functions``  column expressions (strict JSON fields, trade times, price text)
* ``sources``    readers for the feed, the trade topic and the keyed stores
* ``operators``  DataFrame -> DataFrame transforms (decode, validate, bars, prices, reports)
* ``plans``      named batch jobs over a folder of tables
* ``streaming``  Structured Streaming jobs (bar aggregation, price cache, feed ingest)
"""

from tickstream.session import ensure_utc, work_root, new_run_dir

__all__ = ["ensure_utc", "work_root", "new_run_dir"]
