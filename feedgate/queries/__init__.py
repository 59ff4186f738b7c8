"""Predefined jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a warehouse or an export of its tables, and is never modified: a job that writes
uses a scratch warehouse initialized from it and reads its result back from there. Each ``*_sql``
module holds equivalent DuckDB queries for its sibling module, as an independent check.
"""

from datetime import date, datetime

from feedgate.model import Run

# Default business date and run for the sample feeds. Jobs accept overrides as arguments.
TODAY = date(2025, 9, 12)
EVENING_RUN = Run(datetime(2025, 9, 12, 20), TODAY)
