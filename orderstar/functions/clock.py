"""Clock parameters as Spark literals.

Times in the star schema are wall-clock values without a zone
(``timestamp_ntz``).  A Python ``datetime`` handed to ``F.lit`` would pass
through the Python process's and the session's time zones; building the
literal from its ISO text keeps the value exactly as given, whatever the
cluster's zone settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal holding ``value`` as written (a date means midnight)."""
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
