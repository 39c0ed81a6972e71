"""Reading zone-less ISO-8601 text into TIMESTAMP_NTZ without raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, 'T' or one space, HH:MM:SS, optional '.' and 1 to 6 digits (ASCII digits only).
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_iso_timestamp(text: Column) -> Column:
    """The wall-clock time the text names, or NULL for other layouts and impossible dates."""
    return F.when(text.rlike(ISO_LOCAL), F.replace(text, F.lit(" "), F.lit("T")).try_cast("timestamp_ntz"))
