"""Select daily log files by logical date, for incremental runs and backfills.

Daily files are laid out as ``<root>/YYYY/MM/YYYY-MM-DD-events.json``. A run
for a date range names exactly the files of those dates, so Spark reads only
the files it needs.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.text_lines import read_text_lines

DAILY_LAYOUT = "{root}/{d:%Y}/{d:%m}/{d:%Y-%m-%d}-events.json"


def dated_paths(root: str, first, last, layout: str = DAILY_LAYOUT) -> list:
    """The file paths of every logical date from ``first`` to ``last`` inclusive."""
    first = dt.date.fromisoformat(str(first))
    last = dt.date.fromisoformat(str(last))
    if last < first:
        raise ValueError("last date is before first date")
    days = (last - first).days + 1
    return [layout.format(root=root.rstrip("/"), d=first + dt.timedelta(days=i))
            for i in range(days)]


def read_dated_lines(spark: SparkSession, root: str, first, last) -> DataFrame:
    """(log_file, line_no, line) of the daily files dated ``first`` .. ``last``, at any depth below ``root``.

    Only files named for a date of the range, in that date's ``YYYY/MM`` folder, are
    read. A date without files gives no rows; a missing ``root`` or an unreadable file raises.
    """
    names = [path.rsplit("/", 1)[-1] for path in dated_paths(root, first, last)]
    lines = read_text_lines(spark, root, f"{{{','.join(names)}}}")
    return lines.where(F.col("log_file").rlike(r"(^|/)(\d{4})/(\d{2})/\2-\3-\d{2}-events\.json$"))
