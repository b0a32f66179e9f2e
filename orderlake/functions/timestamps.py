"""Order-time parsing.

Order times arrive as text. A value is a time only when it has exactly the
layout yyyy-MM-dd HH:mm:ss and names a real calendar instant; anything else
('31/12/2024 10:15:00', '2024-02-30 10:00:00', 'unknown') parses to null
instead of failing the job, so the row can be quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
_ORDER_TS_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_order_ts(text: str | Column) -> Column:
    """Zone-less timestamp of a yyyy-MM-dd HH:mm:ss text, null when invalid.

    The layout test rejects looser forms that a cast would accept (one-digit
    months, a 'T' separator); the cast rejects impossible dates and times.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_ORDER_TS_LAYOUT), t.try_cast("timestamp_ntz"))


def format_order_ts(ts: str | Column) -> Column:
    """The text form of an order time, as landed files carry it."""
    return F.date_format(ts, ORDER_TS_FORMAT)


def order_year(ts: str | Column) -> Column:
    return F.year(ts).cast("int")


def order_month(ts: str | Column) -> Column:
    return F.month(ts).cast("int")
