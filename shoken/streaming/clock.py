"""Wall-clock (TIMESTAMP_NTZ) <-> instant (TIMESTAMP) conversion for event-time operators.

Watermarks and time windows need TIMESTAMP columns. The chain's times are wall
clock without a zone, so they are mapped to instants by plain microsecond
arithmetic from the epoch (as if UTC) and mapped back the same way: the result
does not depend on the session time zone or its daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_instant(c: Column) -> Column:
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c))


def to_wall_clock(c: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH))
