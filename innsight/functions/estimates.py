"""Seeded noise and bounded availability estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def noise_u(seed: int, room_id, day) -> Column:
    """Uniform [0, 1) noise from md5('<seed>|<room_id>|<yyyy-MM-dd>').

    The first 8 hex digits of the digest, read as an integer and divided by
    2^32. The same inputs always give the same value, on any engine.
    """
    key = F.concat_ws("|", F.lit(str(seed)), _col(room_id).cast("string"),
                      F.date_format(_col(day), "yyyy-MM-dd"))
    head = F.substring(F.md5(key), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)


def bounded_estimate(avg, variation, cap, u) -> Column:
    """avg + (2u - 1) * variation, rounded half to even, kept within [0, cap].

    A NULL variation counts as 0 and a NULL cap as 0.
    """
    raw = _col(avg) + (F.lit(2.0) * _col(u) - F.lit(1.0)) * F.coalesce(_col(variation), F.lit(0.0))
    rounded = F.bround(raw, 0)
    capped = F.least(F.greatest(rounded, F.lit(0.0)), F.coalesce(_col(cap), F.lit(0)).cast("double"))
    return capped.cast("int")
