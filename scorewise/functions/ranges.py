"""Fixed-width score ranges closed on the right.

With width ``w`` the first range is ``[0-w]`` and holds every score above
``-w`` up to ``w``; range ``b`` above it is ``[b*w+1-(b+1)*w]``. So at width
50 the scores 0 and 50 share ``[0-50]`` while 50.5 and 51 are in
``[51-100]``. ``width_bucket`` and ``floor(x / w)`` close ranges on the left
and would move every edge score, so neither is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def check_width(width: int) -> int:
    if isinstance(width, bool) or not isinstance(width, int) or width <= 0:
        raise ValueError(f"range width must be a positive integer, got {width!r}")
    return width


def range_index(score: Column | str, width: int) -> Column:
    """Range number of a score, or null when the score is dropped.

    ``ceil(score / w) - 1`` closes ranges on the right; -1 (scores in
    ``(-w, 0]``) folds into the first range and anything lower is dropped.
    NaN and infinities have no range, and neither have scores whose range
    bounds don't fit a 64-bit number.
    """
    check_width(width)
    s = F.col(score) if isinstance(score, str) else score
    counted = (s > F.lit(-float(width))) & (s < F.lit(9e18 - 2.0 * width))
    raw = F.ceil(F.when(counted, s) / F.lit(float(width))) - F.lit(1)
    return F.greatest(raw, F.when(counted, F.lit(0))).cast("bigint")


def range_label(index: Column | str, width: int) -> Column:
    """``[0-w]`` for the first range, ``[b*w+1-(b+1)*w]`` for range b."""
    check_width(width)
    b = F.col(index) if isinstance(index, str) else index
    low = F.when(b == 0, F.lit(0)).otherwise(b * width + 1)
    return F.format_string("[%d-%d]", low.cast("bigint"), ((b + 1) * width).cast("bigint"))
