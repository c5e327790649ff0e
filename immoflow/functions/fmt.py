"""Display formatting of money and figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_cad(c) -> Column:
    """French-Canadian whole dollars: rounded half to even, groups of three digits separated
    by a no-break space, then a no-break space and ``$`` (549000.5 gives ``549 000 $``)."""
    grouped = F.format_number(_c(c), 0)
    return F.concat(F.translate(grouped, ",", NBSP), F.lit(NBSP + "$"))


def format_grouped_2(c, suffix: str = "") -> Column:
    """Two decimals rounded half to even from the exact binary value, ``,`` between groups of
    three digits and ``.`` before the decimals (1353566.9 gives ``1,353,566.90``)."""
    return F.concat(F.format_number(_c(c), 2), F.lit(suffix))


def format_plain_2(c) -> Column:
    """Two decimals, no grouping, rounded half to even."""
    return F.call_function("format_number", _c(c), F.lit("0.00"))


def ntz_literal(ts) -> Column:
    """A wall-clock timestamp literal without time zone, independent of the session's zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
