"""Cursor expressions: the (change stamp, id) position of an extraction."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The position before every row: extraction starts here when a domain
# has no ledger record yet.
START_TEXT = "1970-01-01T00:00:00"
START_ID = 0


@dataclass(frozen=True)
class Cursor:
    """A cursor held on the driver: stamp as ISO text, and an id."""

    ts: str
    last_id: int

    @classmethod
    def start(cls) -> "Cursor":
        return cls(START_TEXT, START_ID)

    @classmethod
    def of(cls, ts, last_id) -> "Cursor":
        if isinstance(ts, _dt.datetime):
            ts = ts.isoformat()
        return cls(ts, int(last_id))

    def ts_column(self) -> Column:
        return ntz_literal(self.ts)


def ntz_literal(text: str) -> Column:
    """A zone-less timestamp literal built from text (never from a zoned value)."""
    return F.lit(text).cast("timestamp_ntz")


def parse_cursor_text(col: Column | str) -> Column:
    """Read ISO cursor text (with or without a fraction) as timestamp_ntz."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp_ntz")


def after(cursor: Cursor, ts: str = "last_updated", id_col: str = "id") -> Column:
    """Rows strictly after the cursor: time first, then id.

    Written as an expanded OR so the Parquet and JDBC readers push it
    down; a NULL stamp never passes.
    """
    t = cursor.ts_column()
    return (F.col(ts) > t) | ((F.col(ts) == t) & (F.col(id_col) > F.lit(cursor.last_id)))


def after_columns(ts: Column, id_col: Column, cur_ts: Column, cur_id: Column) -> Column:
    """Same test as :func:`after` against cursor columns (for per-domain joins)."""
    return (ts > cur_ts) | ((ts == cur_ts) & (id_col > cur_id))


def _fields(c: Column):
    """Calendar fields of a zone-less timestamp.

    Fields are extracted directly; ``date_format`` would pass the value
    through the session time zone and move a time that falls in a
    daylight-saving gap by an hour.
    """
    sec = F.extract(F.lit("SECOND"), c)
    whole = F.floor(sec).cast("int")
    micros = ((sec - whole) * F.lit(1000000)).cast("int")
    return F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), whole, micros


def cursor_text(ts: Column | str) -> Column:
    """ISO text of a cursor time: seconds, plus six fraction digits when non-zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    y, mo, d, h, mi, s, us = _fields(c)
    base = F.format_string("%04d-%02d-%02dT%02d:%02d:%02d", y, mo, d, h, mi, s)
    text = F.when(us == 0, base).otherwise(F.concat(base, F.format_string(".%06d", us)))
    return F.when(c.isNotNull(), text)


def export_stamp(ts: Column | str) -> Column:
    """Compact export stamp 'yyyyMMddTHHmmss', fraction dropped."""
    c = F.col(ts) if isinstance(ts, str) else ts
    y, mo, d, h, mi, s, _ = _fields(c)
    return F.when(c.isNotNull(), F.format_string("%04d%02d%02dT%02d%02d%02d", y, mo, d, h, mi, s))
