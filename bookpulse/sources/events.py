"""Status-event files: CSV with CRLF record ends and quoted multi-line notes.

Each file body is split into records and fields with linear-time patterns
(possessive quantifiers, so long quoted notes never recurse), inside the
row that holds the file; only then are records exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.clock import local_text_to_utc

# One record: quoted fields (which may hold line breaks and doubled quotes)
# or runs of other characters up to the line end.
_RECORD = r'((?:"(?:[^"]++|"")*+"|[^"\r\n]++)++)'
# One field of a record, with the comma that precedes it; the first is given one.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
EVENT_FIELDS = ["timestamp", "symbol", "event_type", "spread", "diff", "status", "notes"]


def _unquote(f: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(f.startswith('"'), F.regexp_replace(inner, "\r\n?", "\n")).otherwise(f)


def parse_event_files(event_files: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """One row per event record (path, row_no, timestamp, symbol, event_type, spread, diff, status, notes)."""
    records = F.regexp_extract_all(F.col("body"), F.lit(_RECORD), 1)
    f = event_files.select("path", records.alias("_recs"))
    r = f.select("path", F.posexplode("_recs").alias("_i", "_rec")).filter(F.col("_i") > 0)
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "_rec"), F.lit(_FIELD), 1), _unquote)
    r = r.select("path", F.col("_i").cast("int").alias("row_no"), fields.alias("_f"))

    def field(name: str) -> Column:
        v = F.try_element_at(F.col("_f"), F.lit(EVENT_FIELDS.index(name) + 1))
        return F.when(v != "", v)

    def num(name: str) -> Column:
        v = field(name)
        return F.when(v.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), v.try_cast("double"))

    return r.select(
        "path",
        "row_no",
        local_text_to_utc(field("timestamp"), cfg.offset_seconds).alias("timestamp"),
        field("symbol").alias("symbol"),
        F.coalesce(F.try_element_at(F.col("_f"), F.lit(3)), F.lit("")).alias("event_type"),
        num("spread").alias("spread"),
        num("diff").alias("diff"),
        field("status").alias("status"),
        field("notes").alias("notes"),
    )
