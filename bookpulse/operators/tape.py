"""Trade tapes captured with successful books.

A tape is newest first and shows only times of day. Its trades are parsed
inside the capture row; the part that belongs to the capture's local day is
found with array functions on the same row (no window, no shuffle): the
tape is dropped when its newest trade is later in the day than the capture,
and otherwise is cut before the first trade whose time is later than the
one printed above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.arrays import built_once, let
from bookpulse.functions.clock import local_day_start_utc, local_seconds_of_day
from bookpulse.functions.numbers import round_to_decimal
from bookpulse.operators.markets import currency_sign, spike_threshold
from bookpulse.sources.captures import parse_tape

KEY = ["symbol", "check_ts"]


def with_tape(df: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Add ``tape`` (parsed rows), ``lines``, ``kept_n``, ``ahead`` and ``cut``.

    Expects ``tape_text`` and ``captured_at``; rows without a tape are dropped.
    """
    return _parsed(df.filter(F.col("tape_text").isNotNull()), cfg)


def with_spiked_hours(df: DataFrame, cfg: HealthConfig = DEFAULT) -> DataFrame:
    """Replace ``tape_text`` by ``spiked``: today's hours whose traded value reaches the market's threshold.

    An array of hour, trade_count, total_value and currency, empty where
    there is no tape. It is made inside the row, so the tape goes no further.
    """
    trades = F.slice("tape", 1, "kept_n")

    def hour_of(trade: Column) -> Column:
        return (trade["secs"] / 3600).cast("int")

    def total(hour: Column) -> Column:
        own = F.filter(trades, lambda trade: hour_of(trade) == hour)
        value = F.aggregate(
            own,
            F.lit(0).cast("decimal(38,2)"),
            lambda sum_, trade: (sum_ + trade_value(trade["price"], trade["amount"])).cast("decimal(38,2)"),
        )
        return F.struct(
            hour.alias("hour"),
            F.size(own).cast("long").alias("trade_count"),
            value.alias("total_value"),
            currency_sign(F.col("symbol")).alias("currency"),
        )

    hours = F.transform(F.array_sort(F.array_distinct(F.transform(trades, hour_of))), total)
    spiked = F.filter(hours, lambda hour: hour["total_value"] >= spike_threshold(F.col("symbol")))
    none = F.array().cast("array<struct<hour:int,trade_count:bigint,total_value:decimal(38,2),currency:string>>")
    return _parsed(df, cfg).withColumn("spiked", F.coalesce(spiked, none)).drop(
        "tape_text", "tape", "ahead", "kept_n", "cut", "lines"
    )


def _parsed(d: DataFrame, cfg: HealthConfig) -> DataFrame:
    now_secs = local_seconds_of_day(F.col("captured_at"), cfg.offset_seconds)

    def cut_point(rows: Column) -> Column:
        later = F.transform(rows, lambda r, i: (i > 0) & (r["secs"] > F.get(rows, i - 1)["secs"]))
        first_later = F.array_position(later, F.lit(True))
        ahead = (F.size(rows) > 0) & (F.get(rows, 0)["secs"] > now_secs)
        kept = F.when(ahead, F.lit(0)).when(first_later > 0, first_later - 1).otherwise(F.size(rows))
        return F.struct(
            rows.alias("tape"),
            ahead.alias("ahead"),
            kept.cast("int").alias("kept_n"),
            (~ahead & (first_later > 0)).alias("cut"),
        )

    d = d.withColumn("_t", built_once(("tape", cfg), lambda: let(parse_tape(F.col("tape_text"), cfg.tape_book_grammar), cut_point)))
    return d.select(
        "*",
        F.col("_t.tape").alias("tape"),
        F.col("_t.ahead").alias("ahead"),
        F.col("_t.kept_n").alias("kept_n"),
        F.col("_t.cut").alias("cut"),
        F.size(F.split(F.col("tape_text"), "\n")).cast("long").alias("lines"),
    ).drop("_t")


def trade_value(price: Column, amount: Column) -> Column:
    """price * amount as doubles, rounded to cents as the nearest decimal of the product."""
    return round_to_decimal(price * amount, 2, 28)


def alike_counted(trades: Column) -> Column:
    """Equal trades as one, with their number ``n``, counted inside the row.

    Sorting brings them together; each run of equal trades ends where the next one differs.
    """

    def runs(rows: Column) -> Column:
        ends = F.filter(F.transform(rows, lambda _, i: i), lambda i: ~F.get(rows, i).eqNullSafe(F.get(rows, i + 1)))
        return let(ends, lambda at: F.transform(at, lambda end, k: counted(F.get(rows, end), end, F.get(at, k - 1))))

    def counted(trade: Column, end: Column, end_before: Column) -> Column:
        return trade.withField("n", (end - F.coalesce(end_before, F.lit(-1))).cast("long"))

    return let(F.sort_array(trades), runs)


def tape_rows(df: DataFrame, todays_only: bool, cfg: HealthConfig = DEFAULT, alike_once: bool = False) -> DataFrame:
    """One row per parsed trade (all of them, or only today's part).

    With ``alike_once``, trades of a tape alike in ``ts``, price and amount
    share a row, which has their number ``n`` in place of ``line_no``.
    """
    arr = F.slice(F.col("tape"), 1, F.col("kept_n")) if todays_only else F.col("tape")
    if alike_once:
        unknown = F.array_repeat(F.lit(None).cast("int"), F.size(arr))  # times of a tape without a time of capture
        secs = F.when(F.col("captured_at").isNotNull(), arr["secs"]).otherwise(unknown)
        arr = alike_counted(F.arrays_zip(secs.alias("secs"), arr["price"].alias("price"), arr["amount"].alias("amount")))
    e = df.select(*KEY, "captured_at", F.explode(arr).alias("r"))
    day0 = local_day_start_utc(F.col("captured_at"), cfg.offset_seconds)
    return e.select(
        *KEY,
        "captured_at",
        F.col("r.n" if alike_once else "r.line_no"),
        F.timestamp_micros(F.unix_micros(day0) + F.col("r.secs").cast("long") * 1_000_000).alias("ts"),
        F.col("r.price").alias("price"),
        F.col("r.amount").alias("amount"),
        F.col("r.secs").alias("secs"),
        trade_value(F.col("r.price"), F.col("r.amount")).alias("value"),
    )
