"""Order-book metrics, computed per book from its array of levels.

A book's levels travel as one array column, so every metric here is a
projection: best prices, layers, in-band depth, depth-weighted spread,
imbalance and top of book need no shuffle and no join back to a levels
table. The same expressions serve batch and streaming jobs.

Level structs carry ``line_no``, ``side`` ('ask'/'bid'), ``price`` (may be
null), ``amount`` and ``total``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.config import DEFAULT, HealthConfig
from bookpulse.functions.arrays import built_once, let
from bookpulse.functions.numbers import round_half_binary




def _cmp(a: Column, b: Column) -> Column:
    return F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0))


def _rank_order(descending: bool):
    """Comparator: best price first (ascending asks, descending bids), nulls last, then line order."""

    def cmp(l: Column, r: Column) -> Column:
        lp, rp = l["price"], r["price"]
        price_cmp = _cmp(rp, lp) if descending else _cmp(lp, rp)
        return (
            F.when(lp.isNull() & rp.isNull(), _cmp(l["line_no"], r["line_no"]))
            .when(lp.isNull(), F.lit(1))
            .when(rp.isNull(), F.lit(-1))
            .when(price_cmp != 0, price_cmp)
            .otherwise(_cmp(l["line_no"], r["line_no"]))
        )

    return cmp


def ranked_sides(levels: Column) -> tuple[Column, Column]:
    """(asks, bids), each sorted best first with nulls last and ties in line order."""
    asks = F.array_sort(F.filter(levels, lambda v: v["side"] == "ask"), _rank_order(False))
    bids = F.array_sort(F.filter(levels, lambda v: v["side"] == "bid"), _rank_order(True))
    return asks, bids


def _notional_sum(side: Column, keep) -> Column:
    return F.aggregate(
        F.filter(side, lambda v: v["price"].isNotNull() & keep(v["price"])),
        F.lit(0.0),
        lambda acc, v: acc + v["price"] * v["amount"],
    )


def book_metrics(levels: Column, spread_pct: Column, cfg: HealthConfig = DEFAULT) -> Column:
    """Struct of every book metric of one book (see :func:`with_book_metrics`)."""

    def sides(o: Column) -> Column:
        a, b = ranked_sides(o["levels"])
        return let(F.struct(a.alias("a"), b.alias("b"), o["s"].alias("s")), tops)

    def tops(o: Column) -> Column:
        a, b = o["a"], o["b"]
        na, nb = F.size(a).cast("long"), F.size(b).cast("long")
        best_ask, best_bid = F.get(a, 0)["price"], F.get(b, 0)["price"]
        return let(
            F.struct(
                a.alias("a"),
                b.alias("b"),
                o["s"].alias("s"),
                na.alias("na"),
                nb.alias("nb"),
                best_ask.alias("best_ask"),
                best_bid.alias("best_bid"),
                F.when((na > 0) & (nb > 0), (best_ask + best_bid) / 2.0).alias("mid"),
            ),
            measure,
        )

    def measure(o: Column) -> Column:
        a, b, s, mid = o["a"], o["b"], o["s"], o["mid"]
        both = (o["na"] > 0) & (o["nb"] > 0)

        def band(k: float) -> tuple[Column, Column]:
            upper = mid * (1.0 + (s * k) / 100.0)
            lower = mid * (1.0 - (s * k) / 100.0)
            bid_d = _notional_sum(b, lambda p: p >= lower)
            ask_d = _notional_sum(a, lambda p: p <= upper)
            return F.when(both, bid_d).otherwise(F.lit(0.0)), F.when(both, ask_d).otherwise(F.lit(0.0))

        bid_n, ask_n = band(cfg.band_narrow)
        bid_w, ask_w = band(cfg.band_wide)
        n = cfg.dws_levels
        top_a, top_b = F.slice(a, 1, n), F.slice(b, 1, n)
        num = F.aggregate(
            top_a, F.lit(0.0), lambda acc, v: acc + F.coalesce(F.abs(v["amount"] * (v["price"] - mid)), F.lit(0.0))
        ) + F.aggregate(top_b, F.lit(0.0), lambda acc, v: acc + F.coalesce(F.abs(v["amount"] * (mid - v["price"])), F.lit(0.0)))
        den = F.aggregate(top_a, F.lit(0.0), lambda acc, v: acc + v["amount"]) + F.aggregate(
            top_b, F.lit(0.0), lambda acc, v: acc + v["amount"]
        )
        return let(
            F.struct(
                o["na"].alias("ask_layers"),
                o["nb"].alias("bid_layers"),
                o["best_ask"].alias("best_ask"),
                o["best_bid"].alias("best_bid"),
                mid.alias("mid"),
                both.alias("both"),
                bid_n.alias("bid_depth_125"),
                ask_n.alias("ask_depth_125"),
                bid_w.alias("bid_depth_150"),
                ask_w.alias("ask_depth_150"),
                F.when(both, num).alias("num"),
                F.when(both, den).alias("den"),
                F.get(a, 0).alias("ta"),
                F.get(b, 0).alias("tb"),
            ),
            finish,
        )

    def finish(o: Column) -> Column:
        both, mid = o["both"], o["mid"]
        bd, ad = o["bid_depth_125"], o["ask_depth_125"]
        # A zero mid (every best price reads as 0) divides as floats do:
        # a positive distance gives infinity and a zero one NaN.
        per_unit = F.try_divide(o["num"], o["den"])
        dws = (
            F.when(~(both & (o["den"] > 0)), F.lit(0.0))
            .when(mid != 0, F.try_divide(per_unit, mid) * 100.0)
            .when(per_unit > 0, F.lit(float("inf")))
            .otherwise(F.lit(float("nan")))
        )
        ratio = (
            F.when(~both, F.lit(None).cast("double"))
            .when((bd == 0) & (ad == 0), F.lit(1.0))
            .when(F.least(bd, ad) == 0, F.lit(float("inf")))
            .otherwise(F.try_divide(F.greatest(bd, ad), F.least(bd, ad)))
        )
        heavier = (
            F.when(~both, F.lit(None).cast("string"))
            .when((bd == 0) & (ad == 0), F.lit("balanced"))
            .when(bd > ad, F.lit("bids"))
            .otherwise(F.lit("asks"))
        )
        return F.struct(
            o["ask_layers"].alias("ask_layers"),
            o["bid_layers"].alias("bid_layers"),
            o["best_ask"].alias("best_ask"),
            o["best_bid"].alias("best_bid"),
            mid.alias("mid"),
            (bd + ad).alias("depth_125"),
            (o["bid_depth_150"] + o["ask_depth_150"]).alias("depth_150"),
            bd.alias("bid_depth_125"),
            ad.alias("ask_depth_125"),
            dws.alias("dws"),
            # Spark orders NaN above every number; a NaN DWS is not poor.
            ((dws > cfg.dws_poor_threshold) & ~F.isnan(dws)).alias("dws_poor"),
            ratio.alias("imbalance_ratio"),
            heavier.alias("heavier_side"),
            F.when(both, round_half_binary(o["ta"]["price"], 8)).alias("ba_p"),
            F.when(both, round_half_binary(o["ta"]["amount"], 8)).alias("ba_a"),
            F.when(both, round_half_binary(o["tb"]["price"], 8)).alias("bb_p"),
            F.when(both, round_half_binary(o["tb"]["amount"], 8)).alias("bb_a"),
        )

    return let(F.struct(levels.alias("levels"), spread_pct.alias("s")), sides)


BOOK_METRICS = [
    "ask_layers",
    "bid_layers",
    "best_ask",
    "best_bid",
    "mid",
    "depth_125",
    "depth_150",
    "bid_depth_125",
    "ask_depth_125",
    "dws",
    "dws_poor",
    "imbalance_ratio",
    "heavier_side",
    "ba_p",
    "ba_a",
    "bb_p",
    "bb_a",
]


def with_book_metrics(df: DataFrame, cfg: HealthConfig = DEFAULT, levels_col: str = "levels") -> DataFrame:
    """Add best prices, layers, depths, DWS, imbalance and top of book.

    Expects ``levels`` (array of level structs in line order) and
    ``spread_pct``. Mid is (best ask + best bid) / 2 when both sides have
    levels; in-band depth sums price * amount of bids at or above
    mid * (1 - s*k/100) and asks at or below mid * (1 + s*k/100); DWS is the
    amount-weighted mean distance from mid of the best ``dws_levels`` levels
    per side, in percent of mid. Rules downstream must use these unrounded
    values.
    """
    m = built_once(("book_metrics", levels_col, cfg), lambda: book_metrics(F.col(levels_col), F.col("spread_pct"), cfg))
    d = df.withColumn("_m", m)
    return d.select(*[c for c in df.columns if c not in BOOK_METRICS], *[F.col("_m")[c].alias(c) for c in BOOK_METRICS])


def usable_book(df: DataFrame) -> Column:
    """A book is usable when it has a spread and neither non-empty side lacks a price.

    A book with levels on both sides but no priced level on one of them
    cannot give a mid, so its attempt is treated as failed.
    """
    both = (F.col("ask_layers") > 0) & (F.col("bid_layers") > 0)
    return F.col("spread_pct").isNotNull() & ~(both & (F.col("best_ask").isNull() | F.col("best_bid").isNull()))
