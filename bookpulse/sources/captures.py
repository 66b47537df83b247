"""Structuring raw captures: book panels and trade-tape panels.

A capture is one attempt to read one market in one run. Its panels are
parsed inside the row with higher-order array functions, so structuring a
book needs no shuffle, and only compact per-attempt results (not panel text)
cross the network when the attempt of each (symbol, check_ts) is chosen.

Book panel layout: header lines, asks (highest first), a one-token displayed
price, a line containing ``Spread``, the spread as ``ABS (+P.PP%)``, then bids
(highest first); each level is ``price amount total``.

Tape panel layout, newest first: ``price amount H:MM:SS`` in local time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.functions.arrays import built_once, let
from bookpulse.functions.numbers import WHITESPACE, book_numbers, plain_number, tape_amount, tape_price

# Attempts are read at most this many times per market and run.
MAX_ATTEMPTS = 3

_TIME = r"^[+-]?[0-9]+:[+-]?[0-9]+:[+-]?[0-9]+$"


def _tokens(line: Column) -> Column:
    return F.filter(F.split(line, WHITESPACE), lambda t: t != "")


def _lines(text: Column) -> Column:
    """Lines of a panel, each with its 0-based index and its tokens."""
    return F.transform(
        F.split(text, "\n"),
        lambda l, i: F.struct(
            i.cast("int").alias("line_no"),
            (F.instr(l, "Spread") > 0).alias("is_spread"),
            _tokens(l).alias("toks"),
        ),
    )


def _last_value(values: Column) -> Column:
    return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(-1))


def _header_values(lines: Column) -> tuple[Column, Column]:
    """(spread_pct, display_price) from the parsed lines of a book panel."""
    content = F.filter(lines, lambda x: ~x["is_spread"])
    spread_vals = F.transform(
        F.filter(content, lambda x: (F.size(x["toks"]) == 2) & F.get(x["toks"], 1).contains("(")),
        lambda x: plain_number(
            F.replace(F.replace(F.replace(F.get(x["toks"], 1), F.lit("("), F.lit("")), F.lit("%)"), F.lit("")), F.lit("+"), F.lit(""))
        ),
    )
    price_vals = F.transform(
        F.filter(content, lambda x: F.size(x["toks"]) == 1),
        lambda x: plain_number(F.replace(F.get(x["toks"], 0), F.lit(","), F.lit(""))),
    )
    return _last_value(spread_vals), _last_value(price_vals)


def parse_book(book_text: Column) -> Column:
    """Struct of spread_pct, display_price and levels parsed from a book panel.

    spread_pct: the last two-token line whose second token holds '(' and is a
    plain number once '(', '%)' and '+' are removed. display_price: the last
    one-token line that is a plain number once commas are removed. Lines that
    contain 'Spread' switch from asks to bids and yield nothing else. A
    three-token line is a level if its amount parses.
    """

    def from_lines(lines: Column) -> Column:
        spread_at = F.array_position(F.transform(lines, lambda x: x["is_spread"]), F.lit(True))
        return let(F.struct(lines.alias("lines"), spread_at.alias("at")), structure)

    def structure(o: Column) -> Column:
        lines, at = o["lines"], o["at"]
        spread_pct, display_price = _header_values(lines)
        triples = F.filter(lines, lambda x: ~x["is_spread"] & (F.size(x["toks"]) == 3))
        parsed = F.transform(
            triples, lambda x: F.struct(x["line_no"].alias("line_no"), book_numbers(x["toks"]).alias("v"))
        )
        raw_levels = F.transform(
            parsed,
            lambda x: F.struct(
                x["line_no"].alias("line_no"),
                F.when((at == 0) | (x["line_no"] < at - 1), F.lit("ask")).otherwise(F.lit("bid")).alias("side"),
                F.get(x["v"], 0).alias("price"),
                F.get(x["v"], 1).alias("amount"),
                F.get(x["v"], 2).alias("total"),
            ),
        )
        return F.struct(
            spread_pct.alias("spread_pct"),
            display_price.alias("display_price"),
            F.filter(raw_levels, lambda v: v["amount"].isNotNull()).alias("levels"),
        )

    return let(_lines(book_text), from_lines)


def parse_tape(tape_text: Column, book_grammar: bool = False) -> Column:
    """Array of parsed trade lines (line_no, price, amount, secs) of a tape.

    A trade line has three tokens, its first is not 'Price' or '--', its
    price and amount parse under the tape grammar (or, with
    ``book_grammar``, the book grammar) and its time is h:m:s.
    """
    lines = _lines(tape_text)
    cand = F.filter(
        lines,
        lambda x: (F.size(x["toks"]) == 3) & (F.get(x["toks"], 0) != "Price") & (F.get(x["toks"], 0) != "--"),
    )

    def secs(t: Column) -> Column:
        parts = F.split(t, ":")
        return F.when(
            t.rlike(_TIME),
            (
                F.get(parts, 0).try_cast("long") * 3600
                + F.get(parts, 1).try_cast("long") * 60
                + F.get(parts, 2).try_cast("long")
            ).try_cast("int"),
        )

    def numbers(x: Column) -> tuple[Column, Column]:
        if book_grammar:
            v = book_numbers(F.slice(x["toks"], 1, 2))
            return F.get(v, 0), F.get(v, 1)
        return tape_price(F.get(x["toks"], 0)), tape_amount(F.get(x["toks"], 1))

    rows = F.transform(
        cand,
        lambda x: F.struct(
            x["line_no"].alias("line_no"),
            numbers(x)[0].alias("price"),
            numbers(x)[1].alias("amount"),
            secs(F.get(x["toks"], 2)).alias("secs"),
        ),
    )
    return F.filter(rows, lambda r: r["price"].isNotNull() & r["amount"].isNotNull() & r["secs"].isNotNull())


def book_headers(captures: DataFrame) -> DataFrame:
    """Reported spread and displayed price of every distinct attempt with a book.

    Panels are parsed where they are stored; only the compact result is
    shuffled to drop repeated capture rows.
    """
    def pick(lines: Column) -> Column:
        spread, price = _header_values(lines)
        return F.struct(spread.alias("spread_pct"), price.alias("display_price"))

    return (
        captures.filter(F.col("book_text").isNotNull())
        .select("symbol", "check_ts", "attempt", built_once("headers", lambda: let(_lines(F.col("book_text")), pick)).alias("_h"))
        .select("symbol", "check_ts", "attempt", "_h.spread_pct", "_h.display_price")
        .dropDuplicates(["symbol", "check_ts", "attempt"])
    )
