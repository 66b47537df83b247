"""Column expressions for the number formats found in captured panels.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation (or inside the higher-order functions that parse a book).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. Exponents, 'nan', 'inf' and underscores are not numbers.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Tiny prices are written with a zero count in braces: 0.0{5}422 is 0.00000422.
TINY_PRICE = r"0\.0\{(\d+)\}(\d+)"
# Runs of white space, Unicode spaces included, as a tokeniser.
WHITESPACE = r"(?U)[\s\x{1c}-\x{1f}]+"


# Beyond this many leading zeros a number is below the smallest double and
# reads as 0.0, so longer runs are not spelled out.
MAX_TINY_ZEROS = 400


def _zero_count(digits: Column) -> Column:
    return F.coalesce(F.least(digits.try_cast("int"), F.lit(MAX_TINY_ZEROS)), F.lit(MAX_TINY_ZEROS))


def plain_number(s: Column) -> Column:
    """The double value of ``s`` if it is a plain decimal number, else null."""
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def book_number(tok: Column) -> Column:
    """Parse a number as written in a book level.

    Empty or containing '--' is null; commas are removed; a '0.0{n}d' form
    becomes '0.' + n zeros + d; a final K/k multiplies by 1e3 and M/m by 1e6;
    what remains must be a plain decimal number.
    """
    return F.get(book_numbers(F.array(tok)), 0)


def book_numbers(toks: Column) -> Column:
    """:func:`book_number` over every element of an array of tokens.

    The steps are staged through successive ``transform`` calls so that each
    intermediate text is computed once per token: expressions inside
    higher-order functions are interpreted and get no common-subexpression
    elimination.
    """
    cleaned = F.transform(
        toks,
        lambda t: F.struct(
            (t.isNull() | (t == "") | t.contains("--")).alias("blank"),
            F.regexp_replace(t, ",", "").alias("s"),
        ),
    )
    expanded = F.transform(
        cleaned,
        lambda x: F.struct(
            x["blank"].alias("blank"),
            F.when(
                x["s"].contains("{") & x["s"].rlike(TINY_PRICE),
                F.concat(
                    F.lit("0."),
                    F.repeat(F.lit("0"), _zero_count(F.regexp_extract(x["s"], TINY_PRICE, 1))),
                    F.regexp_extract(x["s"], TINY_PRICE, 2),
                ),
            )
            .otherwise(x["s"])
            .alias("e"),
        ),
    )
    suffixed = F.transform(
        expanded,
        lambda x: F.struct(
            x["blank"].alias("blank"),
            x["e"].alias("e"),
            F.upper(F.substring(x["e"], -1, 1)).alias("last"),
        ),
    )
    split = F.transform(
        suffixed,
        lambda x: F.struct(
            x["blank"].alias("blank"),
            F.when(x["last"].isin("K", "M"), F.substring(x["e"], F.lit(1), F.length(x["e"]) - 1))
            .otherwise(x["e"])
            .alias("core"),
            F.when(x["last"] == "K", F.lit(1000.0)).when(x["last"] == "M", F.lit(1000000.0)).alias("mult"),
        ),
    )
    return F.transform(
        split,
        lambda x: F.when(x["blank"], F.lit(None).cast("double")).when(
            x["core"].rlike(PLAIN_DECIMAL),
            F.when(x["mult"].isNull(), x["core"].try_cast("double")).otherwise(x["core"].try_cast("double") * x["mult"]),
        ),
    )


def tape_price(tok: Column) -> Column:
    """Parse a price as written on the trade tape.

    Only commas are removed and '{5}' becomes five zeros; any other form
    (other brace counts, K/M suffixes) fails and the line is dropped.
    """
    s = F.replace(F.regexp_replace(tok, ",", ""), F.lit("{5}"), F.lit("00000"))
    return plain_number(s)


def tape_amount(tok: Column) -> Column:
    return plain_number(F.regexp_replace(tok, ",", ""))


def round_half_binary(x: Column, places: int) -> Column:
    """Round to ``places`` decimals as the nearest decimal of the binary value.

    ``format_number`` rounds the exact binary expansion (like Python's
    ``round``), unlike ``round``/``bround`` which round the shortest decimal
    text. Infinities and NaN pass through unchanged.
    """
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        F.isnan(x) | (F.abs(x) == float("inf")), x
    ).otherwise(text.try_cast("double"))


def round_to_decimal(x: Column, places: int, precision: int = 28) -> Column:
    """Like :func:`round_half_binary` but typed as an exact decimal."""
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    # A value too large for the decimal type is null rather than an error.
    return text.try_cast(f"decimal({precision},{places})")


def depth_text(x: Column) -> Column:
    """Compact depth text: '$0', '$x.xxM' from 1e6, '$x.xK' from 1e3, else '$x'."""
    def fmt(v: Column, p: int) -> Column:
        return F.regexp_replace(F.format_number(v, p), ",", "")

    return (
        F.when(x.isNull() | (x == 0), F.lit("$0"))
        .when(x >= 1000000.0, F.concat(F.lit("$"), fmt(x / 1000000.0, 2), F.lit("M")))
        .when(x >= 1000.0, F.concat(F.lit("$"), fmt(x / 1000.0, 1), F.lit("K")))
        .otherwise(F.concat(F.lit("$"), fmt(x, 0)))
    )
