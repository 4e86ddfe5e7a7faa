"""Places of pattern matches in a text column, from built-in functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,match:string,before:string>>"
#: Matches that are listed together. Lists grow by copying, so short ones keep the time in proportion to the text.
BLOCK_MATCHES = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """The result of ``use`` for a value that it may name several times but that is computed once."""
    return F.transform(F.array(value), use)[0]


def match_spans(text: Column, pattern: str, through: bool = False) -> Column:
    """Leftmost non-overlapping matches with start, end (exclusive, in code points), match and ``before``, the text between
    the previous match and this one. With ``through`` that begins with the previous match. Null text gives null.

    First the lengths of blocks of matches are summed up, then places are counted within each block.
    """
    def length(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.length(piece["match"])

    def next_block(starts: Column, block: Column) -> Column:
        return F.concat(starts, F.array(F.aggregate(block, F.element_at(starts, -1), lambda at, piece: at + length(piece))))

    def next_span(state: Column, piece: Column) -> Column:
        end = state["at"] + length(piece)
        span = F.struct((end - F.length(piece["match"])).alias("start"), end.alias("end"), piece["match"].alias("match"), piece["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def in_block(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), F.array().cast(SPANS).alias("spans")), next_span, lambda state: state["spans"])

    def in_blocks(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(BLOCK_MATCHES))
        return _with(F.transform(firsts, lambda i: F.slice(pieces, i, BLOCK_MATCHES)), lambda blocks: F.flatten(F.zip_with(
            blocks, F.slice(F.aggregate(blocks, F.array(F.lit(0)), next_block), F.lit(1), F.size(blocks)), in_block)))

    def pieces(gaps: Column, found: Column) -> Column:
        earlier = F.concat(F.array(F.lit("")), found)
        return F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), F.zip_with(found, F.slice(earlier, F.lit(1), F.size(found)), lambda m, e: F.struct(m.alias("match"), e.alias("earlier"))),
                          lambda gap, m: F.struct(gap.alias("gap"), m["match"].alias("match"), (F.concat(m["earlier"], gap) if through else gap).alias("before")))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: _with(pieces(F.split(text, pattern, -1), found), in_blocks))
