"""Parsing of amounts and identifiers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_money(text: Column) -> Column:
    """Keep only digits, '.' and '-' and read the rest as a number: '$64.63', '64.63 USD', '$-12.34'.

    NULL when nothing readable is left ('N/A', '', '$', '--').
    """
    return F.regexp_replace(text, r"[^0-9.\-]", "").try_cast("double")


def int_after(text: Column, prefix: str) -> Column:
    """The integer that follows ``prefix`` in ``text`` ('merchant: 123' -> 123); NULL when there is none."""
    return F.regexp_extract(text, f"{prefix}(-?[0-9]+)", 1).try_cast("long")


def cents(amount: Column) -> Column:
    """A dollar amount as an exact decimal with two places."""
    return amount.cast("decimal(38,2)")
