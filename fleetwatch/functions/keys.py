"""Expressions over the aircraft-day key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.config import SplitRule


def key_hash_prefix(seed: int = SplitRule.seed, aircraft: str = "aircraftid", day: str = "timeid") -> Column:
    """First four lower-case hex digits of md5 of ``aircraft|YYYY-MM-DD|seed``."""
    text = F.concat(
        F.col(aircraft), F.lit("|"), F.date_format(F.col(day), "yyyy-MM-dd"), F.lit(f"|{seed}")
    )
    return F.substring(F.md5(text), 1, 4)


def train_side(rule: SplitRule = SplitRule()) -> Column:
    """True for rows on the training side of the key-hash split."""
    return key_hash_prefix(rule.seed) < F.lit(rule.bound)


def split_side(rule: SplitRule = SplitRule()) -> Column:
    """'train' or 'validation' by the key-hash split."""
    return F.when(train_side(rule), F.lit("train")).otherwise(F.lit("validation"))


def month_text(day: str | Column = "timeid") -> Column:
    """The month of a date or timestamp written 'YYYY-MM'."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_format(c, "yyyy-MM")


def aircraft_train_side(rule: SplitRule = SplitRule(), aircraft: str = "aircraftid") -> Column:
    """True for aircraft on the training side of a split that keeps each aircraft whole.

    Same rule as the key split, hashing ``aircraft|seed`` only, so all days of
    one aircraft fall on one side.
    """
    prefix = F.substring(F.md5(F.concat(F.col(aircraft), F.lit(f"|{rule.seed}"))), 1, 4)
    return prefix < F.lit(rule.bound)
