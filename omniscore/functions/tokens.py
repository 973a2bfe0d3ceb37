"""Search-domain tokens of the form ``domain~count``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from omniscore.functions.counts import decimal_number


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def domain_name(token: Column | str) -> Column:
    """Text before the first ``~``; the whole token when there is none."""
    return F.substring_index(_col(token), "~", 1)


def count_text(token: Column | str) -> Column:
    """Text between the first and the second ``~``; null when there is no ``~``."""
    t = _col(token)
    return F.when(t.contains("~"), F.get(F.split(t, "~", 3), 1))


def domain_count(token: Column | str) -> Column:
    """Link count of a token as a double; null when absent or not a decimal number.

    Parts after a second ``~`` are ignored. Text is neither trimmed nor case-folded.
    """
    return decimal_number(count_text(token))


def count_tail(token: Column | str) -> Column:
    """Everything after the first ``~`` (further parts included); null without ``~``."""
    t = _col(token)
    return F.when(t.contains("~"), F.substr(t, F.instr(t, "~") + 1))
