"""Lunar phase codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phase ids and their standard names, in cycle order.
PHASE_NAMES = {1: "New Moon", 2: "First Quarter", 3: "Full Moon", 4: "Last Quarter"}
FULL_MOON = 3


def phase_name(phase_id) -> Column:
    """Standard name of a phase id 1-4, else null."""
    c = F.col(phase_id) if isinstance(phase_id, str) else phase_id
    expr = None
    for pid, name in PHASE_NAMES.items():
        expr = (F.when(c == pid, name) if expr is None else expr.when(c == pid, name))
    return expr
