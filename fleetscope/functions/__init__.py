"""Reusable column expressions: worker counts, exact rounding, instants."""

from fleetscope.functions import columns, instants, rounding
from fleetscope.functions.rounding import exact_round, round_half_up_int

__all__ = ["columns", "instants", "rounding", "exact_round", "round_half_up_int"]
