"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from clickwell.functions.hashing import uniform_draw, split_label
from clickwell.functions.parsing import strict_int, strip_one_cr

__all__ = ["uniform_draw", "split_label", "strict_int", "strip_one_cr"]
