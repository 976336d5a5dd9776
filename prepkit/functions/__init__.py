"""Column expressions shared by the operators; all JVM-side built-ins."""

from prepkit.functions.text import strip_unicode, title_case_runs, normalize_text, is_lowercase
from prepkit.functions.numeric import clamp, round_half_up, safe_ratio
from prepkit.functions.hashing import row_hash, uniform01

__all__ = [
    "strip_unicode", "title_case_runs", "normalize_text", "is_lowercase", "clamp",
    "round_half_up", "safe_ratio", "row_hash", "uniform01",
]
