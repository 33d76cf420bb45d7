"""Column -> Column expressions built only from Spark built-ins (JVM-side, codegen-friendly)."""

from rosterkit.functions.keys import NULL_SENTINEL, surrogate_key
from rosterkit.functions.text import (
    digits_only, digits_or_null, is_blank, join_names, reason_text, title_case, zip5,
)
from rosterkit.functions.predicates import (
    compact_array, is_empty_array, matches, outside_set, full_match,
)
from rosterkit.functions.numeric import safe_rate, REJECT_RATE_TYPE

__all__ = [
    "NULL_SENTINEL", "surrogate_key", "digits_only", "digits_or_null", "is_blank",
    "join_names", "reason_text", "title_case", "zip5", "compact_array", "is_empty_array",
    "matches", "outside_set", "full_match", "safe_rate", "REJECT_RATE_TYPE",
]
