"""The eleven validation rules and the routing of rows into accepted and rejected."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.functions import compact_array, is_empty_array, matches, outside_set
from rosterkit.schemas import NETWORK_STATUSES, PROVIDER_TYPES

# Email pattern of the roster contract, matched against the whole value ignoring case.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


@dataclass(frozen=True)
class Rule:
    """A named condition over standardised columns; it fires only when TRUE."""

    code: str
    condition: Callable[[], Column]


def _individual() -> Column:
    return F.col("provider_type") == F.lit("INDIVIDUAL")


def _organization() -> Column:
    return F.col("provider_type") == F.lit("ORGANIZATION")


# The rules in output order; codes are part of the table contract.
PROVIDER_RULES: list[Rule] = [
    Rule("NPI_NULL", lambda: F.col("npi").isNull()),
    Rule("NPI_NOT_10_DIGITS", lambda: ~matches("npi", "[0-9]{10}")),
    Rule("TIN_NULL", lambda: F.col("tin").isNull()),
    Rule("TIN_NOT_9_DIGITS", lambda: ~matches("tin", "[0-9]{9}")),
    Rule("INVALID_PROVIDER_TYPE", lambda: outside_set("provider_type", PROVIDER_TYPES)),
    Rule("INDIVIDUAL_NAME_MISSING",
         lambda: _individual() & (F.col("provider_first_name").isNull() | F.col("provider_last_name").isNull())),
    Rule("ORGANIZATION_NAME_MISSING", lambda: _organization() & F.col("organization_name").isNull()),
    Rule("INVALID_STATE", lambda: F.col("state").isNull() | ~matches("state", "[A-Z]{2}")),
    Rule("INVALID_ZIP", lambda: F.col("zip5").isNull() | ~matches("zip5", "[0-9]{5}")),
    Rule("INVALID_EMAIL", lambda: F.col("email").isNotNull() & ~matches("email", EMAIL_PATTERN, ignore_case=True)),
    Rule("INVALID_NETWORK_STATUS", lambda: outside_set("network_status", NETWORK_STATUSES)),
]

RULE_CODES = [r.code for r in PROVIDER_RULES]


def reasons_column(rules: Sequence[Rule] = PROVIDER_RULES) -> Column:
    """Array of the codes whose condition is TRUE, in rule order (a NULL condition never fires)."""
    return compact_array(*[F.when(r.condition(), F.lit(r.code)) for r in rules])


def apply_rules(df: DataFrame, rules: Sequence[Rule] = PROVIDER_RULES,
                reasons: str = "reject_reasons", flag: str = "is_valid_record") -> DataFrame:
    """Evaluate every rule, collect the codes that fire, and flag rows with none."""
    return (df.withColumn(reasons, reasons_column(rules))
              .withColumn(flag, is_empty_array(reasons)))


def split_valid(df: DataFrame, flag: str = "is_valid_record") -> tuple[DataFrame, DataFrame]:
    """Route each row to accepted or rejected; no row is dropped."""
    return df.filter(F.col(flag)), df.filter(~F.col(flag))
