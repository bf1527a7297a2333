"""Map raw contract, badge and account codes to states. Codes must match exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE = "Active"
INACTIVE = "Inactive"
SUSPENDED = "Suspended"
TERMINATED = "Terminated"
UNKNOWN = "Unknown"
DISABLED = "Disabled"

# Roster status code for an active contract.
ACTIVE_CONTRACT_CODE = "A"

# Issuance codes for each badge state.
BADGE_CODES = {
    TERMINATED: ("TERMINATED",),
    SUSPENDED: ("SUSPENDED",),
    ACTIVE: (
        "ACTIVE",
        "ISSUANCE REQUEST PENDING",
        "CARD PRINTING IN PROCESS",
        "CARD DELIVERED",
        "CREDENTIAL IN TRANSIT",
        "PRINTING COMPLETE",
    ),
}

# Sentinel values the directory uses for accounts with no employee number.
DIRECTORY_ID_SENTINELS = ("", "0.0")

# The outcomes of a closed access review.
KEEP = "keep"
REVOKE = "revoke"


def contract_code_state(code: Column) -> Column:
    """Map a contract code to Active or Inactive, ignoring dates."""
    return F.when(code == ACTIVE_CONTRACT_CODE, ACTIVE).otherwise(INACTIVE)


def contract_state(code: Column, expire_date: Column, as_of: Column) -> Column:
    """Return Active if the code is active and ``expire_date >= as_of``, else Inactive. The start date is ignored."""
    return F.when(
        (code == ACTIVE_CONTRACT_CODE) & (expire_date >= as_of), ACTIVE
    ).otherwise(INACTIVE)


def badge_state(code: Column) -> Column:
    """Map an issuance code to Terminated, Suspended or Active. Null and unrecognized codes map to Unknown."""
    return F.coalesce(
        *(F.when(code.isin(*codes), state) for state, codes in BADGE_CODES.items()),
        F.lit(UNKNOWN),
    )


def account_state(disabled_flag: Column) -> Column:
    """Return Disabled on an exact match, else Active: an account with an ambiguous flag must be assumed usable."""
    return F.when(disabled_flag == DISABLED, DISABLED).otherwise(ACTIVE)
