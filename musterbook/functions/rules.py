"""Access policy rules that map combinations of predicates to statuses and review notes.

A rule is a label and the predicates that must all be true. Each predicate depends on only one source, so the same
rules can be evaluated per report row (``build_row_predicates``) or per person from per-source counts, without
cross-joining the person's contracts, badges and accounts.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.states import (
    ACTIVE,
    DISABLED,
    INACTIVE,
    SUSPENDED,
    TERMINATED,
    UNKNOWN,
)

Predicates = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A label applied when all predicates in ``facts`` are true. The column named by ``count`` fills its ``%d``."""

    label: str
    facts: tuple[str, ...]
    count: str | None = None

    def fits(self, predicates: Predicates) -> Column:
        """Return true where the rule matches, and false or null otherwise."""
        return reduce(operator.and_, (predicates[name] for name in self.facts))

    def text(self) -> Column:
        """Return the label formatted for display."""
        return (
            F.format_string(self.label, self.count) if self.count else F.lit(self.label)
        )


# Case-sensitive keywords in an account description that indicate a leave of absence rather than a departure.
UNPAID_LEAVE = "LWOP"
RETURNING = "coming back"
LEAVE_KEYWORDS = (UNPAID_LEAVE, RETURNING)

# The published statuses, in order of precedence.
INACTIVE_ACCOUNT = "Inactive Account"
NEEDS_REVIEW = "Needs Review"
STATUS_RULES = (
    Rule("Active", ("contract_active", "badge_usable", "account_active")),
    Rule("Likely Inactive", ("contract_active", "badge_terminated")),
    Rule(INACTIVE_ACCOUNT, ("contract_active", "account_closed")),
    Rule("Inactive", ("contract_active", "no_badge", "no_account")),
)

# The published review notes, in order of precedence. A note's number is its 1-based position in this tuple.
NOTE_RULES = (
    Rule("Active in AD, no PIV record", ("no_badge", "account_active")),
    Rule("PIV suspended, AD active", ("badge_suspended", "account_active")),
    Rule(
        "Contract expired but still active in AD",
        ("contract_active", "contract_expired", "account_active"),
    ),
    Rule("No USAccess or AD record found", ("no_badge", "no_account")),
    Rule("PoP expired - contract inactive", ("contract_inactive",)),
    Rule("LWOP noted in AD description", ("unpaid_leave",)),
    Rule("Coming back noted in AD description", ("returning",)),
    Rule("Unusual PIV issuance status", ("badge_unknown",)),
    Rule(
        "Duplicate emplid in EmpowHR (%d records)",
        ("repeated_id",),
        count="empowhr_duplicate_count",
    ),
)


def account_closed() -> Column:
    """Check for a disabled account with no leave keyword in its description. A null description is inconclusive."""
    on_leave = reduce(
        operator.or_,
        (F.col("ad_description").contains(keyword) for keyword in LEAVE_KEYWORDS),
    )
    return (F.col("ad_account_status") == DISABLED) & ~on_leave


def badge_usable() -> Column:
    """Check whether the badge is Active or Unknown, i.e. not known to be blocked."""
    return F.col("piv_status").isin(ACTIVE, UNKNOWN)


def build_row_predicates(as_of: Column) -> Predicates:
    """Build the named predicates for a contract row joined to at most one badge and one account."""
    contract = F.col("empowhr_status")
    badge = F.col("piv_status")
    account = F.col("ad_account_status")
    description = F.col("ad_description")
    return {
        "contract_active": contract == ACTIVE,
        "contract_inactive": contract == INACTIVE,
        "contract_expired": F.col("expire_date") < as_of,
        "repeated_id": F.col("empowhr_duplicate_count") > 1,
        "no_badge": badge.isNull(),
        "badge_usable": badge_usable(),
        "badge_suspended": badge == SUSPENDED,
        "badge_terminated": badge == TERMINATED,
        "badge_unknown": badge == UNKNOWN,
        "no_account": account.isNull(),
        "account_active": account == ACTIVE,
        "account_closed": account_closed(),
        "unpaid_leave": description.contains(UNPAID_LEAVE),
        "returning": description.contains(RETURNING),
    }


def first_matching_label(
    rules: Sequence[Rule], predicates: Predicates, default: str
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    return F.coalesce(
        *(F.when(rule.fits(predicates), rule.text()) for rule in rules), F.lit(default)
    )


def overall_status(
    predicates: Predicates, rules: Sequence[Rule] = STATUS_RULES
) -> Column:
    """Return the first matching status, defaulting to ``NEEDS_REVIEW``."""
    return first_matching_label(rules, predicates, NEEDS_REVIEW)


def review_notes(predicates: Predicates, rules: Sequence[Rule] = NOTE_RULES) -> Column:
    """Return the first matching review note, or ``''``. Notes are independent of the status."""
    return first_matching_label(rules, predicates, "")


def extract_leave_keywords(description: Column) -> Column:
    """Extract the leave keywords from a description. Rules evaluate the same on the result as on the full text."""
    matches = (
        F.when(description.contains(keyword), keyword) for keyword in LEAVE_KEYWORDS
    )
    return F.when(description.isNotNull(), F.concat_ws(" ", *matches))
