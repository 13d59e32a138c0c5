"""Business constants of the installment book.

Every threshold the models use lives here, so a rule change is one edit and
the rule functions stay free of magic numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    # Length of one billing cycle, in days.
    cycle_days: int = 30
    # Days after a due date that still count as paid within grace.
    grace_days: int = 5
    # Plan ids that carry meaning: the outright purchase and the subscription.
    outright_deal_id: int = 1
    subscription_deal_id: int = 2
    # Commission rates by plan: 5% of the cost price on an outright sale,
    # 17.5% of the setup amount on a subscription.
    outright_commission_rate: Decimal = Decimal("0.050")
    subscription_commission_rate: Decimal = Decimal("0.175")
    # Days overdue at which a contract is written off as lost.
    lost_after_days: int = 90
    # Risk bands, lower bounds in days overdue: low, medium, high.
    low_risk_from: int = 6
    medium_risk_from: int = 30
    high_risk_from: int = 61


DEFAULT_POLICY = Policy()

# Labels produced by the rules, in the order the checks accept them.
PAYMENT_TIMINGS = ("on-time", "grace_period", "late")
SYSTEM_STATUSES = ("enabled", "locked", "completed", "unknown")
BUSINESS_STATUSES = ("active", "owner", "lost")
RISK_CATEGORIES = ("good_standing", "low_risk", "medium_risk", "high_risk")
ACQUISITION_PLANS = ("One-Time Purchase", "Subscription Plan")

# Payment statuses a channel may report after trimming and lower-casing.
KNOWN_PAYMENT_STATUSES = ("settled", "failed", "pending", "reversed")
