"""Bonus rule configuration.

The defaults are the compensation plan's published rules. Every ladder is
first-match and not marginal; note the strict ``>`` on the top utilization
tiers against ``>=`` elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from tierpay.functions.ladders import Ladder, ladder

SALES, HYBRID, DELIVERY = "Sales", "Hybrid", "Delivery"
PLANS = (SALES, HYBRID, DELIVERY)


def _default_booking_multipliers():
    # (share of the company booking target reached, bonus, finance label)
    return (
        (Decimal("1.5"), 750.0, "Level 5: $750 (150%+)"),
        (Decimal("1.25"), 625.0, "Level 4: $625 (125-150%)"),
        (Decimal("1.0"), 500.0, "Level 3: $500 (100-125%)"),
        (Decimal("0.75"), 375.0, "Level 2: $375 (75-100%)"),
        (Decimal("0.5"), 250.0, "Level 1: $250 (50-75%)"),
    )


@dataclass(frozen=True)
class BonusRules:
    company_target: Decimal = Decimal("600000")
    booking_multipliers: tuple = field(default_factory=_default_booking_multipliers)
    booking_default_label: str = "Level 0: $0 (Under 50%)"
    recurring_share: Decimal = Decimal("0.20")
    recurring_bonus: float = 250.0
    recurring_labels: tuple = (
        "Recurring Bonus: $250 (20%+ recurring)",
        "No Recurring Bonus (Under 20% recurring)",
    )
    # Company satisfaction is achieved when the mean stars are strictly above this.
    satisfaction_threshold: Decimal = Decimal("4.5")
    # Sales commission on the whole TCV: (TCV threshold, rate).
    commission: Ladder = ladder((1_000_000, Decimal("0.02")), (500_000, Decimal("0.015")),
                                (50_000, Decimal("0.01")), default=Decimal("0"))
    # Utilization on matched project hours: (hours, bonus, inclusive).
    utilization: dict = field(default_factory=lambda: {
        HYBRID: ladder((225, 400.0, False), (175, 300.0), (100, 150.0), default=0.0),
        DELIVERY: ladder((450, 600.0, False), (350, 500.0), (200, 250.0), default=0.0),
    })
    # Efficiency: project hours at least this share of all hours.
    efficiency_share: Decimal = Decimal("0.8")
    efficiency_bonus: dict = field(default_factory=lambda: {HYBRID: 150.0, DELIVERY: 250.0})
    # Timeline adherence (percent of finished assignments on time) and its bonus.
    timeline_pct: dict = field(default_factory=lambda: {HYBRID: Decimal(40), DELIVERY: Decimal(50)})
    timeline_bonus: dict = field(default_factory=lambda: {HYBRID: 150.0, DELIVERY: 250.0})
    satisfaction_bonus: dict = field(default_factory=lambda: {SALES: 500.0, HYBRID: 250.0, DELIVERY: 250.0})
    mbo_bonus: dict = field(default_factory=lambda: {SALES: 500.0, HYBRID: 250.0, DELIVERY: 250.0})


DEFAULT_RULES = BonusRules()


# Labels of the expected primary tier shown in the executive summary.
# Hours plans: (hours threshold, reached strictly above it, label), then the label under the lowest tier.
HOURS_TIER_LABELS = {
    HYBRID: ((225, True, "Hours > 225: $400"), (175, False, "Hours 175-225: $300"),
             (100, False, "Hours 100-175: $150"), "Hours < 100: $0"),
    DELIVERY: ((450, True, "Hours > 450: $600"), (350, False, "Hours 350-450: $500"),
               (200, False, "Hours 200-350: $250"), "Hours < 200: $0"),
}
# Sales: (TCV threshold, commission rate, label prefix); the label ends with the rounded commission
# and " commission". Below the lowest threshold the label is the last entry.
TCV_TIER_LABELS = ((1_000_000, "0.02", "TCV >=1M: "), (500_000, "0.015", "TCV 500K-1M: "),
                   (50_000, "0.01", "TCV 50K-500K: "), "TCV < 50K: No commission")
