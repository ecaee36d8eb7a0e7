"""Declarative additive rule sets and their translation into Spark Columns.

A rule set is a list of lines. Each line holds ordered tiers; the first tier
whose conditions all hold adds its points, and the lines add up. A plan
discount is subtracted when the lower-cased plan is one of the discounted
plans, and the total is clamped once to [0, 100]. A condition on a null or
NaN feature is false, so a missing feature earns nothing.

The three built-in sets are data, so a new set is a new table of thresholds,
not new code. Scores are pure Column expressions: no Python runs per row.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import is_true, nan_to_null

_OPS = {">=": operator.ge, "<=": operator.le, ">": operator.gt, "<": operator.lt}


@dataclass(frozen=True)
class Condition:
    feature: str
    op: str
    value: float

    def column(self) -> Column:
        return is_true(_OPS[self.op](nan_to_null(F.col(self.feature)), F.lit(self.value)))


@dataclass(frozen=True)
class Tier:
    conditions: tuple[Condition, ...]
    points: int

    def column(self) -> Column:
        out = self.conditions[0].column()
        for cond in self.conditions[1:]:
            out = out & cond.column()
        return out


@dataclass(frozen=True)
class Line:
    """One additive rule; ``name`` is the reason code reported when it fires."""

    name: str
    tiers: tuple[Tier, ...]

    def points(self) -> Column:
        expr = None
        for tier in self.tiers:
            expr = F.when(tier.column(), F.lit(tier.points)) if expr is None else expr.when(tier.column(), F.lit(tier.points))
        return expr.otherwise(F.lit(0))

    def fired(self) -> Column:
        out = self.tiers[0].column()
        for tier in self.tiers[1:]:
            out = out | tier.column()
        return out


@dataclass(frozen=True)
class RuleSet:
    name: str
    source: str
    version: str
    lines: tuple[Line, ...]
    plan_discount: int
    discounted_plans: tuple[str, ...] = field(default=("paid", "enterprise"))

    def discount_applies(self) -> Column:
        return is_true(F.lower(F.col("plan")).isin(*self.discounted_plans))

    def score(self) -> Column:
        """The clamped risk score as a DOUBLE Column."""
        total = F.lit(0)
        for line in self.lines:
            total = total + line.points()
        total = total - F.when(self.discount_applies(), F.lit(self.plan_discount)).otherwise(F.lit(0))
        return F.greatest(F.lit(0), F.least(F.lit(100), total)).cast("double")

    def reason_codes(self) -> Column:
        """ARRAY<STRING> of the lines that earned points, in rule order, then
        'plan_discount' when the discount applied."""
        items = [F.when(line.fired(), F.lit(line.name)) for line in self.lines]
        items.append(F.when(self.discount_applies(), F.lit("plan_discount")))
        return F.filter(F.array(*items), lambda x: x.isNotNull())

    def features(self) -> list[str]:
        seen: list[str] = []
        for line in self.lines:
            for tier in line.tiers:
                for cond in tier.conditions:
                    if cond.feature not in seen:
                        seen.append(cond.feature)
        return seen


def tiers(feature: str, op: str, *pairs: tuple[float, int]) -> Line:
    """A line on one feature: ``(threshold, points)`` pairs, first match wins."""
    return Line(feature, tuple(Tier((Condition(feature, op, v),), p) for v, p in pairs))


def conjunction(name: str, points: int, *conds: tuple[str, str, float]) -> Line:
    """A one-tier line that needs every condition."""
    return Line(name, (Tier(tuple(Condition(f, o, v) for f, o, v in conds), points),))


# Baseline rule set: tiers as (threshold, points), first match per feature.
BASELINE = RuleSet(
    name="baseline",
    source="rule_based",
    version="rule_baseline_v001",
    lines=(
        tiers("account_age_minutes", "<=", (60, 30), (1440, 15)),
        tiers("contacts_24h", ">=", (80, 30), (30, 15)),
        tiers("messages_1h", ">=", (60, 25), (20, 10)),
        tiers("profile_updates_24h", ">=", (5, 15), (2, 5)),
        tiers("device_count_24h", ">=", (5, 15), (3, 5)),
        tiers("failed_login_count_24h", ">=", (8, 15), (3, 5)),
        tiers("login_country_changes_24h", ">=", (2, 20)),
        tiers("password_reset_24h", ">=", (1, 10)),
        tiers("recipient_block_rate_24h", ">=", (0.25, 20), (0.10, 10)),
        tiers("message_link_ratio_1h", ">=", (0.50, 15), (0.25, 5)),
    ),
    plan_discount=10,
)

# Conservative rule set: stricter tiers and two-feature conjunctions.
CONSERVATIVE = RuleSet(
    name="conservative",
    source="rule_based",
    version="rule_conservative_v001",
    lines=(
        tiers("account_age_minutes", "<=", (60, 15), (1440, 5)),
        tiers("contacts_24h", ">=", (100, 25), (60, 10)),
        tiers("messages_1h", ">=", (80, 25), (40, 10)),
        conjunction("contacts_and_messages", 20, ("contacts_24h", ">=", 80), ("messages_1h", ">=", 60)),
        tiers("profile_updates_24h", ">=", (6, 10)),
        tiers("device_count_24h", ">=", (6, 10)),
        tiers("failed_login_count_24h", ">=", (10, 10)),
        conjunction(
            "login_country_changes_24h", 25, ("login_country_changes_24h", ">=", 2), ("failed_login_count_24h", ">=", 3)
        ),
        conjunction("password_reset_24h", 15, ("password_reset_24h", ">=", 1), ("login_country_changes_24h", ">=", 1)),
        tiers("recipient_block_rate_24h", ">=", (0.35, 20)),
        conjunction("message_link_ratio_1h", 15, ("message_link_ratio_1h", ">=", 0.60), ("messages_1h", ">=", 40)),
    ),
    plan_discount=15,
)

# Recall-heavy rule set: looser tiers, for fewer missed abusive accounts.
RECALL_HEAVY = RuleSet(
    name="recall_heavy",
    source="rule_based",
    version="rule_recall_heavy_v001",
    lines=(
        tiers("account_age_minutes", "<=", (60, 35), (1440, 20)),
        tiers("contacts_24h", ">=", (70, 35), (20, 20)),
        tiers("messages_1h", ">=", (50, 30), (10, 15)),
        tiers("profile_updates_24h", ">=", (4, 20), (2, 10)),
        tiers("device_count_24h", ">=", (4, 20), (2, 10)),
        tiers("failed_login_count_24h", ">=", (5, 20), (2, 10)),
        tiers("login_country_changes_24h", ">=", (1, 20)),
        tiers("password_reset_24h", ">=", (1, 15)),
        tiers("recipient_block_rate_24h", ">=", (0.15, 20), (0.05, 10)),
        tiers("message_link_ratio_1h", ">=", (0.35, 15), (0.15, 5)),
    ),
    plan_discount=5,
)

RULE_SETS = {rs.name: rs for rs in (BASELINE, CONSERVATIVE, RECALL_HEAVY)}
