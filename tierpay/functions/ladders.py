"""Tier ladders compiled to ``CASE WHEN`` chains.

Ladders are first-match and not marginal: the first step whose threshold the
metric reaches pays the step's value. A step is reached at ``>=`` when
inclusive and at ``>`` when strict.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierpay.functions.numbers import dec


@dataclass(frozen=True)
class Step:
    threshold: Decimal
    value: object
    inclusive: bool = True

    def reached(self, metric: Column) -> Column:
        t = dec(self.threshold)
        return metric >= t if self.inclusive else metric > t


@dataclass(frozen=True)
class Ladder:
    steps: tuple[Step, ...]
    default: object = 0

    def value(self, metric: Column, as_literal=lambda v: F.lit(v)) -> Column:
        """Payout of the first step reached; the default otherwise (also for NULL)."""
        expr = None
        for step in self.steps:
            lit = as_literal(step.value)
            expr = F.when(step.reached(metric), lit) if expr is None else expr.when(step.reached(metric), lit)
        default = as_literal(self.default)
        return default if expr is None else expr.otherwise(default)

    def next_threshold(self, metric: Column) -> Column:
        """Lowest threshold not yet reached; NULL at the top step."""
        expr = None
        for step in sorted(self.steps, key=lambda s: s.threshold):
            t = dec(step.threshold)
            cond = ~step.reached(metric)
            expr = F.when(cond, t) if expr is None else expr.when(cond, t)
        return expr


def ladder(*steps, default=0) -> Ladder:
    """Build a ladder from ``(threshold, value[, inclusive])`` tuples, first match first."""
    built = []
    for s in steps:
        threshold, value, *rest = s
        built.append(Step(Decimal(str(threshold)), value, rest[0] if rest else True))
    return Ladder(tuple(built), default)
