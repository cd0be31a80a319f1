"""Exact rounding and share tests agree with Python's decimal arithmetic on random values."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierpay.functions.numbers import exceeds_share, plain_number, ratio_half_up

AMOUNT = st.decimals(min_value=Decimal("-1e9"), max_value=Decimal("1e9"), places=2, allow_nan=False,
                     allow_infinity=False)


def expected_ratio(n: Decimal, d: Decimal, places: int):
    if d == 0:
        return None
    q = Fraction(n) / Fraction(d)
    step = Fraction(1, 10 ** places)
    whole = abs(q) / step
    rounded = int(whole) + (1 if whole - int(whole) >= Fraction(1, 2) else 0)
    return float((rounded * step) * (1 if q >= 0 else -1))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(AMOUNT, AMOUNT), min_size=150, max_size=150))
def test_ratio_half_up_matches_exact_rounding(spark, pairs):
    # Exact half-way cases are added explicitly: 1/8 = 0.125 and 5/200 = 0.025.
    pairs = pairs + [(Decimal("1"), Decimal("8")), (Decimal("5"), Decimal("200")), (Decimal("-1"), Decimal("8")),
                     (Decimal("2"), Decimal("3")), (Decimal("0"), Decimal("0"))]
    df = spark.createDataFrame([(str(n), str(d)) for n, d in pairs], "n string, d string")
    n, d = F.col("n").cast("decimal(20,2)"), F.col("d").cast("decimal(20,2)")
    got = df.select(ratio_half_up(n, d, 2).alias("r2"), ratio_half_up(n * 100, d, 1).alias("r1")).collect()
    for (nv, dv), row in zip(pairs, got):
        assert row["r2"] == expected_ratio(nv, dv, 2), (nv, dv)
        assert row["r1"] == expected_ratio(nv * 100, dv, 1), (nv, dv)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(AMOUNT, AMOUNT), min_size=150, max_size=150))
def test_exceeds_share_matches_fractions(spark, pairs):
    # Boundary cases: exactly 80%, a cent below, and negative wholes.
    pairs = pairs + [(Decimal("80"), Decimal("100")), (Decimal("79.99"), Decimal("100")),
                     (Decimal("-80"), Decimal("-100")), (Decimal("5"), Decimal("0"))]
    df = spark.createDataFrame([(str(p), str(w)) for p, w in pairs], "p string, w string")
    p, w = F.col("p").cast("decimal(20,2)"), F.col("w").cast("decimal(20,2)")
    got = df.select(exceeds_share(p, w, Decimal("0.8")).alias("ge"),
                    exceeds_share(p, w, Decimal("0.8"), strict=True).alias("gt")).collect()
    for (pv, wv), row in zip(pairs, got):
        share = None if wv == 0 else Fraction(pv) / Fraction(wv)
        assert row["ge"] == (share is not None and share >= Fraction(4, 5)), (pv, wv)
        assert row["gt"] == (share is not None and share > Fraction(4, 5)), (pv, wv)


def test_plain_number_text(spark):
    values = [40000.0, 12.5, 1.2e7, 0.1 + 0.2, 100.5, -3.0, None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double")
           .select(plain_number(F.col("x"))).collect()]
    assert got == ["40000", "12.5", "12000000", "0.30000000000000004", "100.5", "-3", None]
