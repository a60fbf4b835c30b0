"""The chunked roll adjustment equals the plain one-window computation.

Rows are built here, with the awkward cases the chunk boundaries have to
carry across: closes and contracts missing at the start of a chunk, chunks
with no open bar or no close at all, a close of zero, contracts first seen on
closed bars, labels that come back after a roll, and a series without closes.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.operators import adjust, chunked
from tests import one_window

T = dt.datetime


def frame(spark, rows):
    """Bars from ``(series, local_time, close, contract, market_hour)`` tuples."""
    full = []
    for series, t, close, contract, hour in rows:
        d = dict.fromkeys(S.BAR_COLUMNS)
        d.update(contract_name=series, zone="NYC", contract=contract, utc_time=t, nyc_time=t, local_time=t,
                 market_hour=hour, close_price=close, open_price=close)
        full.append(tuple(d[c] for c in S.BAR_COLUMNS))
    return spark.createDataFrame(full, S.struct_type(S.BAR_FIELDS))


def mismatches(single, split):
    j = single.alias("a").join(split.alias("b"), ["contract_name", "local_time"], "full")
    far = lambda c: F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) > 1e-9 * F.greatest(F.abs(F.col(f"a.{c}")), F.lit(1.0))
    bad = j.where(
        (F.col("a.adj").isNull() != F.col("b.adj").isNull())
        | (F.col("a.unadj").isNull() != F.col("b.unadj").isNull())
        | far("adj")
        | far("unadj")
        | ~F.col("a.contract").eqNullSafe(F.col("b.contract"))
        | F.col("a.local_time").isNull()
        | F.col("b.local_time").isNull()
    )
    return bad.select("contract_name", "local_time", "a.contract", "b.contract", "a.adj", "b.adj", "a.unadj", "b.unadj").collect()


def hand_rows():
    rows = []
    day = lambda d, h, m=0: T(2024, 1, d, h, m)
    # A: the first day has no contract yet; the roll to A_2 shows first on a
    # closed bar at the end of day 2; day 3 starts with a missing close and
    # a missing contract; day 4 is all closed; day 5 has a zero close and
    # A_1 comes back for one bar after the roll.
    rows += [
        ("A", day(1, 9), 100.0, None, "open"),
        ("A", day(1, 10), 101.0, None, "open"),
        ("A", day(1, 11), 102.0, "A_1", "open"),
        ("A", day(2, 9), 103.0, "A_1", "open"),
        ("A", day(2, 16, 55), 104.0, "A_2", "closed"),
        ("A", day(3, 0, 5), None, None, "open"),
        ("A", day(3, 0, 10), 106.0, None, "open"),
        ("A", day(3, 1), 107.0, "A_2", "open"),
        ("A", day(4, 1), 108.0, "A_2", "closed"),
        ("A", day(4, 2), 109.0, "A_2", "closed"),
        ("A", day(5, 1), 0.0, "A_2", "open"),
        ("A", day(5, 2), 110.0, "A_1", "open"),
        ("A", day(5, 3), 111.0, "A_2", "open"),
        ("A", day(6, 1), None, "A_3", "open"),
        ("A", day(6, 2), 112.0, "A_3", "open"),
    ]
    # B: no close on its first two days, then prices.
    rows += [
        ("B", day(1, 9), None, "B_1", "open"),
        ("B", day(2, 9), None, "B_1", "closed"),
        ("B", day(3, 9), 50.0, "B_1", "open"),
        ("B", day(3, 10), 55.0, "B_2", "open"),
        ("B", day(4, 10), 60.0, None, "open"),
    ]
    # C: never a close, so no rows.
    rows += [("C", day(1, 9), None, "C_1", "open"), ("C", day(2, 9), None, "C_1", "open")]
    return rows


@pytest.mark.parametrize("unit", ["day", "month"])
def test_hand_built_edges(spark, unit):
    b = frame(spark, hand_rows())
    assert not mismatches(one_window.roll_adjustment(b), chunked.roll_adjustment(b, unit=unit))


def test_hand_built_values(spark):
    b = frame(spark, hand_rows())
    got = {(r.contract_name, r.local_time): r for r in chunked.roll_adjustment(b, unit="day").collect()}
    assert not any(k[0] == "C" for k in got)
    first = got[("A", T(2024, 1, 1, 9))]
    assert first.unadj == pytest.approx(100.0) and first.adj == pytest.approx(100.0)
    # A_1 starts at 11:00 on day 1, so its first move (101 -> 102) is left
    # out of ``adj``. A_2 first shows on a closed bar; its first open bar is
    # the missing-close bar of day 3, which carries the closed bar's close.
    # The closed bar's own move (103 -> 104) counts on neither basis, and the
    # next bar's move (104 -> 106) counts on both.
    adj_before = 101.0 * 103.0 / 102.0
    roll = got[("A", T(2024, 1, 3, 0, 5))]
    assert roll.contract == "A_2"
    assert roll.unadj == pytest.approx(103.0) and roll.adj == pytest.approx(adj_before)
    after = got[("A", T(2024, 1, 3, 0, 10))]
    assert after.unadj == pytest.approx(103.0 * 106.0 / 104.0) and after.adj == pytest.approx(adj_before * 106.0 / 104.0)


def random_rows(seed, series=4, days=25):
    rng = random.Random(seed)
    rows = []
    for s in range(series):
        name = f"S{s}"
        k, price = 1, 100.0
        for d in range(days):
            if rng.random() < 0.2:
                k += 1
            for slot in range(rng.randint(0, 12)):
                t = T(2024, 1, 1) + dt.timedelta(days=d, minutes=5 * rng.randint(0, 287))
                price *= 1 + rng.uniform(-0.02, 0.02)
                close = None if rng.random() < 0.15 else (0.0 if rng.random() < 0.01 else round(price, 4))
                label = None if rng.random() < 0.1 else f"{name}_{k - (1 if rng.random() < 0.05 and k > 1 else 0)}"
                hour = "closed" if rng.random() < 0.3 else "open"
                rows.append((name, t, close, label, hour))
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1]) not in seen:
            seen.add((r[0], r[1]))
            unique.append(r)
    return unique


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_series_with_many_chunks(spark, seed):
    b = frame(spark, random_rows(seed))
    assert not mismatches(one_window.roll_adjustment(b), chunked.roll_adjustment(b, unit="day"))


def test_carry_columns_are_kept(spark):
    b = frame(spark, hand_rows())
    out = chunked.roll_adjustment(b, carry=["open_price", "utc_time"], unit="day")
    assert out.columns == ["contract_name", "local_time", "contract", "unadj", "adj", "open_price", "utc_time"]
    assert out.where(F.col("utc_time") != F.col("local_time")).count() == 0


@pytest.mark.parametrize("rows", [hand_rows, lambda: random_rows(11)])
def test_roll_gaps_explain_the_gap_between_bases(spark, rows):
    b = frame(spark, rows())
    growth = adjust.roll_gaps(b).groupBy("contract_name").agg(F.product(1.0 + F.col("gap")).alias("g"))
    last = one_window.roll_adjustment(b).groupBy("contract_name").agg(
        F.max_by(F.try_divide("unadj", "adj"), "local_time").alias("ratio")
    )
    # A zero close leaves both bases at zero from then on: no ratio to explain.
    got = {r.contract_name: (r.g, r.ratio) for r in growth.join(last, "contract_name").collect() if r.ratio is not None}
    assert got
    for series, (g, ratio) in got.items():
        assert g == pytest.approx(ratio, rel=1e-9), series


def same_rows(a, b, key=("contract_name", "local_time")):
    left = sorted(tuple(r) for r in a.select(*key, *[c for c in a.columns if c not in key]).collect())
    right = sorted(tuple(r) for r in b.select(*key, *[c for c in a.columns if c not in key]).collect())
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert x[: len(key)] == y[: len(key)]
        for u, v in zip(x[len(key):], y[len(key):]):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9)
            else:
                assert u == v


@pytest.mark.parametrize("directions", [("forward", "backward"), ("backward",), ("backward", "forward")])
def test_fill_gaps_in_chunks(spark, directions):
    b = frame(spark, random_rows(5)).select("contract_name", "local_time", "close_price", "open_price")
    whole = one_window.fill_gaps(b, ["close_price", "open_price"], directions)
    split = adjust.fill_gaps(b, ["close_price", "open_price"], directions)
    same_rows(whole, split)


def test_compound_returns_in_chunks(spark):
    rows = random_rows(9)
    returns = spark.createDataFrame(
        [(s, t, None if c is None else (c - 100.0) / 1000.0) for s, t, c, _, _ in rows],
        "contract_name string, local_time timestamp_ntz, rtn double",
    )
    starts = spark.createDataFrame([("S0", 10.0), ("S1", None), ("S2", 5.0)], "contract_name string, start_price double")
    whole = one_window.compound_returns(returns, starts)
    split = adjust.compound_returns(returns, starts)
    assert whole.select("contract_name").distinct().count() == 2
    same_rows(whole, split)


@pytest.mark.parametrize("seed", [4, 8])
def test_return_family_in_chunks(spark, seed):
    b = frame(spark, random_rows(seed))
    plain = one_window.neutralized(b)
    same_rows(adjust.bar_returns(b), one_window.close_returns(b).select("contract_name", "local_time", "rtn"))
    same_rows(adjust.neutralize_rolls(b), plain.select("contract_name", "local_time", F.col("_contract").alias("contract"), F.col("rtn_adj").alias("rtn")))
    same_rows(adjust.roll_gaps(b), plain.where("_start").select("contract_name", F.col("_contract").alias("contract"), "local_time", F.col("rtn").alias("gap")))


def test_rows_with_null_keys_stay(spark):
    day = T(2024, 1, 1)
    rows = [("A", day, 1.0), ("A", None, 2.0), ("A", day.replace(month=3), None), (None, day, 4.0), (None, day.replace(month=2), None), (None, None, None), ("B", day, None)]
    b = spark.createDataFrame(rows, "contract_name string, local_time timestamp_ntz, close_price double")
    filled = adjust.fill_gaps(b, directions=("forward",))
    got = {(r.contract_name, r.local_time): r.close_price for r in filled.collect()}
    assert got == {("A", None): 2.0, ("A", day): 1.0, ("A", day.replace(month=3)): 1.0, (None, None): None, (None, day): 4.0, (None, day.replace(month=2)): 4.0, ("B", day): None}
    assert adjust.bar_returns(b).count() == len(rows)
