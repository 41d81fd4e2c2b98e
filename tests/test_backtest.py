"""The yearly backtest against a plain reckoning, and with later records added."""

from __future__ import annotations

import math
import random

import pytest

from ratingsrec.operators.backtest import yearly_backtest

SCHEMA = "user_id string, business_id string, stars double, year int"


def plain_errors(rows, year):
    past, now = [r for r in rows if r[3] < year], [r for r in rows if r[3] == year]
    users, stars = {u for u, *_ in past}, {}
    for _, b, s, _ in past:
        stars.setdefault(b, []).append(s)
    scored = [(b, s) for u, b, s, _ in now if u in users and b in stars]
    mean = sum(s for _, _, s, _ in past) / len(past)
    rmse = lambda guess: math.sqrt(sum((s - guess(b)) ** 2 for b, s in scored) / len(scored)) if scored else None
    return len(past), len(now), len(scored), rmse(lambda b: mean), rmse(lambda b: sum(stars[b]) / len(stars[b]))


def known(values):
    return [-1 if v is None else v for v in values]


def test_errors_and_later_records(spark):
    rng = random.Random(8)
    draw = lambda year: (f"u{rng.randint(0, 20 + year % 10)}", f"b{rng.randint(0, 9)}", float(rng.randint(1, 5)), year)
    rows = [draw(year) for year in (2013, 2014, 2016) for _ in range(120)] + [("new", "b1", 5.0, 2017), ("u1", "fresh", 1.0, 2017)]
    run = lambda some: {r.year: tuple(r)[1:] for r in yearly_backtest(spark.createDataFrame(some, SCHEMA), seed=42).collect()}
    got = run(rows)
    assert got.keys() == {2014, 2016, 2017}
    for year, (*found, factor_rmse) in got.items():
        assert known(found) == pytest.approx(known(plain_errors(rows, year)), abs=1e-9)
        assert (factor_rmse is None) == (found[2] == 0)
    later = run(rows + [(f"a{n % 30}", f"b{n % 12}", 5.0, 2018) for n in range(200)])
    assert later.pop(2018)[0] == len(rows)
    for year in later:
        assert known(later[year]) == pytest.approx(known(got[year]), rel=1e-5)


def test_one_year_gives_no_row(spark):
    assert yearly_backtest(spark.createDataFrame([("u", "b", 1.0, 2020)], SCHEMA)).count() == 0
