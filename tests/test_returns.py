"""Matched returns against replaying every customer's purchases one by one."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from strata.plans import returns
from strata.plans.silver import silver_sales


def replay(sales):
    groups = defaultdict(list)
    for s in sales:
        if None not in (s.client_id, s.produit_id, s.date_vente, s.quantite) and s.quantite:
            groups[s.client_id, s.produit_id].append(s)
    found = set()
    for keys, rows in groups.items():
        rows.sort(key=lambda s: (s.date_vente, s.vente_id))
        left = {s.vente_id: s.quantite for s in rows if s.quantite > 0}
        for back in (s for s in rows if s.quantite < 0):
            open_units = -back.quantite
            for buy in rows:
                if buy.quantite > 0 and buy.date_vente < back.date_vente:
                    units = min(open_units, left[buy.vente_id])
                    if units:
                        left[buy.vente_id] -= units
                        open_units -= units
                        found.add((back.vente_id, buy.vente_id, *keys, back.date_vente, buy.date_vente, units))
            if open_units:
                found.add((back.vente_id, None, *keys, back.date_vente, None, open_units))
    return found


def check(sales):
    found = [tuple(r) for r in returns.match_returns(sales).collect()]
    assert len(found) == len(set(found)) and set(found) == replay(sales.collect())
    return found


@pytest.mark.parametrize("per_part", [4096, 3])
def test_equals_a_replay(spark, monkeypatch, per_part):
    monkeypatch.setattr(returns, "UNITS_PER_PART", per_part)
    rng = random.Random(2)
    day = dt.datetime(2024, 5, 1)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([1, 2]), day + dt.timedelta(hours=12 * rng.randrange(40)),
             rng.choice([-7, -2, -1, -1, 0, 1, 2, 3, None])) for i in range(400)]
    columns = "vente_id long, client_id long, produit_id long, date_vente timestamp_ntz, quantite int"
    found = check(spark.createDataFrame(rows, columns))
    assert {r[1] is None for r in found} == {True, False}
    assert check(spark.createDataFrame([], columns)) == []


@pytest.mark.parametrize("folder", ["medium_root", "odd_root"])
def test_feed(spark, request, folder):
    sales = silver_sales(spark, request.getfixturevalue(folder))
    assert check(sales)
