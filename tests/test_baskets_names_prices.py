"""Pairs, near names and price tiers against plain counts; hot groups are spread over tasks."""

import random
from collections import Counter
from itertools import combinations

from ledgerflow.plans.baskets import products_bought_together
from ledgerflow.plans.names import similar_names
from ledgerflow.plans.price_tiers import type_price_tiers

SALES = ("index bigint, id_guid string, date_sale string, warehouse string, registr string, "
         "partner_code string, count string, price_deal string")


def sale(document, product, count="1", price="1.00"):
    return (0, product, "2021-01-10", "W", document, "P", count, price)


def test_large_documents_are_paired_in_blocks(spark):
    rng = random.Random(3)
    # Made-up sales: two documents of many products, many small ones, repeated lines and returns.
    documents = {f"large-{i}": {f"p{x:03d}" for x in rng.sample(range(90), 60)} for i in range(2)}
    documents |= {f"small-{i}": {f"p{x:03d}" for x in rng.sample(range(90), rng.randint(1, 5))}
                  for i in range(60)}
    rows = [sale(d, p) for d, held in documents.items() for p in held]
    rows += rows[:30] + [sale("small-1", "p089", "-1"), sale("small-2", None)]
    shared, holds = Counter(), Counter()
    for held in documents.values():
        holds.update(held)
        shared.update(pair for a, b in combinations(held, 2) for pair in ((a, b), (b, a)))
    expected = set()
    for product in holds:
        others = sorted((-n, b) for (a, b), n in shared.items() if a == product)[:5]
        expected |= {(product, i + 1, b, -n, -n / holds[product] * 100.0)
                     for i, (n, b) in enumerate(others)}
    revenue = spark.createDataFrame(rows, SALES)
    for block in (7, 500):
        found = products_bought_together(revenue, block=block).collect()
        assert len(found) == len(expected)
        assert {tuple(r) for r in found} == expected
    assert products_bought_together(revenue.where("false")).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(4)
    names = {None, "", " ", "a", "ab", "Б", " б ", "ü" * 150, "ü" * 148 + "u"}
    names |= {"".join(rng.choice("абв1") for _ in range(rng.randint(3, 7))) for _ in range(60)}
    for name in sorted(n for n in names if n)[:40]:
        at = rng.randint(0, len(name))
        names |= {name[:at] + "Г" + name[at:], name[:at] + name[at + 1:], f" {name.upper()}  "}
    rows = [(kind, n) for n in names for kind in ("partner", "product")] + [("partner", "a")]
    found = similar_names(spark.createDataFrame(rows, "kind string, name string")).collect()
    known = sorted(n for n in names if n is not None)
    expected = {(kind, a, b, d) for kind in ("partner", "product")
                for a, b in combinations(known, 2)
                if (d := distance(a.strip().lower(), b.strip().lower())) <= 2}
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def test_one_large_type_is_split_by_price(spark):
    rows = [sale("d", "g", price=f"{p}.{c:02d}") for p in (0, 1, 9, 5_000, 70_000)
            for c in range(40)] + [sale("d", "g", price="-3.50")] * 9
    guid = spark.createDataFrame([("g", "T", "n"), ("g", "T", "n"), ("h", None, "n")],
                                 "id_guid string, vid_nom string, name_nom string")
    tiers = {r.tier: r for r in type_price_tiers(spark.createDataFrame(rows, SALES), guid).collect()}
    prices = sorted(float(r[-1]) for r in rows)
    quartiles = [prices[-(-k * len(prices) // 4) - 1] for k in (1, 2, 3, 4)]
    assert [float(tiers[k].price_to) for k in (1, 2, 3, 4)] == quartiles
    assert {float(t.median_price) for t in tiers.values()} == {quartiles[1]}
    assert sum(t.lines for t in tiers.values()) == len(rows)
