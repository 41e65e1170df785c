from collections import defaultdict
from itertools import permutations

import pytest

from tidewater.plans import baskets, keyed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_match_brute_force(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    carts, held, both = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in keyed.cart_state_job(spark, root).where("field is not null").collect():
        carts[r.key].add(r.field)
    for items in carts.values():
        for item in items:
            held[item] += 1
        for pair in permutations(items, 2):
            both[pair] += 1
    got = {(r.item, r.other): r for r in baskets.basket_rules_job(spark, root).collect()}
    assert got.keys() == both.keys()
    for (item, other), n in both.items():
        r = got[item, other]
        assert r.carts == n
        assert r.confidence == pytest.approx(n / held[item])
        assert r.lift == pytest.approx(n / held[item] / (held[other] / len(carts)))
