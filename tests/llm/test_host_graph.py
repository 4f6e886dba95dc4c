"""Trust and distrust in small made-up host graphs."""

from __future__ import annotations

import random

import pytest

from arcspark.llm import url_filter


def test_one_bad_link_among_many_blocks_no_host(spark):
    link = lambda host: f'<a href="http://{host}/">x</a>'
    pages = [(1, "http://busy.test/", link("good.test") * 500 + link("a.net")), (2, "http://fan.test/", link("a.net") * 3 + link("good.test")),
             (3, "http://reader.test/", link("busy.test")), (4, "http://good.test/", ""), (5, "http://a.net/", "")]
    got = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["host"]: r["verdict"] for r in got} == {"busy.test": "allow", "fan.test": "block", "reader.test": "allow", "good.test": "allow", "a.net": "block"}


def test_ranks_equal_a_plain_iteration(spark):
    chance = random.Random(3)
    links = {(a, b): chance.randrange(1, 9) for a in range(12) for b in chance.sample(range(12), 3) if a != b}
    out = {a: sum(n for (x, _), n in links.items() if x == a) for a in range(12)}
    seeds = {0: (1.0, 0.0), 1: (1.0, 0.0), 5: (0.0, 1.0)}
    trust, distrust = [0.0] * 12, [0.0] * 12
    for _ in range(200):
        next_trust, next_distrust = ([0.15 * seeds.get(h, (0, 0))[k] for h in range(12)] for k in (0, 1))
        for (a, b), n in links.items():
            next_trust[b] += 0.85 * trust[a] * n / out[a]
            next_distrust[a] += 0.85 * distrust[b] * n / out[a]
        trust, distrust = next_trust, next_distrust
    graph = spark.createDataFrame([(f"h{a}", f"h{b}", n) for (a, b), n in links.items()], "source string, target string, n long")
    given = spark.createDataFrame([(f"h{h}", *w) for h, w in seeds.items()], "host string, trust double, distrust double")
    for r in url_filter.propagate(graph, given).collect():
        h = int(r["host"][1:])
        assert (r["trust"], r["distrust"]) == pytest.approx((trust[h], distrust[h]), abs=1e-4)
