"""Connected components: long chains, repeated and missing values, and how much a round shuffles."""

import random

from panelkit.operators import graph


def smallest_reachable(links):
    """The smallest node that each node reaches, found one link at a time."""
    label = {n: n for n, v in links if n is not None and v is not None}
    changed = True
    while changed:
        least = {}
        for n, v in links:
            if n in label and v is not None:
                least[v] = min(least.get(v, label[n]), label[n])
        after = dict(label)
        for n, v in links:
            if n in label and v is not None:
                after[n] = min(after[n], least[v])
        changed, label = after != label, after
    return label


def test_components_of_chains_and_random_links(spark):
    rnd = random.Random(5)
    order = rnd.sample(range(100), 100)
    chain = [(order[i], i + j) for i in range(100) for j in (0, 1)]
    others = [(rnd.choice([None, *range(200, 300)]), rnd.choice([None, *range(1000, 1080)])) for _ in range(150)]
    links = chain + others + others[:20]
    found = graph.bipartite_components(spark.createDataFrame(links, "county int, site int"), "county", "site").collect()
    assert sorted(map(tuple, found)) == sorted(smallest_reachable(links).items())


def test_a_round_shuffles_its_links_no_more_than_needed(spark, monkeypatch):
    plans = []

    def saved(df, cut=graph.cut_lineage):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(graph, "cut_lineage", saved)
    chain = [(i, i + j) for i in range(20) for j in (0, 1)]
    assert {r.component for r in graph.bipartite_components(spark.createDataFrame(chain, "n int, v int"), "n", "v").collect()} == {0}
    assert len(plans) > 3 and max(plan.count("Exchange hashpartitioning") for plan in plans) <= 3
