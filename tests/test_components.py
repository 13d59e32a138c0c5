import random

from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.operators.identity import identity_clusters


def by_union(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            x, y = sorted((find(a), find(b)))
            parent[y] = x
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(7, 7), (None, 3), (9, None), (1, 2), (2, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == by_union(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chain_of_customers_is_one_cluster(spark):
    """Each record shares its email with the one before and its phone with the one after."""
    n = 2000
    order = [*range(2, n // 2), 1, *range(n // 2, n), 0]
    rows = [(f"C{c:05d}", f"m{i // 2}@x.example", str(10_000_000 + (i + 1) // 2)) for i, c in enumerate(order)]
    customers = spark.createDataFrame(rows, "id string, email string, phone_number string")
    found = identity_clusters(customers).agg(
        F.countDistinct("cluster_id"), F.min("cluster_id"), F.min("cluster_size"), F.count("*")).first()
    assert tuple(found) == (1, "C00000", n, n)
