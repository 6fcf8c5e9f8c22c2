"""Identity clusters equal a brute-force union-find over the same links."""

from __future__ import annotations

from cardflow.operators import identity
from cardflow.sources import tables


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key: dict = {}
    for ssn, key in links:
        by_key.setdefault(key, []).append(ssn)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_clusters_match_union_find(spark, small_dir):
    holders, txns = tables.cardholders(spark, small_dir), tables.card_txns(spark, small_dir)
    got = {r.SSN: (r.CLUSTER_ID, r.CLUSTER_SIZE) for r in identity.customer_identity_clusters(holders, txns).collect()}
    nodes = [r.SSN for r in identity.identity_nodes(holders, txns).collect()]
    links = [(r.SSN, r.KEY) for r in identity.identity_links(holders, txns).collect()]
    root = _union_find(nodes, links)
    sizes: dict = {}
    for n, r in root.items():
        sizes[r] = sizes.get(r, 0) + 1
    assert got == {n: (r, sizes[r]) for n, r in root.items()}


def test_chain_of_links_joins_one_cluster(spark):
    # Made-up customers: 1-2 share a card, 2-3 an e-mail (case and spaces differ), 4 is alone.
    holders = spark.createDataFrame(
        [(1, "c1", "a@x.org"), (2, "c1", " B@x.org"), (3, "c3", "b@x.org "), (4, "c4", None)],
        "SSN bigint, CREDIT_CARD_NO string, CUST_EMAIL string",
    )
    txns = spark.createDataFrame([(5, "c4"), (6, "c9"), (None, "c1")], "CUST_SSN bigint, CREDIT_CARD_NO string")
    got = {r.SSN: (r.CLUSTER_ID, r.CLUSTER_SIZE) for r in identity.customer_identity_clusters(holders, txns).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1)}


def test_long_chain_collapses_in_few_rounds(spark):
    # Made-up chain: SSN i and i+1 share card c<i>, for 64 SSNs.
    holders = spark.createDataFrame(
        [(i, f"c{i}", None) for i in range(1, 64)] + [(i + 1, f"c{i}", None) for i in range(1, 64)],
        "SSN bigint, CREDIT_CARD_NO string, CUST_EMAIL string",
    )
    txns = spark.createDataFrame([], "CUST_SSN bigint, CREDIT_CARD_NO string")
    got = identity.customer_identity_clusters(holders, txns).collect()
    assert {(r.CLUSTER_ID, r.CLUSTER_SIZE) for r in got} == {(1, 64)} and len(got) == 64
