"""Linked organisation clusters against a union-find over the same links."""

import json

from helpers import table
from ordermart.operators import clusters
from ordermart.sources import Sources


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    members = {}
    for n, r in comp.items():
        members.setdefault(r, []).append(n)
    return {n: (min(members[r]), len(members[r])) for n, r in comp.items()}


def _expected(spark, orgs_df):
    links = {}
    for r in clusters.memberships(orgs_df).collect():
        links.setdefault(r["link"], []).append(r["org_id"])
    nodes = {r[0] for r in orgs_df.select("org_id").distinct().collect()}
    edges = [(m[0], x) for m in links.values() for x in m[1:]]
    return _union_find(nodes, edges)


def _got(spark, orgs_df):
    return {r["org_id"]: (r["cluster_id"], r["cluster_size"])
            for r in clusters.linked_org_clusters(spark, orgs_df).collect()}


def _org(i, gstin, owner):
    ident = [{"type": "GSTIN", "value": gstin}] if gstin else []
    return {"org_id": f"ORG{i:04d}", "display_name": f"Org {i}", "user_id_owner": owner,
            "owner_name": "x", "status": "ACTIVE", "head_office_org_unit_ref": f"OU{i}",
            "data": json.dumps({"identity": ident})}


def test_long_chain_loners_and_repeats(spark):
    n = 24
    # Made-up organisations: neighbours share a tax id or an owner in turn, forming one long chain.
    rows = [_org(i, f"G{(i + 1) // 2}", f"U{i // 2}") for i in range(n)]
    rows[n - 1]["data"] = None                  # no identity at all; still linked by its owner
    rows += [_org(100, None, "LONER"), _org(101, "SHARED", "A1"), _org(102, "SHARED", "A2"),
             _org(101, "SHARED", "A1")]          # an exact repeat
    orgs = table(spark, "orgs", rows)
    got = _got(spark, orgs)
    assert got == _expected(spark, orgs)
    assert got["ORG0000"] == ("ORG0000", n)
    assert got["ORG0101"] == ("ORG0101", 2) and got["ORG0100"] == ("ORG0100", 1)


def test_odd_tables_match_union_find(spark, odd):
    orgs = Sources(spark, odd)["orgs"]
    assert _got(spark, orgs) == _expected(spark, orgs)
