"""Referral graph jobs against a brute-force walk on small made-up graphs."""

from __future__ import annotations

import collections
import random

import pytest

from memberflow.operators import referral_graph as G


def brute(edges: dict[int, int | None]):
    ids = set(edges)
    par = {v: (r if r in ids else None) for v, r in edges.items()}
    depth, cyc = {}, {}
    for v in ids:
        path, cur = [], v
        while par[cur] is not None and cur not in path:
            path.append(cur)
            cur = par[cur]
        if par[cur] is None:
            depth[v] = (len(path), cur, False)
        else:
            depth[v] = (None, None, True)
            loop = path[path.index(cur):] if cur in path else None
            if loop:
                for c in loop:
                    cyc[c] = (min(loop), len(loop))
    children = collections.defaultdict(list)
    for v in ids:
        if par[v] is not None:
            children[par[v]].append(v)
    uf = {v: v for v in ids}

    def find(x):
        while uf[x] != x:
            x = uf[x]
        return x

    for v in ids:
        if par[v] is not None and find(v) != find(par[v]):
            uf[find(v)] = find(par[v])
    groups = collections.defaultdict(list)
    for v in ids:
        groups[find(v)].append(v)
    comm = {v: (min(g), len(g)) for g in groups.values() for v in g}
    down = {}
    for r in ids:
        direct = sum(1 for c in children[r] if c != r)
        if not direct:
            continue
        seen, stack = set(), [r]
        while stack:
            for c in children[stack.pop()]:
                if c not in seen:
                    seen.add(c)
                    stack.append(c)
        seen.discard(r)
        best = 0
        stack = [(r, frozenset([r]), 0)]
        while stack:
            x, on, length = stack.pop()
            best = max(best, length)
            for c in children[x]:
                if c not in on:
                    stack.append((c, on | {c}, length + 1))
        down[r] = (direct, len(seen), best)
    return depth, cyc, comm, down


def made_up_graph(seed: int) -> dict[int, int | None]:
    """A long chain, a bushy tree, a 3-cycle and a 5-cycle with tails, self-loops and dangling ids."""
    rnd = random.Random(seed)
    edges: dict[int, int | None] = {1: None}
    for v in range(2, 40):
        edges[v] = v - 1
    for v in range(40, 70):
        edges[v] = rnd.choice([1, 5, 20, 39, 41, 45])
    edges.update({100: 101, 101: 102, 102: 100, 103: 100, 104: 103, 105: 101})
    edges.update({200: 201, 201: 202, 202: 203, 203: 204, 204: 200, 210: 202, 211: 210, 212: 211})
    edges.update({300: 300, 301: 300, 302: 301, 400: 999, 401: 0, 402: None})
    return edges


@pytest.fixture()
def graph(spark):
    edges = made_up_graph(7)
    rows = [(v, "n", None, 0, None, 0, 0, 0, 0, 0, 0 if r is None else r) for v, r in edges.items()]
    rows = [r[:10] + (None,) if r[0] == 402 else r for r in rows]
    df = spark.createDataFrame(rows, "member_id bigint, name string, email string, joined bigint, ip_address string, "
                                     "posts int, bday_day int, bday_month int, bday_year int, "
                                     "members_profile_views int, referred_by bigint")
    return df, brute({v: (None if r in (None, 0) else r) for v, r in edges.items()})


def test_chain_depth(graph):
    df, (depth, _, _, _) = graph
    got = {r.member_id: (r.depth, r.root_id, r.in_cycle) for r in G.referral_chain_depth(df).collect()}
    assert got == depth
    assert got[39] == (38, 1, False)


def test_cycles(graph):
    df, (_, cyc, _, _) = graph
    got = {r.member_id: (r.cycle_id, r.cycle_size) for r in G.referral_cycles(df).collect()}
    assert got == cyc


def test_communities(graph):
    df, (_, _, comm, _) = graph
    got = {r.member_id: (r.group_id, r.group_size) for r in G.referral_communities(df).collect()}
    assert got == comm


def test_downline(graph):
    df, (_, _, _, down) = graph
    got = {r.member_id: (r.direct, r.downline, r.levels) for r in G.referral_downline_size(df).collect()}
    assert got == down
