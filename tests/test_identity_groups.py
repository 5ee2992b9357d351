"""Identity groups against union-find on hand-built contact graphs."""

from __future__ import annotations

import random

from cardlake.operators.customers import shared_identity_groups

SCHEMA = "SSN long, CUST_PHONE string, CUST_EMAIL string"


def union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for ssn, phone, email in rows:
        if ssn is None:
            continue
        find(ssn)
        for key in (("p", phone), ("e", email.strip().lower() if email is not None else None)):
            if key[1] is None:
                continue
            if key in owners:
                a, b = find(owners[key]), find(ssn)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[key] = ssn
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}


def test_long_chain_and_random_graph(spark):
    # Phone numbers and e-mail addresses are made up for the test.
    chain = [(1000 + i, f"(202)555-{i:04d}", f"user{i + 1}@example.com") for i in range(60)]
    chain += [(1000 + i + 1, None, f" USER{i + 1}@example.com ") for i in range(60)]
    rng = random.Random(5)
    noise = [(5000 + i, f"(303)555-{rng.randrange(40):04d}", None if i % 3 else f"n{rng.randrange(30)}@example.com")
             for i in range(120)]
    loners = [(9000, "(404)555-0000", "solo@example.com"), (None, "(202)555-0001", None)]
    rows = chain + noise + loners
    got = {r.SSN: (r.group_id, r.group_size)
           for r in shared_identity_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == union_find(rows)
    assert got[1000] == (1000, 61)
