"""Connected components, account clusters and the local session's shared folder."""

from __future__ import annotations

import random
import subprocess
import sys

from jobledger.functions.graph import connected_components
from jobledger.operators.customers import duplicate_accounts


def test_components_match_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(190)] + [(7, 7), (None, 3), (1000, 1001), (1001, 1000)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    links = spark.createDataFrame(pairs, "a long, b long")
    got = sorted(map(tuple, connected_components(links, "a", "b").collect()))
    assert got == sorted((x, find(x)) for x in root)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_long_chain_of_accounts_is_one_cluster(spark):
    """120 accounts, each sharing its phone or email only with the next one."""
    rows = [(i, f"e{(i + 1) // 2}@x.org", f"55500{i // 2:04d}") for i in range(120)]
    accounts = spark.createDataFrame(rows, "id long, email string, phone string")
    got = duplicate_accounts(accounts).collect()
    assert sorted(r.id for r in got) == list(range(120))
    assert {(r.cluster_id, r.cluster_size) for r in got} == {(0, 120)}


def test_local_session_has_a_folder_for_written_tables():
    code = (
        "from jobledger.session import local_session, stored\n"
        "spark = local_session(cores='1')\n"
        "assert stored(spark.range(3), 'numbers').count() == 3\n"
    )
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)
