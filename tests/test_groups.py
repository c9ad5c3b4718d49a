"""Connected groups, and names that clash, against plain sequential versions."""
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.groups import connected_groups, shared_value_links
from ledgerloom.operators.ordering import clashing_names, uniquify_names


def plain_groups(links):
    group = {}
    for a, b in links:
        one, other = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not other:
            one |= other
            for node in other:
                group[node] = one
    return {node: min(of) for node, of in group.items() if len(of) > 1}


def test_long_chains_and_hubs(spark):
    draw = random.Random(1)
    order = draw.sample(range(3000), 3000)
    chain = list(zip(order, order[1:]))
    hub = [(5000, 5000 + k) for k in range(1, 2000)]
    loose = [(draw.randint(10_000, 12_000), draw.randint(10_000, 12_000)) for _ in range(900)]
    links = [*chain, *hub, *loose, (7, 7), (20_000, 20_000)]
    found = connected_groups(spark.createDataFrame([*links, (None, 3), (3, None)], "a long, b long")).collect()
    groups = plain_groups(links)
    assert {r.node: r.root for r in found} == {node: root for node, root in groups.items() if node != root} and len(found) == len({r.node for r in found})


def test_a_value_that_most_share_gives_one_link_each(spark):
    keyed = spark.range(500).select("id", F.explode(F.array(F.lit("common"), F.concat(F.lit("own"), F.col("id")))).alias("value"))
    assert shared_value_links(keyed).count() == 499
    assert connected_groups(shared_value_links(keyed)).select("root").distinct().count() == 1


def test_no_links(spark):
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_names(names):
    used, out = set(), []
    for name in names:
        new, k = name, 0
        while new in used:
            k += 1
            new = f"{name}-{k}"
        used.add(new)
        out.append(new)
    return out


def unique(spark, names):
    runs = spark.createDataFrame([(f"f{k // 50:03}", k % 50, name) for k, name in enumerate(names)], "_source string, first_row long, name string")
    rows = uniquify_names(runs, block_rows=8).orderBy("_source", "first_row").collect()
    assert [r.name for r in rows] == names
    return [r.unique_name for r in rows]


@pytest.mark.parametrize("seed", range(3))
def test_clashing_names_equal_the_sequential_rule(spark, seed):
    draw = random.Random(seed)
    bases = ["A", "A-1", "A-2", "A-1-1", "A-3", "A-9", "B-7", "B", "B-01", "C-1", "D", "A-1-1-1", "B-99999999999999999999"]
    names = [draw.choice(bases) for _ in range(160)] + [f"E-{draw.randint(1, 30)}" for _ in range(60)] + ["E"] * 12
    draw.shuffle(names)
    assert unique(spark, names) == plain_names(names)


def test_one_name_beside_many_with_numbers_makes_no_group(spark):
    names = [f"PICK-2024-{k}" for k in range(1, 400)]
    names = [*names[:200], "PICK-2024", *names[200:], "PICK-2024-7"]
    counted = spark.createDataFrame([(n, names.count(n)) for n in set(names)], "name string, runs long")
    assert clashing_names(counted).count() == 0
    assert unique(spark, names) == plain_names(names)
