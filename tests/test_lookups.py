"""Several lookups in one pass, substring lookups with very common parts, and how often sheets are read."""
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import matching as M
from ledgerloom.plans import orders, resolution


def test_several_lookups_equal_one_after_another(spark):
    rows = spark.createDataFrame([(k, c, n) for k, (c, n) in enumerate([("a", "xy"), (None, "x"), ("b", None), ("a", "xy"), ("zz", "none")])], "k int, c string, n string")
    codes = spark.createDataFrame([(3, "a"), (1, "a"), (2, "b")], "id long, code string")
    names = spark.createDataFrame([(9, "wxyz"), (8, "xy z"), (7, "x")], "no long, name string")
    tiers = [M.Tier("eq", F.col("n"), F.col("name")), M.Tier("part", F.col("n"), F.col("name"), "contains")]
    both = M.resolve_all(rows, [M.Lookup(codes, [M.Tier("code", F.col("c"), F.col("code"))], "code"), M.Lookup(names, tiers, "name", "no")])
    found = sorted((r.k, r.code_id, r.code_tier, r.code_candidates, r.name_id, r.name_tier, r.name_candidates) for r in both.collect())
    assert found == [(0, 1, "code", 2, 8, "part", 2), (1, None, "none", 0, 7, "eq", 1), (2, 2, "code", 1, None, "none", 0),
                     (3, 1, "code", 2, 8, "part", 2), (4, None, "none", 0, None, "none", 0)]
    assert both.columns == [*rows.columns, "code_id", "code_tier", "code_candidates", "name_id", "name_tier", "name_candidates"]


def test_a_prefix_that_most_values_share(spark, monkeypatch):
    monkeypatch.setattr(M, "GRAM_ROWS", 7)
    values = [f"C000{k:03}" for k in range(300)] + ["other", "C0", None]
    hay = spark.createDataFrame(list(enumerate(values)), "id long, h string")
    needles = ["C000", "C0", "C", "000", "C00012", "C000299", "er", "nothing", "%_", ""]
    asked = spark.createDataFrame([(n,) for n in needles], "v string")
    expected = {(n, k) for n in needles if n for k, v in enumerate(values) if v and n in v}
    assert {tuple(r) for r in M.contains_pairs(asked, hay).collect()} == expected
    lowest = {r.v: (r.low, r.n) for r in M.contains_lowest(asked, hay).collect()}
    assert lowest == {n: (min(k for m, k in expected if m == n), sum(m == n for m, _ in expected)) for n in {n for n, _ in expected}}


def broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_only_short_needles_and_common_grams_are_broadcast(spark):
    names = spark.range(50).select("id", F.format_string("company number %s", "id").alias("h"))
    asked = names.select(F.substring("h", 9, 20).alias("v"))
    found = M.contains_lowest(asked, names)
    assert broadcasts(found) <= 3  # the common 3-grams are on both sides
    assert {(r.v, r.low, r.n) for r in found.collect()} == {(f"number {k}", k, 11 if 0 < k < 5 else 1) for k in range(50)}


def test_an_exact_lookup_broadcasts_no_master_keys(spark):
    master = spark.range(50).select("id", F.format_string("C%s", "id").alias("code"))
    keys = master.select(F.struct(F.col("code").alias("_k0")).alias("_key"))
    lookup = M.Lookup(master, [M.Tier("code", F.col("code"), [F.col("code"), F.upper("code")])], "found")
    assert broadcasts(M._best_matches(keys, lookup)) == 0


def test_delivery_addresses_prefer_the_parent(spark):
    partners = spark.createDataFrame([(1, "North depot"), (2, "South Depot"), (3, "Office")], "id long, name string")
    pairs = spark.createDataFrame([(2, "depot"), (3, "Depot"), (None, "depot"), (3, "harbour"), (9, "office")], "parent_id long, cell string")
    found = resolution.delivery_addresses(pairs, partners)
    assert {tuple(r) for r in found.collect()} == {(2, "depot", 2, "parent"), (3, "Depot", 1, "any_partner"), (None, "depot", 1, "any_partner"),
                                                   (3, "harbour", None, "create"), (9, "office", 3, "any_partner")}


def test_product_variants_are_not_broadcast(spark, tables_dir):
    assert broadcasts(resolution.match_product_variants(spark, tables_dir)) == 0


def test_suggestions_broadcast_only_short_prefixes_and_common_grams(spark, tables_dir):
    assert broadcasts(resolution.suggest_partner_matches(spark, tables_dir)) <= 3
