"""Operators on small inputs built here, each checked against a plain Python
version of the same rule.  Blocks are made tiny so that values and counts
must cross block boundaries."""

import io
import itertools
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators import ordering as O
from ledgerloom.operators import predicates as P
from ledgerloom.operators.matching import Tier, contains_pairs, match_band, resolve
from ledgerloom.operators.merge import allocate_ids, apply_plan


def _sheet(spark, n_files=3, rows=23, seed=7):
    rnd = random.Random(seed)
    data = []
    for f in range(n_files):
        for r in range(2, rows + 2):
            v = rnd.choice([None, "", "  ", "nan", "None", "A", " B ", "C", "A"])
            data.append((f"file{f}.xlsx#S", r, v))
    data.append(data[5])  # a row delivered twice
    return spark.createDataFrame(data, "_source string, _row long, v string")


def _brute_fill(rows):
    out, last = {}, {}
    for src, r, v in sorted(set(rows)):
        c = v.strip() if v is not None else None
        c = None if c is None or c.lower() in ("", "nan", "none") else c
        if c is not None:
            last[src] = c
        out[(src, r)] = last.get(src)
    return out


def test_fill_down_crosses_blocks(spark):
    df = _sheet(spark)
    got = O.fill_down(O.distinct_rows(df, block_rows=4), {"f": C.cell("v")}).select("_source", "_row", "f")
    expect = _brute_fill([tuple(r) for r in df.collect()])
    assert {(r["_source"], r["_row"]): r["f"] for r in got.collect()} == expect
    assert got.count() == len(expect)


def test_segments_cross_blocks(spark):
    df = _sheet(spark, seed=3)
    d = O.distinct_rows(df, block_rows=4)
    got = {(r["_source"], r["_row"]): r["g"] for r in O.segment_on_change(d, C.cell("v"), out="g").collect()}
    expect = {}
    for src, rows in itertools.groupby(sorted(set(tuple(r) for r in df.collect())), key=lambda t: t[0]):
        g, prev, first = 1, None, True
        for _, r, v in rows:
            c = v.strip() if v is not None else None
            c = None if c is None or c.lower() in ("", "nan", "none") else c
            if not first and (c is None or prev is None or c != prev):
                g += 1
            expect[(src, r)] = g
            prev, first = c, False
    assert got == expect


def test_positions_cross_blocks(spark):
    df = O.with_blocks(_sheet(spark, seed=5).dropDuplicates(["_source", "_row"]), block_rows=4)
    got = O.positions(df, ["v"], ["_source", "_row"], ["_source", "_blk"]).collect()
    rows = sorted(((r["v"], r["_source"], r["_row"]) for r in df.collect()),
                  key=lambda t: (t[0] is None, t[0] or "", t[1], t[2]))
    expect = {}
    for v, grp in itertools.groupby(rows, key=lambda t: t[0]):
        for i, (_, s, r) in enumerate(grp, start=1):
            expect[(s, r)] = i
    assert {(r["_source"], r["_row"]): r["position"] for r in got} == expect


def _brute_uniquify(runs):
    used, out = set(), {}
    for src, first, name in sorted(runs):
        new = name
        if name in used:
            k = 1
            while f"{name}-{k}" in used:
                k += 1
            new = f"{name}-{k}"
        used.add(new)
        out[(src, first)] = new
    return out


def test_uniquify_names_matches_sequential_rule(spark):
    # Made-up transfer names, with suffixed names that collide with generated ones.
    names = ["WH/IN/1", "WH/IN/1", "WH/IN/1-1", "WH/IN/1", "A", "A", "B-2", "B", "B", "B", "A-1-1", "A-1"]
    runs = [(f"f{i % 3}", 10 * i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(runs, "_source string, first_row long, name string")
    got = {(r["_source"], r["first_row"]): r["unique_name"] for r in O.uniquify_names(df, block_rows=2).collect()}
    assert got == _brute_uniquify(runs)
    assert len(set(got.values())) == len(runs)


def test_resolve_tiers_against_brute_force(spark):
    master = [(1, "ABC01", "Acme Trading"), (2, "abc01", "Acme"), (3, "X9", "บริษัท ทดสอบ จำกัด"),
              (4, None, "Zeta 100%"), (5, "Q", "Q_Q")]
    cells = [("abc01",), ("C0",), ("acme",), ("ทดสอบ",), ("100%",), ("q",), (None,), ("zz",), ("_",)]
    m = spark.createDataFrame(master, "id long, code string, name string")
    df = spark.createDataFrame(cells, "cell string")
    tiers = [Tier("code", F.lower("cell"), F.lower("code")),
             Tier("code_contains", F.lower("cell"), F.lower("code"), "contains"),
             Tier("name_contains", F.lower("cell"), F.lower("name"), "contains")]
    got = {r["cell"]: (r["x_id"], r["x_tier"], r["x_candidates"]) for r in resolve(df, m, tiers, "x").collect()}

    def brute(c):
        if c is None:
            return (None, "none", 0)
        c = c.lower()
        for name, test in (("code", lambda i, k, n: k is not None and k.lower() == c),
                           ("code_contains", lambda i, k, n: k is not None and c in k.lower()),
                           ("name_contains", lambda i, k, n: n is not None and c in n.lower())):
            ids = sorted(i for i, k, n in master if test(i, k, n))
            if ids:
                return (ids[0], name, len(ids))
        return (None, "none", 0)

    assert got == {c: brute(c) for (c,) in cells}


def test_contains_pairs_blocked_equals_naive(spark):
    rnd = random.Random(11)
    alphabet = "abcกขค%_ "
    hay = [(i, "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12)))) for i in range(60)]
    needles = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 4))) for _ in range(40)})
    h = spark.createDataFrame(hay, "id long, h string")
    n = spark.createDataFrame([(v,) for v in needles], "v string")
    got = {(r["v"], r["id"]) for r in contains_pairs(n, h).collect()}
    assert got == {(v, i) for v in needles for i, s in hay if v in s}


def test_band_join_against_brute_force(spark):
    taxes = [(1, 7.0), (2, 7.005), (3, 10.0), (4, 0.0), (5, -3.0)]
    vals = [(7.0,), (6.99,), (10.02,), (0.009,), (None,), (-2.995,)]
    m = spark.createDataFrame(taxes, "id long, amount double")
    df = spark.createDataFrame(vals, "v double")
    got = {r["v"]: (r["t_id"], r["t_candidates"]) for r in
           match_band(df, F.col("v"), m, F.col("amount"), 0.01, "t").collect()}
    for (v,) in vals:
        ids = sorted(i for i, a in taxes if v is not None and abs(a - v) < 0.01)
        assert got[v] == ((ids[0] if ids else None), len(ids))


def test_allocate_ids_dense_and_ordered(spark):
    keys = spark.createDataFrame([(k,) for k in ["b", "a", "c", "a", "ข", "A"]], "k string")
    got = {r["k"]: r["new_id"] for r in allocate_ids(keys, ["k"], 100).collect()}
    assert sorted(got.values()) == list(range(101, 101 + len(got)))
    assert [k for k, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(got)


def test_apply_plan_is_idempotent_and_dry_run_is_plan(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", None)],
                                   "id long, code string, limit double")
    plan = spark.createDataFrame([(1, "delete", None, None), (2, "update", None, 5.0),
                                  (9, "create", "z", 9.0), (8, "update", "no", 1.0)],
                                 "id long, _action string, code string, limit double")
    once = apply_plan(target, plan, "id")
    assert sorted(map(tuple, once.collect())) == [(2, "b", 5.0), (3, "c", None), (9, "z", 9.0)]
    assert sorted(map(tuple, apply_plan(once, plan, "id").collect())) == sorted(map(tuple, once.collect()))
    assert apply_plan(target, plan, "id", dry_run=True) is plan


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="Cover" sheetId="1" r:id="rId1"/><sheet name="Data" sheetId="2" r:id="rId2"/>'
                   f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
                   f'</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   f'<row r="1"><c r="A1" t="s"><v>0</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{rows_xml}'
                   f'</sheetData></worksheet>')
    return buf.getvalue()


def test_filter_records_against_brute_force(spark):
    products = [(1, "Pro Saw", True, 150.0, 10), (2, "Basic", True, 50.0, 11), (3, "pro drill", False, 10.0, 11),
                (4, "Probe", False, 500.0, None), (5, "Tape", True, 101.0, 12)]
    partners = [(10, "TH"), (11, "TH"), (12, "SG")]
    p = spark.createDataFrame(products, "id long, name string, sale_ok boolean, list_price double, seller long")
    s = spark.createDataFrame(partners, "id long, country_code string")
    domain = ["|", ["&", ("sale_ok", "=", True), ("list_price", ">", 100.0)],
              ["&", ("seller.country_code", "=", "TH"), ("name", "ilike", "PRO")]]
    got = sorted(r["id"] for r in P.filter_records(p, domain, {"seller": P.Link("seller", s)}).collect())
    country = dict(partners)
    expect = sorted(i for i, n, ok, lp, sel in products
                    if (ok and lp > 100) or (country.get(sel) == "TH" and "pro" in n.lower()))
    assert got == expect


def test_cells_parse_dirty_values(spark):
    df = spark.createDataFrame([(" ฿1,250.50 ",), ("๑๒.๕",), ("12..5",), ("N/A",), ("-",), (None,), ("31/02/2025",),
                                ("45865",), ("7/26/25",), ("1234.0",)], "c string")
    got = df.select("c", C.amount("c")[0].alias("a"), C.amount("c")[1].alias("bad"),
                    C.parse_date("c", ("mdy", "dmy")).alias("d"), C.code("c").alias("k")).collect()
    by = {r["c"]: r for r in got}
    assert float(by[" ฿1,250.50 "]["a"]) == 1250.5 and not by[" ฿1,250.50 "]["bad"]
    assert float(by["๑๒.๕"]["a"]) == 12.5
    assert by["12..5"]["bad"] and by["N/A"]["bad"] and not by["-"]["bad"]
    assert by["31/02/2025"]["d"] is None
    assert str(by["45865"]["d"]) == "2025-07-27" and str(by["7/26/25"]["d"]) == "2025-07-26"
    assert by["1234.0"]["k"] == "1234"


def test_vocabularies_and_nfkc(spark):
    df = spark.createDataFrame([("ＡＢＣ　１２ ( x )",), ("Receivable",), (" cost of revenue ",),
                                ("liability_credit_card",), ("Storable Product",), ("วัตถุดิบ",), (None,)], "c string")
    got = {r["c"]: r for r in df.select("c", C.clean_text("c", normalize=True).alias("t"),
                                        C.account_type("c").alias("a"), C.product_type("c").alias("p")).collect()}
    assert got["ＡＢＣ　１２ ( x )"]["t"] == "ABC 12 (x)"
    assert got["Receivable"]["a"] == "asset_receivable" and got[" cost of revenue "]["a"] == "expense_direct_cost"
    assert got["liability_credit_card"]["a"] == "liability_credit_card" and got[None]["a"] == "asset_current"
    assert got["Storable Product"]["p"] == "product" and got["วัตถุดิบ"]["p"] == "consu" and got[None]["p"] is None


def test_purchase_tax_tokens(spark):
    from ledgerloom.plans.resolution import resolve_purchase_tax_tokens
    taxes = spark.createDataFrame(
        [(1, "VAT 7% (P)", 7.0, "purchase", True), (2, "VAT 7% (S)", 7.0, "sale", True),
         (3, "WHT 3% (P)", 3.00005, "purchase", True), (4, "Old 5%", 5.0, "purchase", False),
         (9, "Zero", 0.0, "none", True)],
        "id long, name string, amount double, scope string, active boolean")
    toks = spark.createDataFrame([("9",), ("7%",), ("0.07",), ("3%",), ("old 5%",), ("5",), ("0",), ("x",)], "tok string")
    got = {r["tok"]: (r["tax_id"], r["tax_tier"]) for r in resolve_purchase_tax_tokens(toks, taxes).collect()}
    assert got["9"] == (9, "id") and got["7%"] == (1, "fraction") and got["0.07"] == (1, "fraction")
    assert got["3%"] == (3, "close") and got["old 5%"] == (4, "name") and got["x"] == (None, "none")
    # "5" is read as an id; with no tax 5 it falls through to the name tiers.
    assert got["0"] == (9, "any_use") and got["5"] == (4, "name_contains")


def test_partner_presets(spark):
    from ledgerloom.plans.resolution import partner_tiers
    partners = spark.createDataFrame(
        [(1, "C001", "OLD-1", "Acme Co", "c001", 0), (2, "C002", "OLD-2", "Acme Supply", "ref-2", 1),
         (3, "C003", "OLD-1", "Beta", "c003", 1)],
        "id long, partner_code string, old_code_partner string, name string, ref string, supplier_rank int")
    rows = spark.createDataFrame([("old-1", "c002", "acme", "ref-2")], "o string, c string, n string, r string")
    cols = {"code": F.col("c"), "old_code": F.col("o"), "name": F.col("n"), "ref": F.col("r")}
    expect = {"purchase": (1, "old_code"), "invoice": (2, "code"), "credit": (2, "ref"),
              "blanket": (2, "ref"), "tax_id": (2, "code_any"), "rename": (2, "code")}
    for preset, want in expect.items():
        got = resolve(rows, partners, partner_tiers(preset, **cols), "p").first()
        assert (got["p_id"], got["p_tier"]) == want, preset


def test_snapshots_per_run_and_dry_run(spark, tmp_path):
    from ledgerloom.sources import sinks
    base = str(tmp_path / "partners")
    target = spark.createDataFrame([(1, 5.0), (2, 7.0)], "id long, credit_limit double")
    plan = spark.createDataFrame([(2, "update", 1.0), (3, "create", 2.0)], "id long, _action string, credit_limit double")
    assert sinks.write_snapshot(apply_plan(target, plan, "id"), base, "r001", dry_run=True) is None
    assert sinks.complete_runs(spark, base) == []
    sinks.write_snapshot(target, base, "r001")
    sinks.write_snapshot(apply_plan(target, plan, "id"), base, "r002")
    sinks.write_snapshot(apply_plan(target, plan, "id"), base, "r002")  # a replay of the same run
    assert sinks.complete_runs(spark, base) == ["r001", "r002"]
    latest = sorted(map(tuple, sinks.read_latest_snapshot(spark, base).collect()))
    assert latest == [(1, 5.0), (2, 1.0), (3, 2.0)]
    assert sorted(map(tuple, spark.read.parquet(sinks.snapshot_path(base, "r001")).collect())) == [(1, 5.0), (2, 7.0)]


def test_suggest_partner_matches_against_brute_force(spark, tmp_path):
    from ledgerloom.plans.resolution import suggest_partner_matches
    from ledgerloom.sources.tables import SHEET_SCHEMAS
    # Made-up partner names: many share the first five characters.
    partners = [(i, f"บริษัท {chr(0x0E01 + i % 20)}{'x' * (i % 7)} จำกัด") for i in range(1, 60)]
    partners += [(100, "Acme Trading"), (101, "Acme"), (102, "ACME Supply Co")]
    spark.createDataFrame(partners, "id long, name string").write.parquet(str(tmp_path / "partner_master.parquet"))
    cells = ["บริษัท ไม่มี จำกัด", "acme widgets", "Acme", "Zeta", None, "  "]
    fields = [f.name for f in SHEET_SCHEMAS["order_sheet_rows"].fields]
    rows = [tuple({"_source": "s#A", "_row": i + 2, "partner_id": c}.get(f) for f in fields) for i, c in enumerate(cells)]
    spark.createDataFrame(rows, SHEET_SCHEMAS["order_sheet_rows"]).write.parquet(str(tmp_path / "order_sheet_rows.parquet"))
    got = sorted((r["name"], r["rank"], r["partner_id"]) for r in suggest_partner_matches(spark, str(tmp_path)).collect())
    expect = []
    names = {n.lower() for _, n in partners}
    for c in {c.strip() for c in cells if c and c.strip()}:
        if c.lower() in names:
            continue
        cands = sorted((abs(len(n) - len(c)), i) for i, n in partners if c[:5].lower() in n.lower())
        expect += [(c, rank, i) for rank, (_, i) in enumerate(cands[:3], start=1)]
    assert got == sorted(expect) and got


def test_price_rules_fold_rows_and_read_labels(spark):
    from ledgerloom.plans.pricing import plan_price_rules
    lists = spark.createDataFrame([(1, "Retail (THB)"), (2, "Wholesale (THB)")], "id long, name string")
    products = spark.createDataFrame([(10, "P1"), (11, "P2")], "id long, default_code string")
    rows = spark.createDataFrame([
        ("s#A", 2, "retail", "P1", None, "10", "Fixed Price", None),
        ("s#A", 3, None, "P1", "1", "12", None, "Cost"),
        ("s#A", 4, None, "P2", "x", "5", "Percentage", "nonsense"),
        ("s#A", 5, "Wholesale", None, "3", "9", None, None),
        ("s#A", 6, None, "P9", None, "1", None, None),
        ("s#A", 7, "Nope", "P1", None, "1", None, None)],
        "_source string, _row long, pricelist string, product_code string, min_quantity string, "
        "fixed_price string, compute_price string, base string")
    got = sorted((r["pricelist_id"], r["product_id"], float(r["min_quantity"]), float(r["fixed_price"]),
                  r["applied_on"], r["compute_price"], r["base"], r["sheet_rows"])
                 for r in plan_price_rules(rows, lists, products).collect())
    assert got == [(1, 10, 1.0, 12.0, "1_product", "fixed", "standard_price", 2),
                   (1, 11, 1.0, 5.0, "1_product", "percentage", "list_price", 1),
                   (2, None, 3.0, 9.0, "3_global", "fixed", "list_price", 1)]


def test_segment_modes_and_dedupe(spark):
    df = O.distinct_rows(_sheet(spark, seed=9), block_rows=4)
    rows = sorted(set((r["_source"], r["_row"], r["v"]) for r in df.collect()))
    marker = {(r["_source"], r["_row"]): r["g"] for r in
              O.segment_rows(df, C.cell("v"), mode="on_marker", out="g").collect()}
    fixed = {(r["_source"], r["_row"]): r["g"] for r in O.segment_rows(df, mode="fixed", size=5, out="g").collect()}
    for src, grp in itertools.groupby(rows, key=lambda t: t[0]):
        count = 0
        for i, (_, r, v) in enumerate(grp, start=1):
            c = None if v is None or v.strip().lower() in ("", "nan", "none") else v
            count += c is not None
            assert marker[(src, r)] == count and fixed[(src, r)] == (i + 4) // 5
    last = {r["v"]: (r["_source"], r["_row"]) for r in
            O.dedupe_rows(df.drop("_blk"), ["v"], ["_source", "_row"], keep="last").collect()}
    expect = {}
    for src, r, v in rows:
        expect[v] = max(expect.get(v, (src, r)), (src, r))
    assert last == expect


def test_scoped_lookup_and_get_or_create(spark):
    from ledgerloom.operators.matching import lookup
    from ledgerloom.operators.merge import get_or_create
    packs = spark.createDataFrame([(1, 10, "Box"), (2, 11, "Box"), (3, 10, "Pallet")],
                                  "id long, product_id long, name string")
    rows = spark.createDataFrame([(10, "Box"), (11, "Box"), (12, "Box"), (None, "Box"), (10, None)],
                                 "product_id long, pack string")
    got = sorted((r["product_id"] or -1, r["pack"] or "", r["pk_id"]) for r in
                 lookup(rows, packs, F.col("pack"), F.col("name"), "pk",
                        scope=(F.col("product_id"), F.col("product_id"))).collect())
    assert got == [(-1, "Box", None), (10, "", None), (10, "Box", 1), (11, "Box", 2), (12, "Box", None)]
    target = spark.createDataFrame([(5, "a"), (9, "b")], "id long, name string")
    keys = spark.createDataFrame([("b",), ("z",), ("c",), ("z",), (None,)], "name string")
    out = {r["name"]: (r["id"], r["created"]) for r in get_or_create(keys, target, ["name"], [F.col("name")]).collect()}
    assert out == {"b": (9, False), "c": (10, True), "z": (11, True)}


def test_bom_plan_policies(spark):
    from ledgerloom.plans.manufacturing import plan_boms
    products = spark.createDataFrame([(1, "FG1", None), (2, "C1", None), (3, "C2", "OLD-C2")],
                                     "id long, default_code string, old_product_code string")
    # Made-up BOM sheet: parent on the first row only; one unknown component; bad quantities.
    rows = spark.createDataFrame([
        ("b#S", 2, "FG1", "C1", "Kit", "2"), ("b#S", 3, None, "OLD-C2", None, "abc"),
        ("b#S", 4, None, "NEW-9", None, "-1"), ("b#S", 5, "ZZ", "C1", None, "1")],
        "_source string, _row long, parent_code string, component_code string, bom_type string, product_qty string")
    made = plan_boms(rows, products, unknown="create")
    boms = {r["parent_code"]: (r["product_id"], r["bom_type"], r["line_count"], r["created_components"], r["action"])
            for r in made.boms.collect()}
    assert boms == {"FG1": (1, "phantom", 3, 1, "create_or_replace"), "ZZ": (None, "normal", 1, 0, "reject")}
    qty = sorted((r["component_id"], float(r["quantity"])) for r in made.lines.collect())
    assert qty == [(2, 2.0), (3, 1.0), (4, 1.0)]
    skipped = {r["parent_code"]: (r["line_count"], r["skipped_lines"]) for r in
               plan_boms(rows, products, unknown="skip").boms.collect()}
    assert skipped["FG1"] == (2, 1)


def test_routing_plan_numbers_by_ten(spark):
    from ledgerloom.plans.manufacturing import plan_routings
    products = spark.createDataFrame([(1, "FG1", None)], "id long, default_code string, old_product_code string")
    rows = spark.createDataFrame([
        ("r#S", 2, "FG1", "Cut", "Saw", "10"), ("r#S", 3, None, "Weld", "Bay 1", "x"),
        ("r#S", 4, None, "Cut", " Saw ", "12"), ("r#S", 5, None, "Pack", "Line", "3")],
        "_source string, _row long, parent_code string, operation string, workcenter string, duration string")
    got = sorted((r["sequence"], r["operation"], float(r["duration"]), r["sheet_rows"]) for r in
                 plan_routings(rows, products).collect())
    assert got == [(10, "Cut", 12.0, 2), (20, "Weld", 0.0, 1), (30, "Pack", 3.0, 1)]


def test_employee_plan_folds_and_links_managers(spark):
    from ledgerloom.plans.people import plan_employees
    # Made-up staff rows.
    rows = spark.createDataFrame([
        ("s#S", 2, "Ann Lee", "ANN@x.example ", "Sales", "Rep", "BKK", "boss@x.example"),
        ("s#S", 3, "Ann Lee", "ann@x.example", "Ops", "Rep", "BKK", None),
        ("s#S", 4, "Bob", None, "Sales", "Lead", "CNX", "ann@x.example"),
        ("s#S", 5, "Boss", "boss@x.example", "Sales", "Head", "BKK", "boss@x.example")],
        "_source string, _row long, name string, email string, department string, job string, location string, "
        "manager_email string")
    got = {r["name"]: r for r in plan_employees(rows).collect()}
    assert len(got) == 3 and got["Ann Lee"]["department"] == "Sales"
    assert got["Bob"]["manager_id"] == got["Ann Lee"]["employee_id"]
    assert got["Ann Lee"]["manager_id"] == got["Boss"]["employee_id"] and got["Boss"]["manager_id"] is None
    assert got["Ann Lee"]["department_id"] is not None and got["Ann Lee"]["department_id"] == got["Bob"]["department_id"]


def test_unit_term_and_currency_resolvers(spark):
    from ledgerloom.plans.resolution import (resolve_currency_cells, resolve_payment_term_cells,
                                             resolve_unit_cells)
    units = spark.createDataFrame([(1, "Units"), (2, "กล่อง"), (3, "kg"), (4, "Set of 4")], "id long, name string")
    cells = spark.createDataFrame([("units",), ("Boxes",), (" KG ",), ("sets",), ("nit",), ("gallon",)], "cell string")
    got = {r["cell"]: (r["unit_id"], r["unit_tier"]) for r in resolve_unit_cells(cells, units).collect()}
    assert got == {"units": (1, "name"), "Boxes": (2, "synonym"), " KG ": (3, "name"), "sets": (4, "synonym"),
                   "nit": (1, "name_contains"), "gallon": (None, "none")}
    terms = spark.createDataFrame([(45, "PT0", "Immediate Payment", 0.0), (48, "PT30", "30 Days", 30.0),
                                   (49, "PT45", "Net 45", 45.0)], "id long, code string, name string, amount double")
    cells = spark.createDataFrame([("30",), ("45",), ("0",), ("pt30",), ("within 45 d",), ("whatever",)], "cell string")
    got = {r["cell"]: (r["term_id"], r["term_tier"]) for r in resolve_payment_term_cells(cells, terms).collect()}
    assert got == {"30": (48, "days"), "45": (49, "days"), "0": (45, "immediate"),
                   "pt30": (48, "code"), "within 45 d": (49, "day_count"), "whatever": (48, "default")}
    cur = spark.createDataFrame([(39, "THB", "฿", True), (40, "USD", "$", True), (42, "JPY", "¥", False)],
                                "id long, code string, scope string, active boolean")
    cells = spark.createDataFrame([("usd",), ("฿",), ("¥",), ("40",)], "cell string")
    got = {r["cell"]: (r["currency_id"], r["currency_tier"]) for r in resolve_currency_cells(cells, cur).collect()}
    assert got == {"usd": (40, "code"), "฿": (39, "symbol"), "¥": (39, "default"), "40": (40, "id")}


def test_substring_tier_outranks_later_equality_tier(spark):
    master = spark.createDataFrame([(1, "ABC-123", "X"), (2, "ZZZ", "abc")], "id long, code string, old string")
    rows = spark.createDataFrame([("abc",)], "cell string")
    tiers = [Tier("code_contains", F.lower("cell"), F.lower("code"), "contains"),
             Tier("old", F.lower("cell"), F.lower("old"))]
    got = resolve(rows, master, tiers, "x").first()
    assert (got["x_id"], got["x_tier"]) == (1, "code_contains")


def test_new_partners_one_per_unresolved_name(spark):
    from ledgerloom.plans.orders import plan_new_partners
    partners = spark.createDataFrame([(7, "Acme", "C1", "OLD1"), (9, "Beta", None, None)],
                                     "id long, name string, partner_code string, old_code_partner string")
    # Made-up order rows.
    rows = spark.createDataFrame([
        ("s#A", 2, " c1 ", None, "Someone"), ("s#A", 3, "C9", "old1", "Other"), ("s#A", 4, None, None, "Beta"),
        ("s#A", 5, "C8", None, "New Shop"), ("s#A", 6, " c7 ", None, "New Shop"), ("s#A", 7, None, None, "Zed Co"),
        ("s#A", 8, None, None, "  ")],
        "_source string, _row long, partner_code string, old_code_partner string, partner_id string")
    got = sorted(map(tuple, plan_new_partners(rows, partners).collect()))
    assert got == [("New Shop", "s#A:5", "C8", 10), ("Zed Co", "s#A:7", None, 11)]


def test_new_ids_are_distinct_without_exchange_reuse(spark):
    from ledgerloom.operators.merge import allocate_ids

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keys = spark.range(300_000).selectExpr("md5(cast(id AS string)) AS k").repartition(16)
        ids = allocate_ids(keys, ["k"], 100)
        assert ids.agg({"new_id": "min"}).first()[0] == 101 and ids.select("new_id").distinct().count() == 300_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_delivery_addresses_have_distinct_new_ids(spark, tables_dir):
    from ledgerloom.plans.resolution import resolve_delivery_addresses

    rows = resolve_delivery_addresses(spark, tables_dir).collect()
    new = [r["address_id"] for r in rows if r["tier"] == "create"]
    assert new and None not in new and len(set(new)) == len(new)


def test_merges_keep_stored_lines_when_no_incoming_line_resolves(spark):
    from ledgerloom.plans import orders

    from .conftest import data_dir

    def stored(job):
        return {(r["order_id"], r["line_id"]) for r in job(spark, data_dir("sf0.01")).where("line_id IS NOT NULL").collect()}

    matched = stored(orders.merge_order_lines_positional)
    for job in (orders.merge_order_lines_append, orders.merge_order_lines_add_missing, orders.merge_order_lines_upsert):
        assert stored(job) == matched
