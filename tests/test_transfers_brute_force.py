"""Stock transfers checked against a plain Python reading of the same rules."""

import decimal
import re

import duckdb

THAI = str.maketrans("๐๑๒๓๔๕๖๗๘๙", "0123456789")


def _cell(v):
    if v is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", v)
    return None if t.lower() in ("", "nan", "none") else t


def _qty(v):
    if _cell(v) is None:
        return None
    s = re.sub(r"[฿,\s]", "", v).translate(THAI)
    return decimal.Decimal(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None


def _code(v):
    s = _cell(v)
    if s is None:
        return None
    m = re.match(r"^\[([^\]]*)\]", s)
    if m:
        s = m.group(1).strip()
    s = re.sub(r"^([0-9]+)\.0$", r"\1", s)
    return s or None


def brute_transfers(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT _source, _row, name, location_dest_id, product_id, product_uom_qty "
                       f"FROM '{folder}/stock_sheet_rows.parquet' ORDER BY _source, _row").fetchall()
    locs = con.execute(f"SELECT id, name, complete_name FROM '{folder}/stock_locations.parquet' "
                       f"WHERE active AND usage = 'internal'").fetchall()
    prods = con.execute(f"SELECT id, default_code, name FROM '{folder}/product_master.parquet'").fetchall()

    def lowest(pairs, key):
        ids = [i for i, k in pairs if k is not None and k == key]
        return min(ids) if ids else None

    path = [(i, c.strip().lower()) for i, _, c in locs]
    short = [(i, n.strip().lower()) for i, n, _ in locs]
    codes = [(i, c) for i, c, _ in prods]
    names = [(i, n) for i, _, n in prods]
    runs, last_src, filled = [], None, {}
    for src, r, name, dest, prod, q in rows:
        if src != last_src:
            filled, last_src, current = {}, src, None
        for k, v in (("name", name), ("dest", dest)):
            if _cell(v) is not None:
                filled[k] = _cell(v)
        n = filled.get("name")
        if n is None:
            continue
        d = filled.get("dest")
        loc = None if d is None else (lowest(path, d.lower()) or lowest(short, d.lower()))
        code = _code(prod)
        pid = lowest(codes, code) if code is not None else None
        if pid is None and _cell(prod) is not None:
            pid = lowest(names, _cell(prod))
        qty = _qty(q)
        ok = loc is not None and pid is not None and qty is not None and qty > 0
        if current is None or current["name"] != n:
            current = {"name": n, "rows": []}
            runs.append(current)
        current["rows"].append((loc, ok, qty))
    used, out = set(), []
    for run in runs:
        new = run["name"]
        if new in used:
            k = 1
            while f"{run['name']}-{k}" in used:
                k += 1
            new = f"{run['name']}-{k}"
        used.add(new)
        good = [q for _, ok, q in run["rows"] if ok]
        if good:
            out.append((new, run["name"], run["rows"][0][0], len(good), float(sum(good)),
                        sum(1 for _, ok, _ in run["rows"] if not ok)))
    return sorted(out, key=str)


def brute_unique_names(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT _source, _row, name FROM '{folder}/stock_sheet_rows.parquet' "
                       f"ORDER BY _source, _row").fetchall()
    runs, last_src, filled, prev = [], None, None, None
    for src, r, name in rows:
        if src != last_src:
            last_src, filled, prev = src, None, None
        if _cell(name) is not None:
            filled = _cell(name)
        if filled is None:
            continue
        if filled != prev:
            runs.append((src, r, filled))
        prev = filled
    used, out = set(), []
    for src, first, name in runs:
        new = name
        if new in used:
            k = 1
            while f"{name}-{k}" in used:
                k += 1
            new = f"{name}-{k}"
        used.add(new)
        out.append((src, first, name, new))
    return sorted(out)


def test_unique_transfer_names_match_plain_python(spark, tables_dir):
    from ledgerloom.plans import sheets
    got = sorted(map(tuple, sheets.uniquify_transfer_names(spark, tables_dir).collect()))
    assert got == brute_unique_names(tables_dir)
