"""Snippets of DuckDB SQL used to write the reference SQL that tests compare the
Spark jobs with.  Each returns SQL text for one expression."""

from __future__ import annotations

# White space as Unicode defines it (the characters Java's \s matches in Unicode mode).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


# The same white space class, for use in other patterns.
WS = _WS


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def cell(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN lower({t}) IN ('', 'nan', 'none') THEN NULL ELSE {t} END)"


def code(x: str) -> str:
    return f"regexp_replace({cell(x)}, '^([0-9]+)\\.0$', '\\1')"


def collapse_space(x: str) -> str:
    """White space runs (Unicode) collapsed to one space."""
    return f"regexp_replace({x}, '{_WS}+', ' ', 'g')"


def nospace(x: str) -> str:
    return f"regexp_replace({x}, '{_WS}+', '', 'g')"


def num_text(x: str, thai: bool = True) -> str:
    s = f"regexp_replace({x}, '[฿,]|{_WS}', '', 'g')"
    return f"translate({s}, '๐๑๒๓๔๕๖๗๘๙', '0123456789')" if thai else s


def number(x: str, dtype: str = "DECIMAL(18,4)", thai: bool = True) -> str:
    s = num_text(x, thai)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({s} AS {dtype}) END)")


def amount(x: str) -> str:
    """An amount cell: 0 when blank or ``-``, null when it is no number."""
    return f"(CASE WHEN {cell(x)} IS NULL OR {num_text(x)} IN ('', '-') THEN 0 ELSE {number(x)} END)"


def _ymd(y: str, m: str, d: str) -> str:
    return f"TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST({y} AS INT), TRY_CAST({m} AS INT), TRY_CAST({d} AS INT)) AS DATE)"


ISO = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
SLASH = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})"


def date(x: str, readings=("dmy", "mdy"), serials: bool = True) -> str:
    t = cell(x)
    iso = _ymd(f"regexp_extract({t}, '^{ISO}$', 1)", f"regexp_extract({t}, '^{ISO}$', 2)",
               f"regexp_extract({t}, '^{ISO}$', 3)")
    a = f"regexp_extract({t}, '^{SLASH}$', 1)"
    b = f"regexp_extract({t}, '^{SLASH}$', 2)"
    y0 = f"regexp_extract({t}, '^{SLASH}$', 3)"
    y = f"(CASE WHEN length({y0}) = 2 THEN '20' || {y0} ELSE {y0} END)"
    opts = {"dmy": _ymd(y, b, a), "mdy": _ymd(y, a, b)}
    slash = "coalesce(" + ", ".join(opts[r] for r in readings) + ")"
    parts = [f"CASE WHEN regexp_full_match({t}, '{ISO}') THEN {iso} END",
             f"CASE WHEN regexp_full_match({t}, '{SLASH}') THEN {slash} END"]
    if serials:
        parts.append(f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,6}}') AND TRY_CAST({t} AS INT) "
                     f"BETWEEN 1 AND 100000 THEN DATE '1899-12-30' + TRY_CAST({t} AS INT) END")
    return "coalesce(" + ", ".join(parts) + ")"


def iso_date(x: str) -> str:
    t = cell(x)
    return (f"CASE WHEN regexp_full_match({t}, '{ISO}') THEN "
            + _ymd(f"regexp_extract({t}, '^{ISO}$', 1)", f"regexp_extract({t}, '^{ISO}$', 2)",
                   f"regexp_extract({t}, '^{ISO}$', 3)") + " END")


def filled(x: str, within: str = "_source", order: str = "_row") -> str:
    return (f"last_value({cell(x)} IGNORE NULLS) OVER (PARTITION BY {within} ORDER BY {order} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")


def distinct_rows(table: str) -> str:
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY _source, _row) = 1)"


def lowest_id(table: str, key: str, where: str = "TRUE") -> str:
    """Lowest id per key value of a table, as ``(k, id)``."""
    return f"(SELECT {key} AS k, min(id) AS id FROM {table} WHERE ({where}) AND {key} IS NOT NULL GROUP BY 1)"
