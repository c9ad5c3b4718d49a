"""Cell-level cleaning expressions.

Every function returns a ``Column`` built from native Spark expressions, so the
cleaning runs inside whole-stage code generation.  Parsing never throws: a cell
that does not parse gives null, and callers record the failure next to it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thai digits zero to nine, in order; they map one to one onto 0-9.
THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
# Cell texts that mean "no value", compared after trimming and lower-casing.
BLANK_TOKENS = ("", "nan", "none")
# A plain decimal number: optional sign, digits and at most one point.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = _dt.date(1899, 12, 30)

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"
_ISO_DATE = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
             r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?$")
_SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})$"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Removes leading and trailing Unicode white space, tabs and no-break spaces included."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def cell(c) -> Column:
    """The trimmed cell, or null when it is blank (empty, white space, ``nan`` or ``none``)."""
    t = strip_space(c)
    return F.when(F.lower(t).isin(*BLANK_TOKENS), F.lit(None).cast("string")).otherwise(t)


def code(c) -> Column:
    """A code cell: trimmed, blank as null, and ``.0`` dropped from all-digit codes.

    ``1234.0`` gives ``1234``; ``A1.0`` and ``00123`` stay as they are.
    """
    return F.regexp_replace(cell(c), r"^([0-9]+)\.0$", "$1")


def compare_form(c) -> Column:
    """Upper case with all white space removed, for comparing codes."""
    return F.upper(F.regexp_replace(as_col(c), _ANY_SPACE, ""))


def key(c) -> Column:
    """Case-insensitive comparison key of a text cell: trimmed, blank as null, lower case."""
    return F.lower(cell(c))


def number_text(c, thai_digits: bool = False) -> Column:
    """The cell with baht signs, thousands separators and white space removed."""
    s = F.regexp_replace(as_col(c), r"(?U)[฿,\s]", "")
    if thai_digits:
        s = F.translate(s, THAI_DIGITS, "0123456789")
    return s


def parse_number(c, thai_digits: bool = True, dtype: str = "decimal(18,4)") -> Column:
    """A number cell as ``dtype``; null when blank or not a plain number."""
    s = number_text(c, thai_digits)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(dtype))


def amount(c, thai_digits: bool = True) -> tuple[Column, Column]:
    """(value, error) of an amount cell.

    Blank cells and ``-`` give 0 without error; anything that is not a plain
    number below 10^14 gives 0 with an error.
    """
    s = number_text(c, thai_digits)
    empty = cell(c).isNull() | s.isin("", "-")
    number = F.when(~empty & s.rlike(NUMBER_PATTERN), s.try_cast("decimal(18,4)"))
    return F.coalesce(number, F.lit(0).cast("decimal(18,4)")), ~empty & number.isNull()


def _ymd(y: Column, m: Column, d: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-M-d")


def parse_date(c, readings: tuple[str, ...] = ("dmy", "mdy"), serials: bool = True) -> Column:
    """A date cell as a date, trying accepted forms in order.

    ISO ``yyyy-mm-dd`` with an optional time of day; ``a/b/yyyy`` or ``a/b/yy``
    (``yy`` is 20yy) read in the order of ``readings`` (``dmy`` day first,
    ``mdy`` month first), the first valid reading winning; and whole numbers
    1..100000 as spreadsheet serial days.  Only ASCII digits are read.
    """
    t = cell(c)
    iso = _ymd(F.regexp_extract(t, _ISO_DATE, 1), F.regexp_extract(t, _ISO_DATE, 2),
               F.regexp_extract(t, _ISO_DATE, 3))
    a = F.regexp_extract(t, _SLASH_DATE, 1)
    b = F.regexp_extract(t, _SLASH_DATE, 2)
    y = F.regexp_extract(t, _SLASH_DATE, 3)
    year = F.when(F.length(y) == 2, F.concat(F.lit("20"), y)).otherwise(y)
    options = {"dmy": _ymd(year, b, a), "mdy": _ymd(year, a, b)}
    slash = F.coalesce(*[options[r] for r in readings]) if len(readings) > 1 else options[readings[0]]
    parts = [F.when(t.rlike(_ISO_DATE), iso), F.when(t.rlike(_SLASH_DATE), slash)]
    if serials:
        n = F.when(t.rlike(r"^[0-9]{1,6}$"), t.try_cast("int"))
        parts.append(F.when(n.between(1, 100000), F.date_add(F.lit(SERIAL_EPOCH), n)))
    return F.coalesce(*parts)


def iso_date(c) -> Column:
    """A cell holding ``yyyy-mm-dd`` with an optional time of day, as a date."""
    t = cell(c)
    return F.when(t.rlike(_ISO_DATE), _ymd(F.regexp_extract(t, _ISO_DATE, 1),
                                           F.regexp_extract(t, _ISO_DATE, 2),
                                           F.regexp_extract(t, _ISO_DATE, 3)))


def date_error(c, parsed: Column) -> Column:
    """True when a non-blank cell did not parse."""
    return cell(c).isNotNull() & parsed.isNull()


def clean_text(c, normalize: bool = False) -> Column:
    """Collapses white space runs to one space, removes spaces just inside round
    and square brackets, drops U+FFFD and trims the ends; with ``normalize``
    the text is NFKC-normalised first (see :func:`nfkc`)."""
    s = nfkc(c) if normalize else as_col(c)
    s = F.regexp_replace(s, "\ufffd", "")
    s = F.regexp_replace(s, _ANY_SPACE, " ")
    s = F.regexp_replace(s, r"([(\[]) ", "$1")
    s = F.regexp_replace(s, r" ([)\]])", "$1")
    return strip_space(s)


def limit_text(c, limit: int) -> tuple[Column, Column]:
    """(text, cut) where text over ``limit`` code points keeps its first
    ``limit - 3`` characters, backs up to before the last space in them and
    gains ``...``."""
    s = as_col(c)
    head = F.substring(s, 1, limit - 3)
    last_space = F.length(head) - F.locate(" ", F.reverse(head))
    trimmed = F.when(F.instr(head, " ") > 0, head.substr(F.lit(1), last_space)).otherwise(head)
    over = F.length(s) > limit
    return F.when(over, F.concat(trimmed, F.lit("..."))).otherwise(s), over


def split_discount(c) -> tuple[Column, Column, Column]:
    """(percent, amount, error) of a discount cell: ``10 %`` is a percent, a
    plain ``10`` is a fixed amount."""
    t = cell(c)
    pct_text = F.regexp_extract(t, r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))(?U)\s*%$", 1)
    is_pct = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)(?U)\s*%$")
    is_num = t.rlike(NUMBER_PATTERN)
    pct = pct_text.try_cast("double")
    num = t.try_cast("double")
    percent = F.when(is_pct, pct).when(is_num, F.lit(0.0))
    fixed = F.when(is_pct, F.lit(0.0)).when(is_num, num)
    return percent, fixed, ~(is_pct | is_num)


def recode(c, rules: list[tuple[str, str]], default: str | None) -> Column:
    """Ordered case-insensitive regex rules ``(pattern, value)``; the first match wins."""
    s = F.lower(as_col(c))
    out = None
    for pattern, value in rules:
        cond = F.coalesce(s.rlike(pattern), F.lit(False))
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def parse_flag(c, default: bool | None = None, true_words=("true", "t", "yes", "y"),
               false_words=("false", "f", "no", "n")) -> Column:
    """A yes/no cell: true words or any non-zero unsigned number give true,
    false words or zero give false, blank takes ``default``, other text null."""
    t = F.lower(cell(c))
    n = F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))
    return (F.when(t.isNull(), F.lit(default))
            .when(t.isin(*true_words), F.lit(True))
            .when(t.isin(*false_words), F.lit(False))
            .when(n.isNotNull(), n != 0))


# Extra words for yes and no in company flags (Thai: yes, company; no, person).
THAI_TRUE_WORDS = ("ใช่", "บริษัท", "นิติบุคคล")
THAI_FALSE_WORDS = ("ไม่ใช่", "บุคคล", "บุคคลธรรมดา")


def company_flag(c, default: bool | None = False) -> Column:
    """A company yes/no cell: English and Thai yes words, or exactly the number
    1, give true; any other number or a no word gives false; blank takes
    ``default``."""
    t = F.lower(cell(c))
    n = F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))
    return (F.when(t.isNull(), F.lit(default))
            .when(t.isin("true", "t", "yes", "y", *THAI_TRUE_WORDS), F.lit(True))
            .when(t.isin("false", "f", "no", "n", *THAI_FALSE_WORDS), F.lit(False))
            .when(n.isNotNull(), n == 1))


def clean_tax_id(c) -> tuple[Column, Column, Column]:
    """(clean, tax_id, branch): letters and digits only, left-padded with zeros
    to 13 when shorter (never cut); 13 digits split 10 + 3, else branch 000."""
    raw = F.regexp_replace(as_col(c), r"[^A-Za-z0-9]", "")
    clean = F.when(F.length(raw) < 13, F.lpad(raw, 13, "0")).otherwise(raw)
    digits13 = clean.rlike(r"^[0-9]{13}$")
    tax_id = F.when(digits13, F.substring(clean, 1, 10)).otherwise(clean)
    branch = F.when(digits13, F.substring(clean, 11, 3)).otherwise(F.lit("000"))
    return clean, tax_id, branch


def clean_email(c, domain: str) -> Column:
    """Lower case without white space; ``@domain`` appended when there is no ``@``."""
    s = F.lower(F.regexp_replace(as_col(c), _ANY_SPACE, ""))
    return (F.when(s == "", F.lit(None).cast("string"))
            .when(F.instr(s, "@") == 0, F.concat(s, F.lit("@" + domain)))
            .otherwise(s))


def join_parts(*parts, sep: str = ", ") -> Column:
    """Joins the trimmed non-empty parts; null when every part is empty."""
    cleaned = [F.when(strip_space(p) != "", strip_space(p)) for p in parts]
    joined = F.concat_ws(sep, *cleaned)
    return F.when(joined != "", joined)


def address(source, row) -> Column:
    """The ``source:row`` address of a sheet row."""
    return F.concat(as_col(source), F.lit(":"), as_col(row).cast("string"))


# --- vocabularies ------------------------------------------------------------------

# Account type labels used in chart sheets and the account type each means.
ACCOUNT_TYPE_LABELS = {
    "receivable": "asset_receivable",
    "payable": "liability_payable",
    "bank": "asset_cash",
    "cash": "asset_cash",
    "current assets": "asset_current",
    "non-current assets": "asset_non_current",
    "prepayments": "asset_prepayments",
    "fixed assets": "asset_fixed",
    "current liabilities": "liability_current",
    "non-current liabilities": "liability_non_current",
    "equity": "equity",
    "current year earnings": "equity_unaffected",
    "income": "income",
    "other income": "income_other",
    "expenses": "expense",
    "other expenses": "expense_depreciation",
    "cost of revenue": "expense_direct_cost",
}
# Account types of the target; a cell already holding one is kept.
ACCOUNT_TYPES = sorted(set(ACCOUNT_TYPE_LABELS.values()) | {"liability_credit_card", "off_balance"})
ACCOUNT_TYPE_DEFAULT = "asset_current"

# Product types of the target, and the ordered rules that read type labels:
# English words by substring, then Thai words (stock item; raw material or
# consumable; service).
PRODUCT_TYPES = ("product", "consu", "service", "combo")
PRODUCT_TYPE_RULES = [
    ("service", "service"),
    ("consumable|consu", "consu"),
    ("storable|product", "product"),
    ("สินค้าคงคลัง|คงคลัง", "product"),
    ("วัตถุดิบ|วัสดุสิ้นเปลือง", "consu"),
    ("บริการ", "service"),
]
PRODUCT_TYPE_DEFAULT = "product"

# Valuation labels: real time when the label says so, else periodic.
VALUATION_RULES = [("real|auto|perpetual", "real_time")]
VALUATION_DEFAULT = "manual_periodic"


def account_type(c) -> Column:
    """An account type cell: a target type as it is, else a known label
    (trimmed, any case), else ``asset_current``."""
    t = F.lower(strip_space(as_col(c)))
    labels = F.create_map(*[F.lit(x) for kv in ACCOUNT_TYPE_LABELS.items() for x in kv])
    return (F.when(t.isin(*ACCOUNT_TYPES), t)
            .otherwise(F.coalesce(F.try_element_at(labels, t), F.lit(ACCOUNT_TYPE_DEFAULT))))


def product_type(c, default: str | None = PRODUCT_TYPE_DEFAULT) -> Column:
    """A product type cell: a target type as it is, else the first matching
    rule, else ``default`` (blank cells give null)."""
    t = F.lower(cell(c))
    return F.when(t.isNull(), F.lit(None).cast("string")).when(t.isin(*PRODUCT_TYPES), t).otherwise(
        recode(t, PRODUCT_TYPE_RULES, default))


def _nfkc_series(s):
    import unicodedata
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def nfkc(c) -> Column:
    """Unicode NFKC normalisation (full-width letters and digits, ligatures and
    compatibility forms folded).  Spark has no built-in for it, so this is an
    Arrow-batched pandas UDF; use it only where such characters occur."""
    from pyspark.sql.functions import pandas_udf
    return pandas_udf(_nfkc_series, "string")(as_col(c))


def vocabulary(c, mapping: dict[str, str], default: str | None) -> Column:
    """An exact lookup of the trimmed cell in ``mapping``; blank or unknown
    cells give ``default``."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, strip_space(as_col(c))), F.lit(default))
