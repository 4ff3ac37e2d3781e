"""Asking price in VND from Vietnamese price text.

The amount is the leading run of digits, commas and dots, with a comma read as
a decimal point.  The unit decides the multiplier, by an ordered list of rules;
the first that matches wins, and text no rule accepts has no price.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit words: billion, million and thousand VND.
BILLION, MILLION, THOUSAND = "tỷ", "triệu", "ngàn"

# VND per unit.
BILLION_VND, MILLION_VND, THOUSAND_VND = 1e9, 1e6, 1e3

# A per-m² price of this many billions or more is taken to be the total.
UNIT_BILLION_TOTAL_FROM = 2.0

# Rule names, in the order they are tried.
ARMS = [
    "total_billion",
    "total_million",
    "total_thousand",
    "unit_million",
    "unit_billion",
    "unit_thousand",
]

# Multiplier of the rules that state a total.
TOTAL_FACTORS = {"total_billion": BILLION_VND, "total_million": MILLION_VND,
                 "total_thousand": THOUSAND_VND}


# The leading run of digits, commas and dots, when it holds a digit and at most
# one separator: the lookahead asks for a digit among its first two characters,
# and the run must end where the text stops being digits and separators.
AMOUNT_PATTERN = r"^(?=[.,]?[0-9])([0-9]*[.,]?[0-9]*)(?:[^0-9.,]|\z)"


def price_amount(price: Column) -> Column:
    """The leading number of the text as a double; NULL without a digit or with two dots."""
    run = F.regexp_extract(price, AMOUNT_PATTERN, 1)
    return F.when(run != "", F.translate(run, ",", ".").try_cast("double"))


def _conditions(price: Column):
    per_m2 = price.contains("/") & price.contains("m2")
    no_slash = ~price.contains("/")
    return [
        price.endswith(BILLION),
        price.endswith(MILLION) & no_slash,
        price.endswith(THOUSAND) & no_slash,
        price.contains(MILLION) & per_m2,
        price.contains(BILLION) & per_m2,
        price.contains(THOUSAND) & per_m2,
    ]


def price_arm(price: Column) -> Column:
    """Name of the first rule that takes the text, or NULL."""
    conds = _conditions(price)
    out = F.when(conds[0], F.lit(ARMS[0]))
    for cond, name in zip(conds[1:], ARMS[1:]):
        out = out.when(cond, F.lit(name))
    return out


def price_vnd(price: Column, area_m2: Column, amount: Column | None = None,
              total_from: float = UNIT_BILLION_TOTAL_FROM) -> Column:
    """Total price in VND as a double, multiplied left to right as the rules state.

    Pass ``amount`` when ``price_amount(price)`` is already a column, so that the
    pattern runs once per row.
    """
    n = price_amount(price) if amount is None else amount
    conds = _conditions(price)
    values = [
        n * F.lit(BILLION_VND),
        n * F.lit(MILLION_VND),
        n * F.lit(THOUSAND_VND),
        n * area_m2 * F.lit(MILLION_VND),
        F.when(n >= F.lit(total_from), n * F.lit(BILLION_VND))
        .otherwise(n * F.lit(BILLION_VND) * area_m2),
        n * F.lit(THOUSAND_VND) * area_m2,
    ]
    out = F.when(conds[0], values[0])
    for cond, value in zip(conds[1:], values[1:]):
        out = out.when(cond, value)
    return out


# The same rules as DuckDB expressions over a price expression ``p`` and area ``a``.
def amount_sql(p: str) -> str:
    run = f"replace(regexp_extract({p}, '^([0-9,.]+)', 1), ',', '.')"
    return (f"(CASE WHEN regexp_matches({run}, '^[0-9]*\\.?[0-9]*$') "
            f"AND regexp_matches({run}, '[0-9]') THEN TRY_CAST({run} AS DOUBLE) END)")


def _conditions_sql(p: str):
    per_m2 = f"(contains({p}, '/') AND contains({p}, 'm2'))"
    no_slash = f"NOT contains({p}, '/')"
    return [
        f"ends_with({p}, '{BILLION}')",
        f"ends_with({p}, '{MILLION}') AND {no_slash}",
        f"ends_with({p}, '{THOUSAND}') AND {no_slash}",
        f"contains({p}, '{MILLION}') AND {per_m2}",
        f"contains({p}, '{BILLION}') AND {per_m2}",
        f"contains({p}, '{THOUSAND}') AND {per_m2}",
    ]


def arm_sql(p: str) -> str:
    arms = " ".join(f"WHEN {c} THEN '{name}'" for c, name in zip(_conditions_sql(p), ARMS))
    return f"(CASE {arms} END)"


def vnd_sql(p: str, a: str) -> str:
    n = amount_sql(p)
    values = [
        f"{n} * {BILLION_VND}",
        f"{n} * {MILLION_VND}",
        f"{n} * {THOUSAND_VND}",
        f"{n} * {a} * {MILLION_VND}",
        f"(CASE WHEN {n} >= {UNIT_BILLION_TOTAL_FROM} THEN {n} * {BILLION_VND} "
        f"ELSE {n} * {BILLION_VND} * {a} END)",
        f"{n} * {THOUSAND_VND} * {a}",
    ]
    arms = " ".join(f"WHEN {c} THEN {v}" for c, v in zip(_conditions_sql(p), values))
    return f"(CASE {arms} END)"
