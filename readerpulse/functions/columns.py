"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerpulse.spec import (
    ACTIVE_STATUS,
    ELIGIBLE_PACK_PREFIXES,
    ELIGIBLE_PACK_TYPES,
    OTHER_SECTION,
    WEB_ONLY_PATTERNS,
    section_label,
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")


# ---- weeks -----------------------------------------------------------------

def week_end(d) -> Column:
    """Sunday that ends the Monday-to-Sunday week of the date."""
    return F.date_add(F.trunc(col_of(d), "week"), 6)


def week_offset(d, as_of: dt.date) -> Column:
    """Days from the week's Sunday to the Sunday of the run week: 14 for the
    last full week before a Monday run, 91 for the twelfth."""
    return F.datediff(F.date_add(lit_date(as_of), 6), week_end(d)).cast("long")


def is_weekend(d) -> Column:
    """Saturday or Sunday (weekday(): Monday = 0)."""
    return F.weekday(col_of(d)) >= 5


def weekday_bit(d) -> Column:
    """One bit per weekday, Monday = bit 0, so a bitwise OR over a week's rows
    is the set of distinct dates seen in it."""
    return F.call_function("shiftleft", F.lit(1), F.weekday(col_of(d)))


WEEKEND_MASK = 0b1100000
WEEKDAY_MASK = 0b0011111


# ---- products and devices --------------------------------------------------

def known_product(product, lower_products) -> Column:
    return F.lower(col_of(product)).isin(list(lower_products))


def device(product) -> Column:
    p = F.lower(col_of(product))
    return (F.when(p.contains("iphone app") | p.contains("android app") | p.contains("ios app"), "Mobile")
            .when(p.contains("ipad") | p.contains("android tablet") | p.contains("kindle"), "Tablet")
            .when(p == "", "Unknown")
            .otherwise("Desktop"))


def device_type(product) -> Column:
    p = F.lower(col_of(product))
    return (F.when(p.contains("iphone"), "IPhone")
            .when(p.contains("android"), "Android")
            .when(p.contains("ios app"), "IPhone")
            .when(p.contains("ipad"), "IPad")
            .when(p.contains("kindle"), "Kindle")
            .when(p == "", "Unknown")
            .otherwise("Website"))


# ---- sections --------------------------------------------------------------

def classify_section(text, patterns, web: bool = True) -> Column:
    """First pattern contained in lower(text) gives the section; else Other."""
    t = F.lower(col_of(text))
    expr = None
    for pattern in patterns:
        if not web and pattern in WEB_ONLY_PATTERNS:
            continue
        cond = t.contains(pattern)
        label = section_label(pattern)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr.otherwise(None), F.lit(OTHER_SECTION)) if expr is not None else F.lit(OTHER_SECTION)


def final_section(product, section, overrides) -> Column:
    p = F.lower(col_of(product))
    expr = None
    for name, label in overrides:
        expr = F.when(p == name, label) if expr is None else expr.when(p == name, label)
    fallback = F.coalesce(col_of(section), F.lit(OTHER_SECTION))
    return expr.otherwise(fallback) if expr is not None else fallback


# ---- numbers ---------------------------------------------------------------

def half_away_round(c, places: int = 0) -> Column:
    """ROUND on doubles, ties away from zero (Spark's `round`, not `bround`)."""
    return F.round(col_of(c).cast("double"), places)


def to_long(c) -> Column:
    """Nearest whole number as a long: round first, since a cast truncates."""
    return F.round(col_of(c).cast("double")).cast("long")


# ---- accounts --------------------------------------------------------------

def leading_date(text) -> Column:
    """The yyyy-MM-dd calendar date the text starts with, or null.

    The first ten characters must be digits and dashes in that shape and name
    a real day; `try_cast` returns null instead of failing on '2023-02-30', and is
much faster than parsing by a pattern.
    """
    head = F.substring(col_of(text), 1, 10)
    shaped = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, head.try_cast("date"))


def eligible_pack(mpc) -> Column:
    return F.substring(col_of(mpc), 1, 2).isin(list(ELIGIBLE_PACK_PREFIXES))


def eligible_type(flag) -> Column:
    return col_of(flag).isin(list(ELIGIBLE_PACK_TYPES))


def is_active(status) -> Column:
    return col_of(status) == ACTIVE_STATUS
