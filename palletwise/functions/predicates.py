"""Row predicates and derived values shared by the costing jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from palletwise import config


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: str | Column) -> Column:
    """Leading and trailing blanks removed; case and inner characters kept."""
    return F.trim(_c(col))


def is_human(user: str | Column, system_users: Sequence[str] = config.SYSTEM_USERS) -> Column:
    """The trimmed login is not a system login (exact, case-sensitive). NULL logins fail."""
    return ~trimmed(user).isin(*system_users)


def code_in(code: str | Column, codes: Sequence[str]) -> Column:
    """Exact code match; a NULL code is in no list."""
    return F.coalesce(_c(code).isin(*codes), F.lit(False))


def code_not_in(code: str | Column, codes: Sequence[str]) -> Column:
    """Exact exclusion; a NULL code passes no not-in list either."""
    return F.coalesce(~_c(code).isin(*codes), F.lit(False))


def billable(customer_id: str | Column = "customer_id") -> Column:
    """A task charged to a customer: customer present and not 0."""
    return F.coalesce(_c(customer_id) != 0, F.lit(False))


def guarded_pct(part: str | Column, total: str | Column) -> Column:
    """``part / total * 100`` when the total is positive, else 0."""
    p, t = _c(part), _c(total)
    return F.when(t > 0, p / t * 100).otherwise(F.lit(0.0))
