"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses of a line that still counts in balances: new, validated, posted.
LIVE_STATUSES = ("N", "V", "P")

# Money and sums of money.
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
QUANTITY = "decimal(18,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces; an empty result becomes NULL, as feeds send blanks for missing values."""
    trimmed = F.trim(col(c))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def document_key(ref: str | Column = "document_ref",
                 number: str | Column = "document_number") -> Column:
    """Document reference followed by its number, NULL parts taken as empty, trimmed."""
    return F.trim(F.concat(F.coalesce(col(ref), F.lit("")),
                           F.coalesce(col(number), F.lit(""))))


def signed_amount(amount: str | Column = "amount",
                  reverse_code: str | Column = "reverse_code") -> Column:
    """The amount, negated for reversals (reverse code 2)."""
    a = col(amount)
    return F.when(col(reverse_code) == "2", -a).otherwise(a)


def is_live(status: str | Column = "record_status") -> Column:
    return col(status).isin(*LIVE_STATUSES)


def fiscal_year(d: str | Column) -> Column:
    """Federal fiscal year: October to September, the year of the date plus three months."""
    return F.year(F.add_months(col(d), 3))


def parse_mmddyyyy(text: str | Column) -> Column:
    """Read eight-digit MMDDYYYY text as a date; anything else (six digits, impossible dates) is NULL."""
    t = F.trim(col(text))
    parsed = F.try_to_timestamp(t, F.lit("MMddyyyy")).cast("date")
    return F.when(t.rlike("^[0-9]{8}$"), parsed)


def try_decimal(text: str | Column, dtype: str = MONEY) -> Column:
    """Cast text to a decimal, NULL when it is not a number."""
    return F.expr(f"try_cast(trim({_sql(text)}) as {dtype})") if isinstance(text, str) \
        else col(text).try_cast(dtype)


def digits_as_int(text: str | Column, width: int) -> Column:
    """The integer of ``text`` when it is exactly ``width`` digits, else NULL."""
    t = col(text)
    return F.when(t.rlike(f"^[0-9]{{{width}}}$"), t.cast("int"))


def char_at(text: str | Column, position: int) -> Column:
    """One character at a 1-based position."""
    return F.substring(col(text), position, 1)


def _sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
