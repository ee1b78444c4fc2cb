"""Column expressions for the source formats.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Each typing rule comes in three forms: ``is_*`` (does the raw
text satisfy the rule; NULL passes), ``try_*`` (typed value, NULL when the text
does not fit) and ``parse_*`` (typed value that raises a task error, failing the
whole job, when the text does not fit).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters dropped from printed amounts: the ASCII space and the no-break
# space used as thousands separators.
AMOUNT_SEPARATORS = " \u00a0"
# At most two decimals, as more would be rounded; \z also rules out a final newline.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2}0*)?\z"
MONEY_TYPE = "decimal(18,2)"

# Date forms of report period ends: day.month.year with optional leading zeros,
# or ISO year-month-day.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(message: str, raw: Column, context: Column | None) -> Column:
    parts = [F.lit(message), F.lit(": '"), F.coalesce(raw, F.lit("NULL")), F.lit("'")]
    if context is not None:
        parts += [F.lit(" at "), F.coalesce(context.cast("string"), F.lit("?"))]
    return F.raise_error(F.concat(*parts))


def amount_text(c: Column | str) -> Column:
    """Printed amount as plain decimal text: separators removed, comma to point."""
    # translate maps ',' to '.', and drops the separators, which have no
    # counterpart in the replacement string.
    return F.translate(_col(c), "," + AMOUNT_SEPARATORS, ".")


def try_amount(c: Column | str) -> Column:
    """Amount as decimal(18,2); NULL for NULL or text that is not an amount."""
    text = amount_text(c)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY_TYPE))


def is_amount(c: Column | str) -> Column:
    """True when the text is NULL or an amount fitting decimal(18,2)."""
    return _col(c).isNull() | try_amount(c).isNotNull()


def parse_amount(c: Column | str, context: Column | None = None) -> Column:
    """Amount as decimal(18,2); a value that does not fit fails the job."""
    raw = _col(c)
    return (F.when(raw.isNull(), F.lit(None).cast(MONEY_TYPE))
            .when(is_amount(raw), try_amount(raw))
            .otherwise(_fail("unparseable amount", raw, context).cast(MONEY_TYPE)))


def try_date(c: Column | str) -> Column:
    """Date from d.M.yyyy or yyyy-MM-dd text; NULL when neither fits a real date."""
    raw = _col(c)
    return (F.when(raw.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(raw, "d.M.yyyy"))
            .when(raw.rlike(ISO_DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd")))


def is_date(c: Column | str) -> Column:
    return _col(c).isNull() | try_date(c).isNotNull()


def parse_date(c: Column | str, context: Column | None = None) -> Column:
    raw = _col(c)
    return (F.when(raw.isNull(), F.lit(None).cast("date"))
            .when(is_date(raw), try_date(raw))
            .otherwise(_fail("unparseable date", raw, context).cast("date")))


def try_int(c: Column | str) -> Column:
    raw = _col(c)
    return F.when(raw.rlike(YEAR_PATTERN), raw.try_cast("int"))


def is_int(c: Column | str) -> Column:
    return _col(c).isNull() | try_int(c).isNotNull()


def parse_int(c: Column | str, context: Column | None = None, what: str = "integer") -> Column:
    raw = _col(c)
    return (F.when(raw.isNull(), F.lit(None).cast("int"))
            .when(is_int(raw), try_int(raw))
            .otherwise(_fail(f"unparseable {what}", raw, context).cast("int")))


def name_token(c: Column | str, index: int) -> Column:
    """The zero-based ``index``-th '_'-separated token; NULL when out of range."""
    return F.get(F.split(_col(c), "_"), F.lit(index))


def name_token_count(c: Column | str) -> Column:
    return F.size(F.split(_col(c), "_"))


def quarter_label(file_name: Column | str) -> Column:
    """Quarter label of a tax file name: token 3 without a trailing '.csv'."""
    return F.regexp_replace(name_token(file_name, 3), r"\.csv\z", "")


def tax_file_year(file_name: Column | str) -> Column:
    """Year token (token 2) of a tax file name, as text."""
    return name_token(file_name, 2)


# Quarter labels used in tax file names, in calendar order.
QUARTER_LABELS = ["i", "ii", "iii", "iv"]


def quarter_number(label: Column | str) -> Column:
    """1 to 4 for the labels i to iv, NULL for anything else."""
    lab = _col(label)
    expr = F.lit(None).cast("int")
    for number, name in reversed(list(enumerate(QUARTER_LABELS, start=1))):
        expr = F.when(lab == name, F.lit(number)).otherwise(expr)
    return expr


def quarter_end(year: Column | str, label: Column | str) -> Column:
    """Last day of the quarter ``label`` of ``year``."""
    q = quarter_number(label)
    first_of_next = F.make_date(_col(year), q * 3, F.lit(1))
    return F.last_day(first_of_next)


def nace_code(activity_code: Column | str) -> Column:
    """NACE class of an activity code: its first four characters."""
    return F.substring(_col(activity_code), 1, 4)


def file_name_of(href: Column | str) -> Column:
    """Text after the last '/', query string kept."""
    return F.substring_index(_col(href), "/", -1)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def is_five_digit_code(code: Column | str) -> Column:
    return _col(code).rlike(r"^[0-9]{5}\z")
