"""Typed readings of raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.predicates import UNICODE_SPACES


# Invoice times are written month first with minute precision, padded
# (02/06/2023 07:05) or not (2/6/2023 7:05); this pattern reads both.
INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"


def parse_month_first(text: Column | str = "InvoiceDate", pattern: str = INVOICE_DATE_PATTERN) -> Column:
    """Zone-less timestamp named by month-first text.

    Text that does not parse fails the job, whatever the ANSI setting, instead
    of becoming null.
    """
    col = F.col(text) if isinstance(text, str) else text
    failed = F.raise_error(F.concat(F.lit("date does not parse month first: "), col)).cast("timestamp_ntz")
    return F.when(col.isNotNull(), F.coalesce(F.to_timestamp_ntz(col, F.lit(pattern)), failed))


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.btrim(text, F.lit(UNICODE_SPACES))


def customer_id_as_long(customer_id: Column | str = "CustomerID") -> Column:
    """Stripped id read as a base-10 bigint; null for a blank id.

    Most ids are digits padded at most with ASCII white space, which Spark's
    own cast strips; only the others take the slower path that strips every
    Unicode space first. The read is guarded by the blank test so that
    Catalyst may evaluate it in any order relative to filters. An id that is
    not an integer after stripping (such as ``12346.0``) fails the job,
    whatever the ANSI setting: ``try_cast`` yields null for it and the null
    raises.
    """
    col = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    quick = col.try_cast("long")
    stripped = strip_unicode_space(col)
    number = F.coalesce(
        stripped.try_cast("long"),
        F.raise_error(F.concat(F.lit("customer id is not an integer: "), col)).cast("long"),
    )
    return F.when(quick.isNotNull(), quick).when(stripped != F.lit(""), number)
