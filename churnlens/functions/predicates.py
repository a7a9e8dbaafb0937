"""Row tests used by the cleaning filters and the cancellation flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoices whose number starts with this letter are cancellations. The test is
# case-sensitive: a lower-case letter does not mark a cancellation.
CANCEL_PREFIX = "C"

# Every character Python's str.isspace() accepts (tab, no-break space and the
# other Unicode spaces), derived from the character table rather than listed.
UNICODE_SPACES = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def is_cancelled(invoice_no: Column | str = "InvoiceNo", prefix: str = CANCEL_PREFIX) -> Column:
    """True when the invoice number starts with ``prefix``; false for null."""
    col = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return F.coalesce(col.startswith(prefix), F.lit(False))


def not_cancelled(invoice_no: Column | str = "InvoiceNo", prefix: str = CANCEL_PREFIX) -> Column:
    """Filter test keeping lines of invoices that are not cancellations (null kept).

    Written as ``IS NULL OR NOT startswith`` so that Parquet can evaluate it.
    """
    col = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return col.isNull() | ~col.startswith(prefix)


def positive_quantity(quantity: Column | str = "Quantity") -> Column:
    """Filter test: a quantity above zero (null is not, so the row is dropped).

    Filter tests here are plain comparisons, null meaning "drop", so Spark can
    push them into the Parquet scan.
    """
    col = F.col(quantity) if isinstance(quantity, str) else quantity
    return col > 0


def has_customer_id(customer_id: Column | str = "CustomerID") -> Column:
    """True when the id holds a character that is not white space (null for null).

    White space is Unicode white space, tabs and no-break spaces included, as
    for ``str.strip``.
    """
    col = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    # A plain number is the common case and needs no character scan.
    return col.try_cast("long").isNotNull() | (F.length(F.btrim(col, F.lit(UNICODE_SPACES))) > 0)
