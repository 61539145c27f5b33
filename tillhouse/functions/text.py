"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters and digits, or a maximal run of anything else.
_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def title_case(col: Column | str) -> Column:
    """Upper-case the first character of every letter/digit run, lower-case the rest.

    Unlike Spark's ``initcap`` (which only splits on blanks), punctuation starts
    a new run: ``USB-C HUB`` becomes ``Usb-C Hub`` and ``o'neil`` becomes
    ``O'Neil``.  Case mapping is Unicode, locale independent and
    one character to one (a sharp s stays, every small sigma is the common one),
    so applying it twice changes nothing.  NULL stays NULL.
    The higher-order function runs inside the JVM; no Python is involved.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)

    def first(r: Column) -> Column:
        upper = F.upper(F.substring(r, 1, 1))
        return F.when(F.length(upper) == 1, upper).otherwise(F.substring(r, 1, 1))

    cased = F.transform(runs, lambda r: F.concat(first(r), F.lower(F.translate(F.substring(r, 2, 1 << 30), "İΣς", "iσσ"))))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
