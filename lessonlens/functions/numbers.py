"""Reading whole numbers from text fields of the exam export.

A field reads as a whole number only if, after trimming surrounding ASCII white
space, it is an optional sign followed by ASCII digits within the 32-bit range:
``' 2009'`` is 2009 and ``'09'`` is 9, while ``'2009.0'``, ``'n/a'``, ``''`` and
null are not numbers.  Comparing such fields as text is wrong (``'999' >= '2007'``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, surrounded by optional ASCII white space (Java's \s).
WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"

# The same test written as Spark SQL, for queries given as SQL text.
WHOLE_NUMBER_SQL = "try_cast(nullif(regexp_extract({c}, r'^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INT)"


def whole_number(c: Column) -> Column:
    """The field as INT, or null when it is not a whole number in the 32-bit range."""
    digits = F.regexp_extract(c, WHOLE_NUMBER, 1)
    return F.when(digits != "", digits.try_cast("int"))


def whole_number_sql(column_name: str) -> str:
    return WHOLE_NUMBER_SQL.format(c=column_name)


def percentage(c: Column) -> Column:
    """A score that counts: a whole number from 0 to 100, else null."""
    n = whole_number(c)
    return F.when((n >= 0) & (n <= 100), n)
