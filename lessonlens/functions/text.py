"""Cleaning and tokenising subtitle text.

The rules:

* one carriage return that ends a line is dropped;
* every character that is not an ASCII letter or ASCII white space is deleted
  (not replaced by a space), so ``Don't café x-ray`` becomes ``Dont caf xray``;
* upper-case ASCII letters are folded to lower case;
* tokens are separated by the single space character only, so a tab stays
  inside a token;
* a token is kept only if it has a character above U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space as Java's regular expressions define \s: space, tab, LF, VT, FF, CR.
NOT_LETTER_OR_SPACE = r"[^a-zA-Z \t\n\x0B\f\r]"
# One carriage return at the very end of the text (\z is the absolute end).
TRAILING_CR = r"\r\z"
# A character above U+0020: what makes a token non-blank.
VISIBLE_CHAR = r"[^\x00-\x20]"


def strip_trailing_cr(c: Column) -> Column:
    return F.regexp_replace(c, TRAILING_CR, "")


def strip_non_letters(c: Column) -> Column:
    """Delete everything except ASCII letters and ASCII white space."""
    return F.regexp_replace(c, NOT_LETTER_OR_SPACE, "")


def fold_ascii_case(c: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def clean_line(c: Column) -> Column:
    return fold_ascii_case(strip_non_letters(strip_trailing_cr(c)))


def is_visible(c: Column) -> Column:
    """True when the text has a character above U+0020 (a wider test than Spark's trim)."""
    return c.rlike(VISIBLE_CHAR)


def tokenize(df: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns plus ``word``.

    Splitting, exploding and the blank-token filter are all JVM expressions, so
    the whole step is one code-generated stage per input partition.
    """
    words = F.explode(F.split(clean_line(F.col(text_col)), " ")).alias("word")
    return df.select(*keep, words).where(is_visible(F.col("word")))
