"""Text clean-up expressions: blanks, whitespace, accents and company names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and the ASCII letters they fold to, position by position.
ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇáàâäãéèêëíìîïóòôöõúùûüñç"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUNCaaaaaeeeeiiiiooooouuuunc"

# Canonical operating-company names (after folding) and their company ids.
COMPANY_IDS = {"ELECTROBUS SUR": 231, "ELECTROBUS NORTE": 233}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Null when the text is empty or only whitespace; otherwise unchanged."""
    c = col_(c)
    return F.when(F.trim(c) != "", c)


def squish(c: str | Column) -> Column:
    """Trim and collapse inner runs of whitespace to one blank."""
    return F.regexp_replace(F.trim(col_(c)), r"\s+", " ")


def fold_accents(c: str | Column) -> Column:
    """Replace accented Latin letters with their ASCII base letter."""
    return F.translate(col_(c), ACCENTED, UNACCENTED)


def fold_text(c: str | Column) -> Column:
    """Trim, collapse blanks, drop accents and upper-case."""
    return F.upper(fold_accents(squish(c)))


def company_id(c: str | Column, ids: dict[str, int] | None = None) -> Column:
    """Company id from free company text after folding; null when unknown."""
    ids = ids or COMPANY_IDS
    folded = fold_text(c)
    expr = None
    for name, cid in ids.items():
        expr = (F.when(folded == name, F.lit(cid)) if expr is None
                else expr.when(folded == name, F.lit(cid)))
    return expr.otherwise(F.lit(None).cast("int"))


def title_case(c: str | Column) -> Column:
    """Title case where every letter after a non-letter is upper case
    (``initcap`` alone keeps a letter after '/' or '-' lower case)."""
    lowered = F.lower(squish(c))
    return F.regexp_replace(F.initcap(F.regexp_replace(lowered, r"([^\p{L}\s])", "$1 ")), r"([^\p{L}\s]) ", "$1")
