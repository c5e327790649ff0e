"""Text cleaning and lenient typing of scraped values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters counted as white space: Java's \s, every Unicode separator (which holds the
# no-break space U+00A0 and the narrow no-break space U+202F), the information
# separators U+001C-U+001F and NEL U+0085. Java's own \s misses the Unicode ones.
WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# Accented letters and their ASCII base letters, position by position; the curly
# apostrophes become straight ones and the no-break spaces (U+00A0, U+202F) ordinary
# ones. Ligatures are replaced separately. The superscript two of "pi²" is
# deliberately not folded.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖØòóôõöøÙÚÛÜùúûüÝýÿ’‘\u00a0\u202f"
UNACCENTED = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOOooooooUUUUuuuuYyy''  "
LIGATURES = [("œ", "oe"), ("Œ", "OE"), ("æ", "ae"), ("Æ", "AE"), ("ß", "ss")]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c) -> Column:
    """Runs of white space become one ordinary space; the ends are trimmed."""
    c = col_of(c)
    return F.trim(F.regexp_replace(c, WS + "+", " "))


def trim_ws(c) -> Column:
    """Removes white space (in the wide sense of ``WS``) at both ends."""
    return F.regexp_replace(col_of(c), f"^{WS}+|{WS}+$", "")


def strict_int(c, dtype: str = "int") -> Column:
    """Text that is an optional sign and ASCII digits, as an integer; anything else is null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast(dtype))


def parse_money(c, signed: bool = False) -> Column:
    """Money text such as ``549 000 $`` as a whole number: white space and ``$`` are dropped
    and only digits (and, when ``signed``, a leading sign) may remain; otherwise null."""
    cleaned = F.regexp_replace(col_of(c), f"{WS}|\\$", "")
    pattern = r"^[+-]?[0-9]+$" if signed else r"^[0-9]+$"
    return F.when(cleaned.rlike(pattern), cleaned.try_cast("long"))


def parse_area(c) -> Column:
    """Area text keeping only its ASCII digits and dots, as a double; null if nothing
    numeric remains. ``1 200 pi²`` gives 1200 and ``25 x 100`` gives 25100."""
    kept = F.regexp_replace(col_of(c), r"[^0-9.]", "")
    return F.when(kept.rlike(r"^[0-9]*\.?[0-9]*$") & kept.rlike("[0-9]"), kept.try_cast("double"))


def fold_accents(c) -> Column:
    """French text folded to ASCII letters: accents dropped, ligatures spelled out."""
    out = F.translate(col_of(c), ACCENTED, UNACCENTED)
    for lig, rep in LIGATURES:
        out = F.replace(out, F.lit(lig), F.lit(rep))
    return out


@F.pandas_udf(T.StringType())
def decomposed(texts: pd.Series) -> pd.Series:
    """Canonical Unicode decomposition: an accented letter becomes the letter and its marks."""
    return texts.str.normalize("NFD")


def match_key(c) -> Column:
    """Text in a form that ignores case, accents, punctuation and repeated spaces; null if nothing is left."""
    plain = F.lower(F.regexp_replace(decomposed(col_of(c)), r"\p{M}+", ""))
    return F.nullif(F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " ")), F.lit(""))


def fsa_of(postal_code) -> Column:
    """Forward sortation area: the first three characters of a postal code longer than three."""
    pc = col_of(postal_code)
    return F.when(F.length(pc) > 3, F.substring(pc, 1, 3))


def mls_id(url) -> Column:
    """The digits right after ``mls`` in a broker listing URL, or null."""
    return F.nullif(F.regexp_extract(col_of(url), r"mls([0-9]+)", 1), F.lit(""))


def percent_encode(c) -> Column:
    """UTF-8 percent-encoding that leaves ASCII letters, digits and ``_ . - ~ /`` as they are,
    with upper-case hex (space is ``%20``).

    Spark's ``url_encode`` does form encoding, so its differences are repaired: a ``+`` in
    its output can only stand for a space (a literal plus is ``%2B``), ``*`` is left raw by
    it, and ``~`` and ``/`` are escaped by it.
    """
    enc = F.url_encode(col_of(c))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    return enc


def blank_to_null(c) -> Column:
    """An exactly empty string becomes null; other text is unchanged."""
    return F.nullif(col_of(c), F.lit(""))


def nan_to_null(c) -> Column:
    """A NaN double becomes null."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)
