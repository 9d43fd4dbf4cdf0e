"""Text standardisation for line and station names.

The helpers return Columns built from Spark's built-in string functions, so they
run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (space, tab, no-break space, ...).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# A maximal run of letters with their accent marks, or a maximal run of anything else.
_LETTER_RUNS = r"\p{L}[\p{L}\p{M}]*|\P{L}+"

# Words of letters that have one upper and one lower case each, with blanks and dots between them.
_PLAIN_WORDS = r"^[A-Za-z\u00c0-\u00d6\u00d8-\u00de\u00e0-\u00f6\u00f8-\u00fe .]*\z"

# Empty or white-space-only text.
_BLANK = r"(?U)^\s*$"


def _starts_visibly(c: Column) -> Column:
    """True for text that surely starts with no white space, told by two comparisons; most text does."""
    return ((c >= "!") & (c < "\x7f")) | ((c >= "\u00a1") & (c < "\u1680"))


def _strip(c: Column) -> Column:
    """Trim outer Unicode white space. Only text that may have some meets the pattern."""
    bare = _starts_visibly(c) & _starts_visibly(F.substring(c, -1, 1))
    return F.when(bare, c).otherwise(F.regexp_replace(c, _OUTER_SPACE, ""))


def strip_blank(c: Column) -> Column:
    """Trim outer Unicode white space; an empty result becomes NULL."""
    return F.nullif(_strip(c), F.lit(""))


def blank_to_null(c: Column) -> Column:
    """Keep the text exactly, but map empty and white-space-only text to NULL."""
    return F.when(_starts_visibly(c) | ~F.regexp_like(c, F.lit(_BLANK)), c)


def standardize_line(c: Column) -> Column:
    """Line name: strip outer white space, upper-case. Blank gives NULL."""
    return F.upper(strip_blank(c))


def title_case_runs(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Unlike ``initcap`` this also capitalises a letter after a dot or a digit, so
    ``independencia.h`` becomes ``Independencia.H`` and ``4 de enero`` ``4 De Enero``.
    A letter whose upper case is several letters, such as ``ß``, stays as it is, so
    that a second pass changes nothing. In plain words only dots and blanks part the
    letters, so ``initcap`` does the same between dots, in a fraction of the time.
    """
    plain = F.array_join(F.transform(F.split(c, r"\."), F.initcap), ".")
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 0)
    first = lambda w: F.substring(w, 1, 1)
    upper = lambda w: F.when(F.length(F.upper(first(w))) == 1, F.upper(first(w))).otherwise(first(w))
    cased = F.transform(runs, lambda w: F.concat(upper(w), F.lower(F.substring(w, 2, 1 << 30))))
    return F.when(F.regexp_like(c, F.lit(_PLAIN_WORDS)), plain).otherwise(F.array_join(cased, ""))


def standardize_station(c: Column) -> Column:
    """Station name before aliasing: strip, then title-case each letter run. Blank gives NULL."""
    return F.nullif(title_case_runs(_strip(c)), F.lit(""))


def _accent_table() -> tuple[str, str]:
    """Precomposed letters of every script and the base letters their canonical decomposition starts with.

    Built by rule from Unicode data, so ``translate`` folds accents in the JVM.
    """
    accented, base = [], []
    for code in [*range(0x00C0, 0xD800), *range(0xE000, 0x10000)]:
        ch = chr(code)
        stripped = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if stripped != ch and len(stripped) == 1:
            accented.append(ch)
            base.append(stripped)
    return "".join(accented), "".join(base)


_ACCENTED, _BASE = _accent_table()


def fold_accents(c: Column) -> Column:
    """Remove accents: precomposed letters to their base letter, stray combining marks dropped."""
    return F.regexp_replace(F.translate(c, _ACCENTED, _BASE), r"\p{M}+", "")


def fold_name(c: Column) -> Column:
    """A name without accents, in lower case, with runs of white space as one space."""
    return F.regexp_replace(F.lower(fold_accents(c)), r"(?U)\s+", " ")


def fold_station(c: Column) -> Column:
    """Loose form of a station name for spotting look-alikes.

    Accents are removed, the text is lower-cased, white-space runs become one
    space, and a final ``.X`` line suffix (a dot and one letter) is dropped.
    """
    return F.regexp_replace(fold_name(c), r"\.\p{L}$", "")
