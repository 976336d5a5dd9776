"""Text expressions.

``trim`` only removes ASCII spaces and ``initcap`` capitalises after spaces
only, so ``o'fallon`` would become ``O'fallon``.  Here white space is any
Unicode white space, and title-casing works per maximal run of letters:
the text is split where a non-letter is followed by a letter, each piece is
capitalised, and the pieces are joined again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of the text.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Boundary between a non-letter and the start of a run of letters.
_LETTER_RUN_START = r"(?<=\P{L})(?=\p{L})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, CR, LF, no-break space)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def title_case_runs(c) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest."""
    pieces = F.split(_col(c), _LETTER_RUN_START)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalize_text(c) -> Column:
    """Strip outer white space, then title-case each run of letters; NULL stays NULL."""
    return title_case_runs(strip_unicode(c))


def is_lowercase(c) -> Column:
    """True when the text has a cased letter and no upper- or title-case letter.

    White space, digits and punctuation do not matter; NULL gives false.
    """
    c = _col(c)
    return F.coalesce(c.rlike(r"\p{Ll}") & ~c.rlike(r"[\p{Lu}\p{Lt}]"), F.lit(False))
