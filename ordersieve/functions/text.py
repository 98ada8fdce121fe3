"""Text standardization as native Spark expressions.

Spreadsheet text carries padding, doubled inner spaces, tabs, no-break and
em spaces, and random casing. Two expressions fix that so equal categories
group together: ``squeeze_whitespace`` and ``title_case``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: the White_Space property plus the information
# separators U+001C to U+001F, which Python's str.isspace also counts. The
# first two ranges rule out visible ASCII characters at once.
WHITESPACE_CLASS = (
    "[\\x00-\\x20\\x7F-\\x{10FFFF}&&[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]]"
)

# A run of whitespace that is anything but one plain space.
_ODD_RUN = f" {WHITESPACE_CLASS}+|(?! ){WHITESPACE_CLASS}+"

# ASCII words, one space apart, whose letters all come before their digits and
# signs: here a run of letters only ever starts a word. Most values look like this.
_PLAIN_WORDS = "^[A-Za-z]*+[!-@\\[-`{-~]*+(?: (?=[!-~])[A-Za-z]*+[!-@\\[-`{-~]*+)*+\\z"

# Visible ASCII words, one space apart: nothing to squeeze.
_SINGLE_SPACED = "^(?:[!-~]++ ?)*+\\z"

# A character that is neither a cased letter nor a space, followed by a cased
# letter: the place within a word where a new run of letters starts.
_RUN_START = "(?<=[^\\p{LC} ])(?=\\p{LC})"


def squeeze_whitespace(col: Column) -> Column:
    """Collapse every run of Unicode whitespace to one space and trim the ends.

    Null stays null; whitespace-only text becomes the empty string. Most text
    needs no more than a trim, which one quick look tells.
    """
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(_SINGLE_SPACED), trimmed).otherwise(F.trim(F.regexp_replace(col, _ODD_RUN, " ")))


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of cased letters, lower the rest.

    A run restarts after any character that is not a cased letter, so
    ``o'neil`` gives ``O'Neil``, ``usb-c`` gives ``Usb-C`` and ``3m`` gives
    ``3M``. Spark's ``initcap`` only starts a word after a space, so a tab and
    a space are put before every letter that starts a run within a word,
    ``initcap`` is applied, and what was inserted is dropped.

    Expects text squeezed by ``squeeze_whitespace``, which holds no tabs.
    Everything stays a native expression inside whole-stage codegen.
    """
    split = F.regexp_replace(col, _RUN_START, "\t ")
    return F.replace(F.initcap(split), F.lit("\t "), F.lit(""))


def standardize(col: Column) -> Column:
    """Squeeze whitespace, then title-case.

    Plain words need no more than ``initcap``, which saves most of the time.
    """
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(_PLAIN_WORDS), F.initcap(trimmed)).otherwise(title_case(squeeze_whitespace(col)))
