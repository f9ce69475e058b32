"""Stop lists and tokenisers, as Spark column expressions.

Three tokenisers are used by the classifiers:

* whitespace tokens: maximal runs of characters other than the six ASCII
  whitespace characters; case, punctuation and non-ASCII letters are kept;
* clean tokens: whitespace tokens with the 32 ASCII punctuation characters
  deleted inside each token, then empty tokens and EXTENDED stop words dropped;
* alpha tokens: runs of ASCII letters of three or more, minus BASE stop words
  (matched case-sensitively, before lower-casing), then lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 120-word English stop list used by both classifiers, in alphabetical order.
BASE_STOP_WORDS = (
    "a able about across after all almost also am among an and any are as at be because been but by can cannot "
    "could dear did do does either else ever every for from get got had has have he her hers him his how however i "
    "if in into is it its just least let like likely may me might most must my neither no nor not of off often on "
    "only or other our own rather said say says she should since so some than that the their them then there these "
    "they this tis to too twas us ve wants was we were what when where which while who whom why will with would yet "
    "you your"
).split()

# The clean-token classifier extends the list with these four entries.
EXTENDED_STOP_WORDS = BASE_STOP_WORDS + ["NA", "..........", "%", "@"]

# Maximal runs of characters other than space, tab, LF, VT, FF and CR.
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"
# The 32 ASCII punctuation characters (POSIX class, ASCII only in Java regex).
PUNCTUATION_PATTERN = r"\p{Punct}"
ASCII_LETTER_RUN_PATTERN = r"[a-zA-Z]+"


def _text(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c, F.lit(""))


def whitespace_tokens(text: Column | str = "text") -> Column:
    """Array of whitespace tokens in text order; null text is an empty document."""
    return F.regexp_extract_all(_text(text), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def strip_punctuation(token: Column) -> Column:
    """Delete every ASCII punctuation character inside a token."""
    return F.regexp_replace(token, PUNCTUATION_PATTERN, "")


def without_stop_words(tokens: Column, stop_words=BASE_STOP_WORDS) -> Column:
    """Drop tokens exactly (case-sensitively) equal to a stop word; order and repeats kept."""
    return F.filter(tokens, lambda t: ~t.isin(list(stop_words)))


def clean_tokens(text: Column | str = "text", stop_words=EXTENDED_STOP_WORDS) -> Column:
    """Array of clean tokens: punctuation deleted, empties and stop words dropped, case kept."""
    stripped = F.transform(whitespace_tokens(text), strip_punctuation)
    return F.filter(stripped, lambda t: (t != "") & ~t.isin(list(stop_words)))


def alpha_tokens(text: Column | str = "text", min_len: int = 3, stop_words=BASE_STOP_WORDS) -> Column:
    """Array of lower-cased ASCII-letter words of at least ``min_len`` letters, stop words removed first."""
    runs = F.regexp_extract_all(_text(text), F.lit(ASCII_LETTER_RUN_PATTERN), 0)
    kept = F.filter(runs, lambda t: (F.length(t) >= min_len) & ~t.isin(list(stop_words)))
    return F.transform(kept, F.lower)


# Scalar forms, applied to one exploded token per row.  Exploding first keeps
# the per-token work in generated code and lets Spark split long documents.

def clean_term(token: Column) -> Column:
    """The clean form of one whitespace token ('' when nothing is left)."""
    return strip_punctuation(token)


def is_kept_clean_term(term: Column, stop_words=EXTENDED_STOP_WORDS) -> Column:
    """True for a cleaned token that is neither empty nor an extended stop word."""
    return (term != "") & ~term.isin(list(stop_words))


def is_kept_alpha_run(run: Column, min_len: int = 3, stop_words=BASE_STOP_WORDS) -> Column:
    """True for a letter run long enough and not a stop word (checked before lower-casing)."""
    return (F.length(run) >= min_len) & ~run.isin(list(stop_words))
