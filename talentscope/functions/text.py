"""Column expressions for text: letter stripping, title case, tokens, top-k.

All of them are built-in Spark expressions (regular expressions and
higher-order array functions), so they run inside the JVM next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character class of the whitespace kept by letter stripping:
# space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \\t\\n\\x0B\\f\\r"
NOT_LETTER_OR_SPACE = f"[^a-zA-Z{ASCII_WHITESPACE}]"
ASCII_WHITESPACE_RUN = f"[{ASCII_WHITESPACE}]+"

# Runs of Unicode whitespace, plus the four information separators
# U+001C-U+001F, which Python's str.split() also treats as whitespace.
UNICODE_WHITESPACE = "[\\s\\x{1C}-\\x{1F}]"
UNICODE_WHITESPACE_RUN = f"(?U){UNICODE_WHITESPACE}+"

# Punctuation deleted before summaries are split into keywords.
KEYWORD_PUNCTUATION = ".,:;"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not share a sub-expression between the iterations of a lambda,
    so an array built outside a ``transform`` but used inside it would be
    rebuilt for every element. Binding it as a lambda variable avoids that.
    """
    return F.get(F.transform(F.array(value), body), 0)


def letters_and_spaces(c) -> Column:
    """Delete everything but ASCII letters and ASCII whitespace; no trimming."""
    return F.regexp_replace(_col(c), NOT_LETTER_OR_SPACE, "")


def title_case(c) -> Column:
    """Upper-case a letter at the start or after a space, lower-case the rest."""
    return F.initcap(_col(c))


def normalized_text(c, collapse_spaces: bool = False) -> Column:
    """ASCII letters and whitespace only, title-cased. NULL stays NULL.

    With ``collapse_spaces`` runs of whitespace become one space and the ends
    are trimmed, for tables whose reports should not split labels by spacing.
    """
    kept = letters_and_spaces(c)
    if collapse_spaces:
        kept = F.trim(F.regexp_replace(kept, ASCII_WHITESPACE_RUN, " "))
    return title_case(kept)


def industry_clean(c) -> Column:
    """Lower-case ASCII letters and whitespace of an industry text."""
    return F.lower(letters_and_spaces(c))


def split_words(c, pattern: str = ASCII_WHITESPACE_RUN) -> Column:
    """Split at runs of ``pattern``, dropping empty strings. NULL gives NULL."""
    return F.array_remove(F.split(_col(c), pattern), "")


def without_words(tokens, words: Iterable[str]) -> Column:
    """Drop elements equal to one of ``words``; order and repeats are kept.

    The word list is a literal; with more than a handful of words Catalyst
    turns the membership test into a hash-set lookup.
    """
    words = sorted(set(words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda w: ~w.isin(words))


def keyword_words(c, stopwords: Iterable[str]) -> Column:
    """Lower-case, delete ``. , : ;``, split on Unicode whitespace, drop stop
    words. NULL gives an empty array."""
    text = F.translate(F.lower(_col(c)), KEYWORD_PUNCTUATION, "")
    tokens = without_words(split_words(text, UNICODE_WHITESPACE_RUN), stopwords)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def top_frequent(tokens, k: int) -> Column:
    """The ``k`` most frequent distinct elements, most frequent first.

    Equal counts are ordered by the element ascending in code-point order.
    Sorting and run lengths make this O(n log n) per array, with no shuffle.
    """
    def from_sorted(s: Column) -> Column:
        n = F.size(s)
        starts = F.filter(
            F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
            lambda i: (i < n) & ((i == 0) | (F.get(s, i) != F.get(s, i - 1))),
        )

        def runs(st: Column) -> Column:
            return F.transform(
                st,
                lambda start, p: F.struct(
                    (start - F.coalesce(F.get(st, p + 1), n)).alias("neg_count"),
                    F.get(s, start).alias("word"),
                ),
            )

        ranked = let(starts, lambda st: F.slice(F.array_sort(runs(st)), 1, k))
        return F.transform(ranked, lambda r: r["word"])

    return F.coalesce(
        let(F.array_sort(_col(tokens)), from_sorted),
        F.array().cast("array<string>"),
    )


def trim_whitespace(c) -> Column:
    """Drop Unicode whitespace at both ends."""
    space = UNICODE_WHITESPACE
    return F.regexp_replace(_col(c), f"(?U)\\A{space}+|(?<!{space}){space}+\\z", "")


def sentences(c) -> Column:
    """The trimmed, non-empty sentences of a text. One ends after each ``.``,
    ``!`` or ``?`` that whitespace follows, and at the end of the text."""
    parts = F.split(_col(c), f"(?U)(?<=[.!?])(?={UNICODE_WHITESPACE})")
    return F.array_remove(F.transform(parts, trim_whitespace), "")


def telling_sentence(c, stopwords: Iterable[str], k: int) -> Column:
    """The sentence of a text that holds most of its ``k`` top keywords, as
    written; of equal ones the shortest, then the first. NULL gives NULL, a text
    without sentences ''."""
    def best(top: Column) -> Column:
        return F.array_min(F.transform(sentences(c), lambda s, at: F.struct(
            (-F.size(F.array_intersect(top, keyword_words(s, ())))).alias("missing"),
            F.length(s).alias("length"), at.alias("at"), s.alias("sentence"))))["sentence"]

    return F.when(_col(c).isNotNull(),
                  F.coalesce(let(top_frequent(keyword_words(c, stopwords), k), best), F.lit("")))
