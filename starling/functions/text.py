"""Review text preparation: lower-cased whitespace tokens and stop-word removal.

Both are column expressions, so they run inside whole-stage code generation
instead of a Python UDF. They reproduce ``ml.feature.Tokenizer`` and
``ml.feature.StopWordsRemover`` on non-null text, and return null for null
text where those transformers fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, LF, VT, FF and CR.
_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]"

# Spark's default English stop-word list (StopWordsRemover.loadDefaultStopWords("english")),
# 181 words in its own order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def tokenize(col: Column | str) -> Column:
    """Lower-case, then cut at every single separator character.

    Inner and leading empty tokens stay, trailing ones are dropped, text made
    only of separators gives ``[]`` and ``''`` gives ``['']``.
    """
    text = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(F.lower(text), _SEPARATORS + "+\\z", "")
    only_separators = (text != F.lit("")) & (trimmed == F.lit(""))
    return (
        F.when(text.isNull(), F.lit(None))
        .when(only_separators, F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _SEPARATORS, -1))
    )


def remove_stop_words(col: Column | str, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal to a stop word ignoring case; keep order, repeats and empty tokens."""
    words = F.col(col) if isinstance(col, str) else col
    # A long literal IN list is planned as a hash-set lookup, so each token
    # costs one probe rather than a scan of the list.
    stops = [w.lower() for w in stop_words]
    return F.filter(words, lambda w: ~F.lower(w).isin(stops))
