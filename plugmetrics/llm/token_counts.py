"""Exact token counts of a byte-level BPE tokenizer, without encoding most words.

Most pre-tokens of ordinary text are single vocabulary entries. Which entries
encode alone as one token is proved once, by encoding the whole vocabulary.
Pre-tokens found in that table count as one; only the others go through the
tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plugmetrics.llm.bpe import Merges

#: Words that a task remembers with their counts before it starts afresh.
REMEMBERED = 400_000

#: Splits text as the tokenizer does, with its own meaning of white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters whose classes are the same in every Unicode version in use:
#: Latin, Greek and Cyrillic letters and general punctuation.
_SETTLED = regex.compile(r"[\u0000-ͷЀ-ԧ‐-‧‰-⁞€]*+")
_GAP = regex.compile(r" (?=\P{White_Space})")
_WIDE_GAP = regex.compile(r"\p{White_Space} |\p{White_Space}\Z")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    ids = list(range(tokenizer.get_vocab_size()))
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    texts = [text for text in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False) if "�" not in text]
    texts = [text for text in texts if text not in special and _SETTLED.fullmatch(text) and PRE_TOKEN.fullmatch(text)]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(text for text, own in zip(texts, encoded, strict=True) if len(own.ids) == 1)


class TokenCounter:
    """Counts tokens of texts; words already seen are not looked at again."""

    def __init__(self, definition: str, whole: frozenset[str]) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._merges = Merges(definition)
        self._whole = whole
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not (text.isascii() or _SETTLED.fullmatch(text)) or any(special in text for special in self._special):
            return len(self._tokenizer.encode(text, add_special_tokens=False).ids)
        # A single space before a word always starts a pre-token, so the words count on their own.
        first, *words = _GAP.split(text) if _WIDE_GAP.search(text) else text.split(" ")
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._parts(" " + word)
        return self._parts(first) + sum([known[word] for word in words])

    def _parts(self, text: str) -> int:
        """One for each pre-token in the table, merges for the rest."""
        if text in self._whole:
            return 1
        parts = [text] if text[1:].isalpha() and text[0] == " " else PRE_TOKEN.findall(text)
        return sum([1 if part in self._whole else len(self._merges.ids(part)) for part in parts])


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    """One counter for all tasks of a Python worker."""
    return TokenCounter(definition, whole_tokens(Tokenizer.from_str(definition)))


def count_tokens(documents: DataFrame, definition: str) -> DataFrame:
    """Add ``n_tokens`` to documents with a ``text`` column; null and empty texts have none.

    ``definition`` is the content of a tokenizer file. Special tokens' strings
    inside a text count as the tokenizer takes them by default, as one token.
    Texts of any length are counted whole.
    """

    @F.pandas_udf("long")
    def count(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(definition)
        for texts in columns:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return documents.withColumn("n_tokens", count(F.col("text")))
