"""Language identification by compression.

One zstandard raw-content dictionary is made of each language's sample text. A
text is encoded with every dictionary; the language whose dictionary gives the
fewest bytes wins, and a narrow margin over the second marks it as doubtful.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmetrics.llm.sampling import labelled_texts

UNDETERMINED = "und"
RESULT = "language string, score double, accepted boolean"

#: ASCII characters that say nothing about a language.
_DROPPED = bytes(b for b in range(128) if not (chr(b).isalpha() or b == 32))
_SPACES = bytes.maketrans(b"\t\n\r\v\f", b"     ")
_LETTER = regex.compile(r"\p{L}")


def letters(text: str) -> bytes:
    """The text in lower case without ASCII digits and marks, or nothing if it has no letter."""
    kept = text.lower().encode("utf-8", "replace").translate(_SPACES).translate(None, _DROPPED)
    return kept if kept.strip() and _LETTER.search(text) else b""


def language_dictionaries(
    documents: DataFrame, labels: DataFrame, per_language: int = 600, text_chars: int = 2000, dictionary_bytes: int = 112 << 10
) -> dict[str, bytes]:
    """Sample text of each language in ``labels`` (``doc_id``, ``label``), shortened to a dictionary's size."""
    parts: dict[str, list[bytes]] = {}
    for text, language in labelled_texts(documents, labels, per_language, text_chars):
        if own := letters(text):
            parts.setdefault(language, []).append(own)
    # An even share of every text, so that long ones don't fill the dictionary.
    size = {k: max(64, dictionary_bytes // len(v)) for k, v in parts.items()}
    return {k: b" ".join(x[: size[k]] for x in v)[:dictionary_bytes] for k, v in parts.items()}


def identify_language(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02) -> DataFrame:
    """Add ``language``, ``score`` and ``accepted`` to documents with a ``text`` column.

    A null text, one without any letter, and every text when there are no
    dictionaries, is ``und`` with score 0. ``accepted`` is false where the best
    encoding is less than ``min_margin`` smaller than the second best. Ties go
    to the language that sorts first. Columns of these names are replaced.
    """
    names = sorted(dictionaries)

    @F.pandas_udf(RESULT)
    def encode(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        level = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=False)
        encoders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=level)
            encoders.append(zstandard.ZstdCompressor(dict_data=content, compression_params=level))
        for texts in columns:
            yield pd.DataFrame([judge(text, encoders) for text in texts], columns=["language", "score", "accepted"])

    def judge(text: str | None, encoders: list[zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
        own = letters(text) if text else b""
        if not own or not encoders:
            return UNDETERMINED, 0.0, False
        sizes = [len(encoder.compress(own)) for encoder in encoders]
        best = min(sizes)
        score = 1 / sum(2.0 ** (best - size) for size in sizes)
        second = min(sizes[: sizes.index(best)] + sizes[sizes.index(best) + 1 :], default=2 * best)
        return names[sizes.index(best)], score, second - best >= min_margin * second

    judged = documents.withColumn("_judged", encode(F.col("text")))
    return judged.withColumns({name: F.col(f"_judged.{name}") for name in ("language", "score", "accepted")}).drop("_judged")
