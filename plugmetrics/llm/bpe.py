"""Merges of public byte-pair tokenizers, for single pre-tokens.

The tokenizer libraries are quick on long texts but spend most of their time on
set-up when asked for one word. ``Merges`` gives the ids of one pre-token.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import tiktoken

#: Stands for a word's end; this byte is in no UTF-8 text.
_END = b"\xff"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Merges:
    """Byte-pair merges of a tokenizer file whose ids are in merge order."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        suffix = content["model"].get("end_of_word_suffix") or ""
        special = {token["content"] for token in content["added_tokens"]}
        letters = _byte_letters()
        ranks = {}
        for token, i in content["model"]["vocab"].items():
            if token not in special:
                ends = bool(suffix) and token.endswith(suffix)
                body = token[: -len(suffix)] if ends else token
                ranks[bytes(letters[x] for x in body) + _END * ends] = i
        self._end = _END if suffix else b""
        if suffix:  # the mark alone never stays: joining it to the last byte comes first
            ranks[_END] = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding("merges", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, part: str) -> list[int]:
        """Ids of one pre-token, already in the tokenizer's normal form."""
        return self._encoding._encode_single_piece(part.encode() + self._end)
