"""Token ids of a public byte-level BPE vocabulary, encoded inside tasks."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

# Splits a text into pieces that are encoded on their own (byte-level BPE).
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """Path of a vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as characters from 256 up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


# A stretch this long without a change between white space and other characters makes the fast encoder slow or fail.
_LONG_STRETCH = re.compile(r"\s{20000}|\S{20000}")
_LONG = 20000


@lru_cache(maxsize=4)
def load_encoder(path: str, plain: bool = False) -> Callable[[str], Sequence[int]]:
    """A function from text to token ids, equal to those of the ``tokenizers`` library for the file.

    Special tokens are never added; where a text spells one out, it gets that
    token's id, or with ``plain`` the ids of ordinary text. Texts of any length
    and any run of white space are encoded: those with a very long stretch of
    one kind go to the ``tokenizers`` library itself.
    """
    import tiktoken

    special, ranks = _vocabulary(path)
    encoding = tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )

    def encode(text: str) -> Sequence[int]:
        if len(text) >= _LONG and _LONG_STRETCH.search(text):
            return _full_encoder(path, plain).encode(text, add_special_tokens=False).ids
        if not plain and any(s in text for s in special):
            return encoding.encode(text, allowed_special="all")
        return encoding.encode_ordinary(text)

    return encode


def _vocabulary(path: str) -> tuple[dict[str, int], dict[bytes, int]]:
    """Special tokens by their text and all others by their bytes."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", []) if t.get("special")}
    to_byte = _byte_of_symbol()
    ranks = {
        bytes(to_byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special
    }
    return special, ranks


@lru_cache(maxsize=4)
def _full_encoder(path: str, plain: bool):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary file."""
    special, ranks = _vocabulary(path)
    found = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
    return [found.get(i, b"") for i in range(max(found) + 1)]


@lru_cache(maxsize=2)
def load_pieces(path: str):
    """The encoder of a ``sentencepiece`` model and the bytes of every id (a marked space is a space)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("\u2581", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return model, pieces
