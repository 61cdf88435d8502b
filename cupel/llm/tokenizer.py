"""Byte-level BPE tokenizer whose vocabulary is read once and sent to executors with their tasks."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import tiktoken

# GPT-2-style pre-tokenization: split into contractions, letters, digits, symbols and whitespace
# before BPE merges. Only whitespace matches can continue across a space.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DEFAULT_VOCAB_FILE = "byte_bpe_50k.tiktoken"

_MAX_SECTION_CHARACTERS = 50_000
_BEFORE_LAST_WORD = re.compile(r".+(?= \S)", re.DOTALL)


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tiktoken rank file: one base64 token and its zero-based id per line."""

    ranks: bytes = field(repr=False)

    @staticmethod
    def from_file(path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to the 50,000-token vocabulary in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a rank file, or set TOKENIZER_DIR to the folder of the default"
            )
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCAB_FILE)
        )
        return Tokenizer(vocab_path.read_bytes())

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id: the first unused id. Input text never encodes to it."""
        return len(self.ranks.splitlines())

    def encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.ranks.splitlines())
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks={
                base64.b64decode(token): int(rank) for token, rank in entries
            },
            special_tokens={"<|endoftext|>": self.end_of_text},
        )


def encode_document(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode a document as token ids and append the end-of-text token."""
    sections = [
        encoding.encode_to_numpy(section, disallowed_special=())
        for section in _split_sections(text)
    ]
    return np.concatenate([*sections, np.array([encoding.eot_token], np.uint32)])


def _split_sections(text: str) -> Iterator[str]:
    """Split text into sections short enough to avoid a stack overflow in the pre-tokenizer regex.

    Sections end on pre-tokenization boundaries. A run of 50,000 characters with no word boundary is
    split at the limit, which may change a token or two but not the decoded text.
    """
    start = 0
    while len(text) - start > _MAX_SECTION_CHARACTERS:
        match = _BEFORE_LAST_WORD.match(text, start, start + _MAX_SECTION_CHARACTERS)
        end = match.end() if match else start + _MAX_SECTION_CHARACTERS
        yield text[start:end]
        start = end
    if start < len(text):
        yield text[start:]
