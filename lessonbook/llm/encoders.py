"""The two public tokenizers that documents are cut with, made from files that a broadcast can carry."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte_bpe_50k.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: White space in a row from which on tiktoken's search of the pattern may run out of stack.
LONG_SPACE, SPACE = 50_000, re.compile(r"\s+")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def read_file(name: str, tokenizers: str | None) -> bytes:
    """A tokenizer file from the folder ``tokenizers``, by default the one named in TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class ByteEncoder:
    """byte_bpe_50k: ids of whole texts.

    tiktoken gives the ids of the tokenizer file several times faster; texts
    with very long runs of white space, which it can't take, go through the
    file itself. ``special`` says whether the names of special tokens inside a
    text stand for these tokens or are plain text.
    """

    @staticmethod
    def files(tokenizers: str | None) -> tuple[bytes, bytes]:
        return read_file("byte_bpe_50k.tiktoken", tokenizers), read_file("byte_bpe_50k.json", tokenizers)

    def __init__(self, files: tuple[bytes, bytes], special: bool):
        self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, files[0].splitlines())}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=SPECIAL)
        self.file, self.special, self.slow = files[1], special, None

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= LONG_SPACE and max(map(len, SPACE.findall(text)), default=0) >= LONG_SPACE:
            if self.slow is None:
                self.slow = Tokenizer.from_buffer(self.file)
                self.slow.encode_special_tokens = not self.special
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all" if self.special else set(), disallowed_special=())

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token by id; the special one has none in plain text."""
        words = [b""] * (max(self.ranks.values()) + 1)
        for word, rank in self.ranks.items():
            words[rank] = word
        return words


class PieceEncoder:
    """piece_bpe_32k: ids of whole texts, to each of which the model adds a space in front."""

    @staticmethod
    def files(tokenizers: str | None) -> bytes:
        return read_file("piece_bpe_32k.model", tokenizers)

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.uint32)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every piece by id: its text with U+2581 as a space, or the byte that it names."""
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        return [bytes([int(byte[1], 16)]) if (byte := BYTE_PIECE.fullmatch(piece)) else piece.replace("▁", " ").encode()
                for piece in pieces]
