"""Byte-level byte-pair vocabularies, read from a file of the ``tokenizers`` library.

Such a vocabulary starts from the 256 bytes and lists pairs of tokens in the order
in which they may be merged. Its special tokens are found in a text before
anything else; what lies between them is cut into words, which are merged apart.
"""

from __future__ import annotations

import json

# How the vocabulary cuts text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte in the file: its own where that is
    visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(spare)) for byte in range(256)]


class Vocabulary:
    """The parts of a vocabulary file. Raises ``ValueError`` for one of another kind."""

    def __init__(self, content: str):
        file = json.loads(content)
        model, cutting = file["model"], file["pre_tokenizer"] or {}
        plain = cutting.get("type") == "ByteLevel" and cutting.get("use_regex", True) and not cutting["add_prefix_space"]
        if model["type"] != "BPE" or not plain or file["normalizer"]:
            raise ValueError("not a byte-level byte-pair vocabulary")
        self.ids: dict[str, int] = model["vocab"]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        #: ``(left id, right id, merged id)`` from the first merge to the last.
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}

    def byte_ids(self) -> list[int]:
        return [self.ids[character] for character in byte_characters()]

    def token_bytes(self) -> dict[bytes, int]:
        """Every ordinary token as the bytes it stands for, with its id."""
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        return {bytes(map(byte_of.__getitem__, token)): i for token, i in self.ids.items() if token not in self.special}
