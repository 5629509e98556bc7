"""Token ids of whole texts, with a memory of words already encoded.

Word-level BPE drops white space and encodes each word on its own, so a text's
ids are those of its white-space-separated chunks, one after the other. Chunks
recur; a Python worker encodes each once and keeps its ids.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence
from tokenizers.pre_tokenizers import WhitespaceSplit

from gridledger.llm.buffers import process_store

#: Chunks kept by a worker before it starts afresh; bounds its memory.
MEMORY = 500_000
# Chunks of common letters, digits and signs fall apart into these pieces. Others
# (apostrophes, "<" of special tokens, rarer letters) go to the tokenizer whole.
_PIECES = re.compile(r"[A-Za-zÀ-ÖØ-öø-ħĲ-ň]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ħĲ-ň0-9!-&(-/:;=-@\[-`{-~]+")


def _byte_letters() -> list[str]:
    """The letter by which byte-level BPE writes each byte: itself if it is visible, else one above 255."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in seen else chr(next(hidden)) for b in range(256)]


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``model`` is the content of the file of a word-level BPE tokenizer: it drops
    white space between words and marks the ends of words.
    """

    def __init__(self, model: str):
        store = process_store("encoders")
        if model not in store:
            store.clear()
            whole, spelt = Tokenizer.from_str(model), Tokenizer.from_str(model)
            spelt.normalizer, spelt.pre_tokenizer = Sequence([]), WhitespaceSplit()
            mark = spelt.model.end_of_word_suffix
            ends = np.zeros(whole.get_vocab_size(), dtype=bool)
            ends[[i for token, i in whole.get_vocab().items() if token.endswith(mark)]] = True
            store[model] = (whole, spelt, ends, np.dtype("<u4" if len(ends) > 1 << 16 else "<u2"), {}, {})
        self._whole, self._spelt, self._ends, self.dtype, self._chunks, self._pieces = store[model]
        self._letters = _byte_letters()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned integers of ``dtype``."""
        if len(self._chunks) > MEMORY:
            self._chunks.clear()
            self._pieces.clear()
        known, out = self._chunks, []
        for text in texts:
            chunks = text.split()
            try:
                out.append(b"".join(map(known.__getitem__, chunks)))
            except KeyError:
                self._learn([chunk for chunk in set(chunks) if chunk not in known])
                out.append(b"".join(map(known.__getitem__, chunks)))
        return out

    def _learn(self, chunks: list[bytes]) -> None:
        parts = {}
        for chunk in chunks:
            if chunk.isalpha():  # ASCII letters only
                parts[chunk] = (chunk.lower().decode(),)
                continue
            text = chunk.decode()
            if _PLAIN.fullmatch(text):
                parts[chunk] = _PIECES.findall(text.lower())
            else:
                ids = self._whole.encode(text, add_special_tokens=False).ids
                self._chunks[chunk] = np.array(ids, dtype=self.dtype).tobytes()
        pieces = self._pieces
        new = list({piece for found in parts.values() for piece in found if piece not in pieces})
        spelt = [p if p.isascii() else "".join([self._letters[b] for b in p.encode()]) for p in new]
        ids = np.array(self._spelt.encode(" ".join(spelt), add_special_tokens=False).ids, dtype=self.dtype)
        raw, width, start = ids.tobytes(), self.dtype.itemsize, 0
        for piece, stop in zip(new, (np.flatnonzero(self._ends[ids]) + 1).tolist()):
            pieces[piece] = raw[start * width : stop * width]
            start = stop
        for chunk, found in parts.items():
            self._chunks[chunk] = b"".join([pieces[piece] for piece in found])


def tokenizer_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
