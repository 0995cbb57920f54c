"""Token ids of whole texts with a word-level BPE vocabulary, encoding each distinct word piece once.

The vocabulary parts texts at white space and between letters, digits and
punctuation, and merges never cross these places. Texts are therefore cut there with array operations,
and only pieces not seen before go through the tokenizer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

SPACE, LETTER, DIGIT, MARK, OTHER = range(5)
MOST_PIECES = 300_000
#: Texts in which composition, case or a special token can reach across a cut.
WHOLE = regex.compile(r"\p{M}|İ|[ᄀ-ᇿꥠ-꥿ힰ-퟿]|<\|")

_CLASS = np.full(256, OTHER, dtype=np.uint8)
_CLASS[33:127] = MARK
_CLASS[ord("'")] = OTHER
_CLASS[ord("a") : ord("z") + 1] = LETTER
_CLASS[ord("A") : ord("Z") + 1] = LETTER
_CLASS[ord("0") : ord("9") + 1] = DIGIT
_CLASS[[9, 10, 11, 12, 13, 32]] = SPACE


class PieceTokenizer:
    """Encodes batches of texts; keeps the ids of pieces met before, up to a fixed number."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.is_end[[number for word, number in vocabulary.items() if word.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.lengths = np.zeros(0, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        plain = [p for p in pieces if "'" not in p and (p.isascii() or max(p) < "Ā")]
        ids = np.array(self._encode([" ".join(plain)])[0], dtype=np.uint32)
        ends = np.flatnonzero(self.is_end[ids]) + 1
        if len(ends) != len(plain):
            plain, ids, ends = [], ids[:0], ends[:0]
        done = set(plain)
        rest = [p for p in pieces if p not in done]
        others = self._encode(rest)
        self.known.update(zip(plain + rest, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.concatenate([self.ids, ids, *(np.array(o, dtype=np.uint32) for o in others)])
        self.lengths = np.concatenate([self.lengths, np.diff(ends, prepend=0), np.array([len(o) for o in others], dtype=np.int64)])

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text (none null), as the tokenizer gives them without added special tokens."""
        if not len(texts):
            return []
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2].slice(int(bounds[0]), int(bounds[-1] - bounds[0])).to_pybytes().lower() if bounds[-1] else b""
        bounds = bounds - bounds[0]
        line = np.frombuffer(data + b"\n", dtype=np.uint8)
        kind = _CLASS[line]
        latin = np.flatnonzero(line == 0xC3)
        latin = latin[(line[latin + 1] != 0x97) & (line[latin + 1] != 0xB7)]
        kind[latin] = kind[latin + 1] = LETTER
        left, right = kind[:-1], kind[1:]
        start = np.ones(len(line), dtype=bool)
        start[1:] = (left == SPACE) | (left != right) & (left != OTHER) & (right != OTHER) | (right == DIGIT) & (left != OTHER)
        start[bounds[:-1]] = True
        solid = kind != SPACE
        start &= solid
        offsets = np.append(np.flatnonzero(start[solid]), np.count_nonzero(solid)).astype(np.int32)
        firsts = np.flatnonzero(start)
        pieces = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(offsets), pa.py_buffer(line[solid])).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) + len(distinct) > MOST_PIECES:
            self._forget()
        new = [p for p in distinct if p not in self.known]
        if new:
            self._learn(new)
        number = np.array([self.known[p] for p in distinct], dtype=np.int64)[pieces.indices.to_numpy()]
        length = self.lengths[number]
        ends = np.append(0, np.cumsum(length))
        begins = (np.cumsum(self.lengths) - self.lengths)[number]
        ids = self.ids[np.repeat(begins - ends[:-1], length) + np.arange(ends[-1])]
        parts = np.split(ids, ends[np.searchsorted(firsts, bounds[1:-1])])
        odd = np.flatnonzero(line >= 0xC4)
        if len(odd) or b"<|" in data:
            whole = set(np.searchsorted(bounds, odd, "right") - 1) if b"<|" not in data else range(len(texts))
            for i in whole:
                if WHOLE.search(text := texts[int(i)].as_py()):
                    parts[i] = np.array(self._encode([text])[0], dtype=np.uint32)
        return parts
