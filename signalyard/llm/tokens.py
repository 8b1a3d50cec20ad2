"""Encoding texts with a ``tokenizers`` file, many times faster on repeated words.

The pre-tokenizers of the byte-pair vocabularies used here never join
characters across the step from a non-space to a space, or from an ASCII letter
to a mark such as a comma. So a text can be cut there and the ids of its pieces
joined. Arrow finds the different pieces of many texts at once. Where the
tokenizer itself lowers letters and evens out spaces, a word counts as the same
piece with a capital or after a line break. Each worker process keeps the ids of
the pieces it has seen; only new pieces reach the tokenizer.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

TOGETHER = 1 << 22  # bytes of text cut at once
OTHER_SPACE = re.compile(r"[^\S \t\n\r]")
SPACES = " \t\n\r"
MARK = "\x00"
BREAK = "\n" + MARK
ID_TYPE = np.dtype("<u4")

SPACE, LETTER, STOP, UNSURE = 1, 2, 4, 8
KINDS = np.zeros(256, np.uint8)
KINDS[list(SPACES.encode())] = SPACE
KINDS[list(string.ascii_letters.encode())] = LETTER
KINDS[list(b'.,;:!?")#$%&*')] = STOP  # none that special tokens such as <|end|> are made of
KINDS[list(b"\x0b\x0c\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")] = UNSURE  # other spaces begin with one of these
EVEN_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def with_small_initials(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """A copy of UTF-8 text where A-Z after a space are lower-cased.

    A capital before a combining accent stays, since the two may join into one
    character only if small.
    """
    initial = np.flatnonzero((kinds[1:] == LETTER) & (kinds[:-1] == SPACE)) + 1
    after = data[np.minimum(initial + 1, len(data) - 1)]
    data = data.copy()
    data[initial[(after != 0xCC) & (after != 0xCD)]] |= 0x20
    return data


class Encoder:
    """Texts to token ids, as little-endian unsigned 32-bit bytes.

    ``cache_pieces`` bounds the memory for remembered pieces (about 200 bytes
    each); a full cache starts again empty.
    """

    def __init__(self, path: str, cache_pieces: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache_pieces = cache_pieces
        self.cache: dict[str, bytes] = {}
        self.break_ids = self._plain([BREAK])[0]
        self.mark_id = int(self._plain([MARK])[0][-1])
        left, right, both = self._plain([" a,", " b", f" a,{BREAK} b"])
        self.joins = np.array_equal(np.concatenate([left, self.break_ids, right]), both)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file).get("normalizer") or {}
        rules = rules.get("normalizers", [rules])
        self.lowers, self.evens = {"type": "Lowercase"} in rules, EVEN_SPACES in rules

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, ID_TYPE) for e in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, most of them joined into one text with a mark between them."""
        joined, alone = [], []
        for piece in pieces:
            simple = self.joins and piece[0] in SPACES and piece[-1] not in SPACES and MARK not in piece
            (joined if simple else alone).append(piece)
        for piece, ids in zip(alone, self._plain(alone)):
            self.cache[piece] = ids.tobytes()
        if joined:
            ids = self._plain([BREAK + BREAK.join(joined) + BREAK])[0]
            marks = np.flatnonzero(ids == self.mark_id)
            raw, lead = ids.tobytes(), len(self.break_ids) - 1
            starts = ((marks[:-1] + 1) * 4).tolist()
            ends = ((marks[1:] - lead) * 4).tolist()
            for piece, start, end in zip(joined, starts, ends, strict=True):
                self.cache[piece] = raw[start:end]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each whole text; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        begins = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(begins, begins[at] + TOGETHER, side="right")) - 1)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begins[at] : begins[end]]
            yield from self._encode_together(data, begins[at : end + 1] - begins[at])
            at = end

    def _encode_together(self, data: np.ndarray, begins: np.ndarray) -> Iterator[bytes]:
        kinds = KINDS[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((kinds[1:] == SPACE) & (kinds[:-1] != SPACE)) | ((kinds[1:] == STOP) & (kinds[:-1] == LETTER))
        cut[begins] = True
        cuts = np.flatnonzero(cut)
        plain = with_small_initials(data, kinds) if self.lowers else data
        plain = np.where(kinds == SPACE, np.uint8(32), plain) if self.evens else plain
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(plain)]).dictionary_encode()
        names = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.cache) > self.cache_pieces:
            self.cache.clear()
        known = list(map(self.cache.get, names))
        new = [i for i, ids in enumerate(known) if ids is None]
        self._learn([names[i] for i in new])
        for i in new:
            known[i] = self.cache[names[i]]
        ids = pa.array(known, pa.large_binary()).take(pieces.indices)
        raw = memoryview(ids.buffers()[2] or b"")
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, begins)].tolist()
        unsure = np.searchsorted(np.flatnonzero(kinds == UNSURE), begins)
        for i, doubt in enumerate((unsure[1:] > unsure[:-1]).tolist()):
            text = data[begins[i] : begins[i + 1]].tobytes().decode() if doubt else ""
            yield self._plain([text])[0].tobytes() if OTHER_SPACE.search(text) else bytes(raw[ends[i] : ends[i + 1]])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file, kept from task to task."""
    return Encoder(path)
