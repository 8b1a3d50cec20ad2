"""Judging URLs by wildcard rules with a bit-parallel automaton.

All rules run at once: each owns a stretch of bits in a multiword mask, and
one shift and two masks move every rule over the next byte of a URL. Numpy
does that for a whole batch of URLs together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``.

    Both may hold globs: ``?`` is one byte and ``*`` any run of bytes, neither of them a slash.
    """

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{self.name}**", f"*.{self.name}**"]


class WildcardAutomaton:
    """Shift-And masks for several globs; ``**`` also crosses slashes.

    Each glob has a start bit and one bit per byte it must read. A wildcard
    run keeps the bit before it set while it reads.
    """

    def __init__(self, globs: Sequence[str]):
        reads: list[set[int]] = []  # by bit: the bytes that lead into it
        stays: list[set[int]] = []  # by bit: the bytes that keep it set
        first, last = [], []
        no_slash = set(range(256)) - {ord("/")}
        for glob in globs:
            first.append(len(reads))
            reads.append(set())
            stays.append(set())
            for part in glob.replace("**", "\0").encode():
                if part == 0:
                    stays[-1] = set(range(256))
                elif part == ord("*"):
                    stays[-1] = stays[-1] | no_slash
                else:
                    reads.append(no_slash if part == ord("?") else {part})
                    stays.append(set())
            last.append(len(reads) - 1)
        self.words = -(-len(reads) // 64)
        self.start = self._mask(first)
        self.final = self._mask(last)
        self.glob_of = dict(zip(last, range(len(globs))))
        self.step = np.stack([self._mask([i for i, r in enumerate(reads) if b in r]) for b in range(256)])
        self.stay = np.stack([self._mask([i for i, s in enumerate(stays) if b in s]) for b in range(256)])

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << bit % 64)
        return mask

    def first_match(self, texts: Sequence[bytes]) -> np.ndarray:
        """For each text the number of the first glob that fits all of it, or -1."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        at = (np.cumsum(lengths) - lengths)[order]
        sizes = lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        for k in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(-sizes, -k))  # texts longer than k come first
            byte, now = data[at[:live] + k], state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        hits = state & self.final
        found = np.full(len(texts), -1, np.int64)
        some = np.flatnonzero(hits.any(axis=1))
        word = (hits[some] != 0).argmax(axis=1)
        lowest = hits[some, word]
        lowest &= ~lowest + np.uint64(1)
        bits = word * 64 + np.bitwise_count(lowest - np.uint64(1))
        found[order[some]] = [self.glob_of[b] for b in bits.tolist()]
        return found


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path after the first ``://``; both empty without one."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW) -> DataFrame:
    """Verdict for every ``page_id, url``: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides, the earlier one on a tie; where none
    fits, ``rule`` is null and ``default`` holds. Null urls have no host.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = WildcardAutomaton([g for r in ranked for g in r.globs()]) if ranked else None
    schema = pa.schema([(n, pa.string()) for n in ("host", "path", "rule", "verdict")])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            urls = [(h + p).encode() for h, p in zip(hosts, paths)]
            found = automaton.first_match(urls).tolist() if automaton else [-1] * len(urls)
            rule = [ranked[i // 2] if i >= 0 else None for i in found]
            columns = [
                pa.array([r and r.name for r in rule], pa.string()),
                pa.array([r.verdict if r else default for r in rule], pa.string()),
            ]
            names = ["page_id", *schema.names]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=names)

    host, path = url_host_and_path(F.col("url"))
    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judged, f"page_id {key}, host string, path string, rule string, verdict string"
    )
