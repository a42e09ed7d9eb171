"""Wavelet matrix of a sequence of token ids: compressed bit-planes that answer queries in place.

Ids are ranked by how often they occur, so that the upper planes are nearly empty and compress well.
Each plane holds one bit of every id, zeros before ones on the way to the next plane. Planes are
stored in blocks, compressed where that helps, with the number of ones before each block. Reading
one id, counting an id in a range or finding its k-th occurrence opens one block a plane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"WVM1"
BLOCK_BITS = 1 << 16


def _pack(bits: np.ndarray) -> tuple[bytes, bytes]:
    """A plane's directory (end of each block, ones before it) and its blocks."""
    blocks, ends, ones, end, total = [], [], [], 0, 0
    packed = np.packbits(bits)
    for i in range(0, len(packed), BLOCK_BITS // 8):
        raw = packed[i : i + BLOCK_BITS // 8].tobytes()
        small = zlib.compress(raw, 1) if 8 * np.bitwise_count(packed[i : i + BLOCK_BITS // 8]).sum(dtype=np.int64) < BLOCK_BITS else raw
        blocks.append(small if len(small) < len(raw) else raw)
        ones.append(total)
        end += len(blocks[-1])
        ends.append(end)
        total += int(np.bitwise_count(packed[i : i + BLOCK_BITS // 8]).sum(dtype=np.int64))
    return np.array([*ends, *ones], np.uint64).tobytes(), b"".join(blocks)


def build(ids: np.ndarray) -> bytes:
    """The file content for a sequence of ids below 2 ** 32."""
    count = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    alphabet = np.flatnonzero(count)
    alphabet = alphabet[np.argsort(-count[alphabet], kind="stable")]
    rank = np.zeros(len(count), np.uint32)
    rank[alphabet] = np.arange(len(alphabet))
    left, levels = rank[ids], max(len(alphabet) - 1, 0).bit_length()
    head, body = [], []
    for level in reversed(range(levels)):
        bits = (left >> np.uint32(level) & np.uint32(1)).astype(bool)
        directory, blocks = _pack(bits)
        head.append(struct.pack("<QQ", len(ids) - int(bits.sum()), len(blocks)) + directory)
        body.append(blocks)
        left = np.concatenate([left[~bits], left[bits]])
    return b"".join([MAGIC, struct.pack("<QII", len(ids), len(alphabet), levels), alphabet.astype(np.uint32).tobytes(), *head, *body])


class WaveletMatrix:
    """Queries on the content that `build` returns."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        self.content = memoryview(content)
        self.length, n_alphabet, self.levels = struct.unpack_from("<QII", content, 4)
        self.alphabet = np.frombuffer(content, np.uint32, n_alphabet, 20)
        self.codes = {int(x): i for i, x in enumerate(self.alphabet)}
        at, blocks, self.planes = 20 + 4 * n_alphabet, -(-self.length // BLOCK_BITS), []
        for _ in range(self.levels):
            zeros, size = struct.unpack_from("<QQ", content, at)
            directory = np.frombuffer(content, np.uint64, 2 * blocks, at + 16).astype(np.int64)
            self.planes.append((zeros, size, directory[:blocks], directory[blocks:]))
            at += 16 + 16 * blocks
        self.begin = np.append(at, at + np.cumsum([p[1] for p in self.planes], dtype=np.int64))

    def __len__(self) -> int:
        return self.length

    def _block(self, level: int, block: int) -> np.ndarray:
        ends = self.planes[level][2]
        raw = self.content[self.begin[level] + (ends[block - 1] if block else 0) : self.begin[level] + ends[block]]
        plain = (min(BLOCK_BITS, self.length - block * BLOCK_BITS) + 7) // 8
        return np.frombuffer(raw if len(raw) == plain else zlib.decompress(raw), np.uint8)

    def _rank(self, level: int, place: int) -> tuple[int, int]:
        """Ones before a place, and the bit there (0 at the end)."""
        block, bit = divmod(place, BLOCK_BITS)
        if place == self.length and not bit:
            return self.length - self.planes[level][0], 0
        bits = self._block(level, block)
        part = int(bits[bit >> 3]) if bit >> 3 < len(bits) else 0
        ones = int(np.bitwise_count(bits[: bit >> 3]).sum(dtype=np.int64)) + (part >> (8 - (bit & 7))).bit_count()
        return int(self.planes[level][3][block]) + ones, part >> (7 - (bit & 7)) & 1

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.length:
            raise IndexError(place)
        code = 0
        for level, (zeros, *_) in enumerate(self.planes):
            ones, bit = self._rank(level, place)
            code, place = code << 1 | bit, zeros + ones if bit else place - ones
        return int(self.alphabet[code])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from `start` up to `end`."""
        code, end = self.codes.get(token), self.length if end is None else end
        if code is None:
            return 0
        for level, (zeros, *_) in enumerate(self.planes):
            bit = code >> (self.levels - 1 - level) & 1
            start, end = (zeros + x if bit else p - x for p, x in ((p, self._rank(level, p)[0]) for p in (start, end)))
        return end - start

    def _select(self, level: int, bit: int, k: int) -> int:
        """Place of the k-th one or zero of a plane, from 0."""
        before = self.planes[level][3]
        before = before if bit else np.arange(len(before)) * BLOCK_BITS - before
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self._block(level, block))[: self.length - block * BLOCK_BITS]
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[k - before[block]])

    def find(self, token: int, k: int) -> int:
        """Place of the k-th occurrence of an id, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        code, start = self.codes[token], 0
        for level, (zeros, *_) in enumerate(self.planes):
            ones = self._rank(level, start)[0]
            start = zeros + ones if code >> (self.levels - 1 - level) & 1 else start - ones
        place = start + k
        for level in reversed(range(self.levels)):
            bit = code >> (self.levels - 1 - level) & 1
            place = self._select(level, bit, place - self.planes[level][0] if bit else place)
        return place

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        code = np.zeros(self.length, np.uint32)
        for level in reversed(range(self.levels)):
            raw = b"".join(self._block(level, i).tobytes() for i in range(len(self.planes[level][2])))
            bits = np.unpackbits(np.frombuffer(raw, np.uint8), count=self.length).view(bool)
            above, zeros = np.empty(self.length, np.uint32), self.planes[level][0]
            above[~bits] = code[:zeros]
            above[bits] = code[zeros:] | np.uint32(1 << (self.levels - 1 - level))
            code = above
        return self.alphabet[code] if len(self.alphabet) else code
