"""Static range asymmetric numeral coding of token ids, vectorised over lanes.

One frequency table serves all blocks. A block's tokens are dealt over lanes,
each with a coder state of its own, and all lanes take a step at once; a frame
holds the final states and the words that the lanes gave off, in reading order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
LANES = 1024
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEADER = struct.Struct("<4sIII")
MAGIC = b"RNS1"


class FrequencyTable:
    """Frequencies of all ids, scaled to a power of two; every id has at least one."""

    def __init__(self, counts: np.ndarray):
        total = 1 << SCALE_BITS
        spare = total - len(counts)
        shares = np.floor(counts / max(1, counts.sum()) * spare).astype(np.int64) + 1
        shares[int(np.argmax(shares))] += total - shares.sum()
        self.freq = shares.astype(np.uint64)
        self.start = (np.cumsum(shares) - shares).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), shares)


def encode_frame(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """The ids as one self-contained frame with a checksum."""
    lanes = int(np.clip(len(ids) // 64, 1, LANES))
    state = np.full(lanes, _LOW, np.uint64)
    words = []
    for begin in range((len(ids) - 1) // lanes * lanes if len(ids) else -1, -1, -lanes):
        step = ids[begin : begin + lanes]
        freq, x = table.freq[step], state[: len(step)]
        full = x >= freq << np.uint64(63 - SCALE_BITS)
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        quotient = x // freq
        state[: len(step)] = (quotient << np.uint64(SCALE_BITS)) + (x - quotient * freq) + table.start[step]
    body = state.astype("<u8").tobytes() + np.concatenate([np.zeros(0, "<u4"), *words[::-1]]).tobytes()
    return _HEADER.pack(MAGIC, len(ids), lanes, zlib.crc32(body)) + body


def decode_frame(frame: bytes, table: FrequencyTable) -> np.ndarray:
    """The ids of a frame. Raises ValueError if it is damaged."""
    magic, count, lanes, checksum = _HEADER.unpack_from(frame)
    body = memoryview(frame)[_HEADER.size :]
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("damaged token frame")
    state = np.frombuffer(body[: 8 * lanes], "<u8").astype(np.uint64)
    words = np.frombuffer(body[8 * lanes :], "<u4").astype(np.uint64)
    out, at = np.empty(count, np.uint32), 0
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for begin in range(0, count, lanes):
        x = state[: min(lanes, count - begin)]
        slot = x & mask
        ids = table.symbol[slot]
        x = table.freq[ids] * (x >> np.uint64(SCALE_BITS)) + slot - table.start[ids]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[at : at + len(short)]
        at += len(short)
        state[: len(x)] = x
        out[begin : begin + len(x)] = ids
    return out
