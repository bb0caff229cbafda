"""Byte-level BPE by a finite-state transducer.

The merges are compiled, as texts need them, into a deterministic transducer
that reads a piece of text byte by byte and says after each byte which token
the encoding of the piece so far ends with. Read from the end, these give the tokens.

It rests on two facts about BPE: every prefix of a piece has one encoding, and a
sequence of tokens is an encoding exactly when merging any two neighbours'
bytes gives these two tokens back. A state therefore holds readings of the
last few bytes, each the token it follows and the beginning of a next token.
States and transitions are made when first reached.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from skytrace.llm.workers import map_batches

#: States kept before the transducer starts over; bounds the memory of a long-running task.
MAX_STATES = 300_000
#: Bytes at the beginning of a piece whose states are looked up at once.
HEAD = 6
#: Encoded words kept in each of two generations.
REMEMBERED_WORDS = 400_000
#: Tokens decoded at a time.
DECODE_BLOCK = 4096

NEVER = 1 << 60
BYTES = [bytes([b]) for b in range(256)]

#: White space of the split pattern. No piece goes on past a word's end.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORDS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")


def parse_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Token bytes and ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeTransducer:
    """Encodes pieces of bytes by the given ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.prefixes = {token[:k] for token in ranks for k in range(1, len(token) + 1)}
        self.edges: tuple[dict[bytes, list], dict[bytes, list]] = ({}, {})
        self._restart()

    def _restart(self) -> None:
        # A reading: (token before, bytes read since). The last one of a state ends with a token.
        self.states: dict[tuple, int] = {}
        self.readings: list[tuple] = []
        self.moves: list[dict[int, int]] = []
        self.ends: list[tuple[int, int]] = []  # rank and length of that token
        self.heads: dict[bytes, list[int]] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self._state(((b"", b""),))

    def _state(self, readings: tuple) -> int:
        number = self.states.setdefault(readings, len(self.readings))
        if number == len(self.readings):
            self.readings.append(readings)
            self.moves.append({})
            token = readings[-1][0]
            self.ends.append((self.ranks.get(token, NEVER), len(token)))
        return number

    def merged(self, piece: bytes, until: int = 1) -> list[bytes]:
        """The piece with its lowest-ranked neighbours merged until none can be,
        or `until` parts are left: the definition of BPE."""
        parts = [piece[k : k + 1] for k in range(len(piece))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, last: bool) -> list[tuple[bytes, int]]:
        """The parts that stand at the token's end (or start) while it is merged,
        each with the rank of the merge that takes it up."""
        edges = self.edges[last]
        if token not in edges:
            if len(token) == 1:
                edges[token] = [(token, NEVER)]
            else:
                below = self._edge(self.merged(token, 2)[-1 if last else 0], last)
                edges[token] = [*below[:-1], (below[-1][0], self.ranks[token]), (token, NEVER)]
        return edges[token]

    def _together(self, before: bytes, token: bytes) -> bool:
        """Whether merging the bytes of both gives just these two tokens.

        Follows the parts on both sides of the border while they grow. A merge
        across the border wins if its rank comes before those that take up its
        two parts; of equal ranks the one further left is first.
        """
        left, right = self._edge(before, True), self._edge(token, False)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, NEVER)
            if across < a_ends and across <= b_ends and across != NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _move(self, state: int, byte: int) -> int:
        """The state after `byte`."""
        after, last, step, neighbours = [], None, BYTES[byte], self.neighbours
        for before, begun in self.readings[state]:
            begun += step
            if begun not in self.prefixes:
                continue
            after.append((before, begun))
            if last is None and begun in self.ranks:  # only one reading can end here
                fits = not before or neighbours.get((before, begun))
                if fits is None:
                    fits = neighbours[before, begun] = self._together(before, begun)
                if fits:
                    last = begun
        return self._state((*after, (last, b"")))

    def _path(self, state: int, piece: bytes) -> list[int]:
        """The states after each byte of `piece`."""
        path, moves = [], self.moves
        for byte in piece:
            after = moves[state].get(byte)
            if after is None:
                after = moves[state][byte] = self._move(state, byte)
            path.append(after)
            state = after
        return path

    def encode(self, piece: bytes) -> list[int]:
        """Ranks of the piece's tokens."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.readings) > MAX_STATES:
            self._restart()
        head = piece[:HEAD]
        path = self.heads.get(head)
        if path is None:
            path = self.heads[head] = self._path(0, head)
        if len(piece) > HEAD:
            path = path + self._path(path[-1], piece[HEAD:])
        out, at, ends = [], len(path), self.ends
        while at:
            rank, length = ends[path[at - 1]]
            out.append(rank)
            at -= length
        out.reverse()
        return out


class BpeCodec:
    """Encodes texts to token ids and streams them back to text."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        import regex

        self.transducer = MergeTransducer(ranks)
        self.pieces = regex.compile(split_pattern)
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.token_bytes}
        self.recent: dict[str, list[int]] = {}
        self.older: dict[str, list[int]] = {}

    def _word(self, word: str) -> list[int]:
        ids = self.older.get(word)
        if ids is None:
            pieces = self.pieces.findall(word)
            if len(pieces) == 1:
                ids = self.transducer.encode(word.encode())
            else:  # a word with a comma is mostly known without it
                ids = [i for piece in pieces for i in self.recent.get(piece) or self._word(piece)]
        if len(self.recent) >= REMEMBERED_WORDS:
            self.older, self.recent = self.recent, {}
        self.recent[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text. Words seen lately are looked up."""
        out: list[int] = []
        for word in _WORDS.findall(text):
            ids = self.recent.get(word)
            out += self._word(word) if ids is None else ids
        return out

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of the ids, block by block.

        A character whose bytes lie in two blocks is held back until it is
        whole; bytes that are no UTF-8 become the replacement character.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for start in range(0, len(ids), DECODE_BLOCK):
            yield utf8.decode(b"".join(map(self.token_bytes.__getitem__, ids[start : start + DECODE_BLOCK])))
        yield utf8.decode(b"", True)


_CODECS: dict[tuple[int, str], BpeCodec] = {}


def _codec(ranks: dict[bytes, int], split_pattern: str) -> BpeCodec:
    """The codec of this process for a vocabulary, with what it has compiled so far."""
    key = (hash(frozenset(ranks.items())), split_pattern)
    if key not in _CODECS:
        _CODECS[key] = BpeCodec(ranks, split_pattern)
    return _CODECS[key]


def bpe_round_trip(
    docs: DataFrame, ranks: dict[bytes, int], split_pattern: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both: doc_id,
    n_tokens, ids_sha256 (of the decimal ids joined by spaces) and decoded_sha256.

    Null texts count as empty and have no tokens. Every input row gives one
    output row. Token arrays stay inside the task; use `bpe_tokens` for them.
    """
    def digest(ids: list[int], codec: BpeCodec) -> tuple:
        back = hashlib.sha256()
        for part in codec.decode(ids):
            back.update(part.encode())
        return len(ids), hashlib.sha256(" ".join(map(codec.decimals.__getitem__, ids)).encode()).hexdigest(), back.hexdigest()

    schema = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    return _encoded(docs, ranks, split_pattern, id_col, text_col, digest, schema, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_tokens(
    docs: DataFrame, ranks: dict[bytes, int], split_pattern: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id and the token ids of every text; a null text has none."""
    return _encoded(
        docs, ranks, split_pattern, id_col, text_col, lambda ids, _: (ids,), [("ids", pa.list_(pa.int32()))], "ids array<int>"
    )


def _encoded(docs, ranks, split_pattern, id_col, text_col, columns_of, fields, ddl) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, split_pattern)
        gc.disable()  # the caches hold millions of objects and no cycles; searching them for some takes a fifth of the time
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    rows = [columns_of(codec.encode(text.as_py() or ""), codec) for text in part.column(1)]
                    columns = [pa.array([row[k] for row in rows], kind) for k, (_, kind) in enumerate(fields)]
                    yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", *(name for name, _ in fields)])
        finally:
            gc.enable()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {ddl}")
