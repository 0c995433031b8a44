"""Byte-level BPE as a finite-state transducer, determinised as texts need it.

In byte-pair encoding, a row of tokens is the encoding of its bytes exactly when every two
neighbours are the encoding of theirs. Reading a text byte by byte, the encoding of the text so
far is therefore that of some earlier point plus one token that agrees with the token before it.
A state holds the points at which a longer token could still begin, each with its place in the tree
of tokens and the token before it. A transition gives the token that ends with its byte. Once a
single point is left, the tokens up to it can't change any more and are emitted. Transitions are
made when first met and then reused.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Pieces that are encoded separately: contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What one worker remembers. States and pairs of tokens begin anew beyond their numbers;
#: of pieces and stretches of text, twice as many stay at most, the latest used among them.
MAX_STATES = 300_000
MAX_PAIRS = 500_000
MAX_PIECES = 150_000
MAX_STRETCHES = 200_000

#: Bits that hold a token in a packed number.
TOKEN_BITS = 20
TOKEN_MASK = (1 << TOKEN_BITS) - 1

SPACES_BEFORE_SPACE = re.compile(r"\s ")
#: From a space, or the start, up to the next space that follows anything but white space.
STRETCH = re.compile(r"\s*[^ ]*(?:(?<=\s) +[^ ]*)*")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes one piece of text at a time; ``ranks`` maps each token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        # The tokens as a tree: each node's children by byte, and the token that ends there or -1.
        self._children: list[dict[int, int]] = [{}]
        self._token: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                child = self._children[node].get(byte)
                if child is None:
                    child = self._children[node][byte] = len(self._token)
                    self._children.append({})
                    self._token.append(-1)
                node = child
            self._token[node] = rank
        self._size = {rank: len(token) for token, rank in ranks.items()}
        self._agree: dict[int, bool] = {}
        self._edges: tuple[dict[int, list[tuple[int, int]]], ...] = ({}, {})
        # The rank at which two tokens merge, for every way to cut a token into two.
        self._merges = {
            ranks[token[:cut]] << TOKEN_BITS | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._reset()

    def _reset(self) -> None:
        # A state is the dictionary of its transitions: by byte, the next state and the token that ends here, or its
        # complement if a single point is left. Its points are under -1, the oldest first: a node of the tree, and
        # the token before it plus one, or 0, packed into a number.
        self._start: dict[int, tuple] = {-1: (0,)}
        self._states: dict[tuple[int, ...], dict[int, tuple]] = {(0,): self._start}

    def encode(self, piece: bytes) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        if len(self._states) > MAX_STATES:
            self._reset()
        state, out, ends = self._start, [], []
        for byte in piece:
            state, token = state.get(byte) or self._step(state, byte)
            if token < 0:
                ends.append(~token)
                out += self._settled(ends)
                ends = []
            else:
                ends.append(token)
        if ends:
            out += self._settled(ends)
        return out

    def _settled(self, ends: list[int]) -> list[int]:
        """The tokens up to here, read backwards from the token that ends last."""
        tokens, at = [], len(ends)
        while at:
            tokens.append(ends[at - 1])
            at -= self._size[tokens[-1]]
        tokens.reverse()
        return tokens

    def _step(self, state: dict[int, tuple], byte: int) -> tuple[dict[int, tuple], int]:
        live, ended, agree = [], -1, self._agree
        for point in state[-1]:
            child = self._children[point >> TOKEN_BITS].get(byte)
            if child is None:
                continue
            before = point & TOKEN_MASK
            if ended < 0:
                token = self._token[child]
                if token >= 0:
                    pair = before << TOKEN_BITS | token
                    if agree[pair] if pair in agree else self._neighbours(before, token):
                        ended = token
            if self._children[child]:
                live.append(child << TOKEN_BITS | before)
        if ended < 0:
            raise ValueError("the vocabulary lacks a single byte")
        live.append(ended + 1)
        key = tuple(live)
        reached = self._states.get(key)
        if reached is None:
            reached = self._states[key] = {-1: key}
        step = state[byte] = (reached, ended if len(live) > 1 else ~ended)
        return step

    def _neighbours(self, before: int, right: int) -> bool:
        """Whether the bytes of two tokens are encoded as these two; ``before`` is the left one plus one, or 0 for none.

        They aren't when, at some time, the part of the left token at the seam and that of the right one
        exist together and merge with each other before either merges with its other neighbour. Of equal
        ranks, the merge further left comes first.
        """
        if len(self._agree) > MAX_PAIRS:
            self._agree.clear()
        known, merges = True, self._merges
        if before:
            starts = self._edge(right, 0)
            for x, x_ends in self._edge(before - 1, 1):
                x <<= TOKEN_BITS
                for y, y_ends in starts:
                    if x | y in merges and merges[x | y] < x_ends and merges[x | y] <= y_ends:
                        known = False
        self._agree[before << TOKEN_BITS | right] = known
        return known

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stand at the start (0) or end (1) of a token while it is merged, and the rank that ends each."""
        edge = self._edges[side].get(token)
        if edge is None:
            text = self._bytes[token]
            edge = [(token, 1 << 60)]
            if len(text) > 1:
                part = self._ranks[self._halves(text)[side]]
                edge += [(part, token), *self._edge(part, side)[1:]]
            self._edges[side][token] = edge
        return edge

    def _halves(self, text: bytes) -> list[bytes]:
        """Merge the bytes of a token, the lowest rank first, until two parts are left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 2:
            _, at = min((self._ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class Utf8Stream:
    """Decode UTF-8 that arrives in chunks; a character cut by a chunk's end waits for its other bytes."""

    def __init__(self) -> None:
        self._rest = b""

    def feed(self, data: bytes) -> str:
        data = self._rest + data
        cut = len(data)
        for back in range(1, min(4, len(data) + 1)):
            byte = data[-back]
            if byte & 0xC0 != 0x80:  # the first byte of the last character
                length = 1 if byte < 0xC0 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                if length > back:
                    cut -= back
                break
        self._rest = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self._rest = self._rest, b""
        return rest.decode("utf-8", "replace")


@functools.cache
def fast_pattern() -> str:
    """:data:`SPLIT_PATTERN` for ``re``, which is several times faster: its classes are written out as ranges.

    The classes are those that ``tiktoken`` knows, as versions of Unicode differ in what is a letter.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_bytes = {bytes([b]): b for b in range(256)}

    def ranges(name: str) -> str:
        # Only characters of the class are matched and so encoded.
        probe = tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
        codes = np.frombuffer(bytes(probe.encode_ordinary(every)).decode().encode("utf-32-le"), dtype="<u4")
        runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    letter, number, space = ranges(r"\p{L}"), ranges(r"\p{N}"), ranges(r"\s")
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


class _Remembered(dict):
    """The ids of each text met before. When it is full, texts not met since it was last full are forgotten."""

    def __init__(self, encode: Callable[[str], list[int]], most: int) -> None:
        super().__init__()
        self._encode, self._most = encode, most
        self._older: dict[str, list[int]] = {}

    def __missing__(self, text: str) -> list[int]:
        if len(self) >= self._most:
            self._older = dict(self)
            self.clear()
        ids = self._older.get(text)
        if ids is None:
            ids = self._encode(text)
        self[text] = ids
        return ids


class Codec:
    """Encodes and decodes whole texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = re.compile(pattern)
        transducer = Transducer(ranks)
        self._pieces = _Remembered(lambda piece: transducer.encode(piece.encode()), MAX_PIECES)
        self._stretches = _Remembered(self._encode_stretch, MAX_STRETCHES)

    def _encode_stretch(self, stretch: str) -> list[int]:
        pieces = self._split.findall(stretch)
        if len(pieces) == 1:
            return self._pieces[pieces[0]]
        return list(itertools.chain.from_iterable(map(self._pieces.__getitem__, pieces)))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.

        A space after anything but white space begins a new piece, so texts are cut there first.
        """
        if SPACES_BEFORE_SPACE.search(text):
            stretches = STRETCH.findall(text)
        else:
            first, *others = text.split(" ")
            stretches = [first, *map(" ".__add__, others)]
        return np.fromiter(itertools.chain.from_iterable(map(self._stretches.__getitem__, stretches)), dtype="<u4")

    def decode(self, ids: np.ndarray, chunk: int = 65_536) -> Iterator[str]:
        """The text in chunks."""
        stream = Utf8Stream()
        for start in range(0, len(ids), chunk):
            yield stream.feed(b"".join(map(self._tokens.__getitem__, ids[start : start + chunk].tolist())))
        yield stream.finish()


_CODECS: dict[int, Codec] = {}


def _codec(ranks: dict[bytes, int], pattern: str) -> Codec:
    """This worker's codec for a vocabulary; only the latest is kept."""
    known = hash(frozenset(ranks.items()))
    if known not in _CODECS:
        _CODECS.clear()
        _CODECS[known] = Codec(ranks, pattern)
    return _CODECS[known]


def encode_documents(
    docs: DataFrame, vocabulary: str, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text with the vocabulary file at path ``vocabulary``, and decode it again.

    Returns per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit
    integers), ``decoded_sha256`` (of the decoded text's UTF-8 bytes) and, if ``with_ids``, ``token_ids``.
    A null text counts as empty and has no tokens. Repeated rows each have their result; other columns
    are ignored; an empty table gives an empty result.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    pattern = fast_pattern()
    fields = [("doc_id", docs.schema[id_col].dataType), ("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    if with_ids:
        fields.append(("token_ids", T.ArrayType(T.IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker runs many tasks; what it has learnt serves the next.
        codec = _codec(ranks.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                own = batch.slice(start, 500)
                counts, id_sums, text_sums, lists = [], [], [], []
                for value in own.column(1):
                    ids = codec.encode(value.as_py() or "")
                    decoded = hashlib.sha256()
                    for part in codec.decode(ids):
                        decoded.update(part.encode())
                    counts.append(len(ids))
                    id_sums.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    text_sums.append(decoded.hexdigest())
                    if with_ids:
                        lists.append(ids.astype(np.int32))
                columns = [own.column(0), pa.array(counts, pa.int64()), pa.array(id_sums, pa.string()), pa.array(text_sums, pa.string())]
                if with_ids:
                    columns.append(pa.array(lists, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])

    return docs.select(id_col, text_col).mapInArrow(run, T.StructType([T.StructField(*f) for f in fields]))
