"""BPE over words, by an automaton whose paths are exactly the encodings that byte-pair merging makes.

The automaton begins with one state, in which every single symbol may follow. Each merge of ``a``
and ``b`` then adds one gadget. Whatever can be followed by ``a`` can now also be followed by the
new token ``ab``, which leads where ``b`` led. After ``a`` itself comes a new state, which allows
all that followed ``a`` so far, except ``b``. When all merges are in, a word is encoded by the one
path from the start whose labels spell it, and decoded by reading off the labels.

The new state differs from the one that it replaces by a single arc, so states are stored as such
differences and an arc is looked up along them. Arcs met once are kept in a table.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: What one worker remembers. Arcs of the automaton begin anew beyond their number; of words and
#: chunks of text, twice as many stay at most, the latest used among them.
MAX_ARCS = 1_000_000
MAX_WORDS = 200_000

#: A Latin word with or without a stop after it. It needs no rules of the vocabulary's file but lower case; İ has two letters in it.
LATIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ſ]+)([!,.:;?]*)")

#: Moves a symbol to the one that ends a word, which no text holds at that point.
WORD_END = 0xE000


class MergeAutomaton:
    """States and arcs made from merges; ``merges`` are triples of tokens ``(a, b, ab)`` in order."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        self._parts = {made: (left, right) for left, right, made in merges}
        if len(self._parts) != len(merges):
            raise ValueError("two merges make the same token")
        # State k is made by the k-th merge, counted from 1; state 0 is the start.
        self._made_at = {made: k for k, (_, _, made) in enumerate(merges, 1)}
        self._after: dict[int, int] = {}  # the state that a token leads to
        self._owner = [-1]  # by state: the token after which it was put
        self._states: dict[int, list[int]] = {}  # the states put after a token, in order
        self._first: dict[int, int] = {}  # where the token led before them
        self._cut: dict[tuple[int, int], int] = {}  # by token and next token: the state that lost this arc
        for k, (left, right, made) in enumerate(merges, 1):
            self._first[made] = self._after[made] = self._after.get(right, 0)
            self._after[left] = k
            self._owner.append(left)
            self._states.setdefault(left, []).append(k)
            self._cut[left, right] = k
        self._table: dict[tuple[int, int], int] = {}

    def arc(self, state: int, token: int) -> int:
        """The state that ``token`` leads to from ``state``, or -1 if it may not follow."""
        reached = self._table.get((state, token))
        if reached is None:
            if len(self._table) >= MAX_ARCS:
                self._table.clear()
            reached = self._table[state, token] = self._after.get(token, 0) if self._allows(state, token) else -1
        return reached

    def _allows(self, state: int, token: int) -> bool:
        while state:
            owner = self._owner[state]
            if self._cut.get((owner, token), state + 1) <= state:
                return False
            # Go back to the state that stood here when the token was made: it got the arc if it had one for the left part.
            made = self._made_at.get(token, 0)
            older = bisect.bisect_right(self._states[owner], min(made, state))
            if older:
                state, token = self._states[owner][older - 1], self._parts[token][0]
            else:
                state = self._first.get(owner, 0)
        return True


class _Remembered(dict):
    """The ids of each text met before. When it is full, texts not met since it was last full are forgotten."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self._encode = encode
        self._older: dict[str, list[int]] = {}

    def __missing__(self, text: str) -> list[int]:
        if len(self) >= MAX_WORDS:
            self._older = dict(self)
            self.clear()
        ids = self._older.get(text)
        if ids is None:
            ids = self._encode(text)
        self[text] = ids
        return ids


class WordCodec:
    """Encodes and decodes texts with the vocabulary of a ``tokenizers`` file that holds a BPE with word ends."""

    def __init__(self, content: str) -> None:
        parts = json.loads(content)
        model = parts["model"]
        self._suffix = model["end_of_word_suffix"]
        vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._automaton = MergeAutomaton([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges])
        made = {a + b for a, b in merges}
        self._children: list[dict[str, int]] = [{}]
        self._token = [-1]
        for token, number in vocabulary.items():
            spelt = self._spelt(token)
            if len(spelt) == 1 or token in made:
                node = 0
                for symbol in spelt:
                    node = self._children[node].setdefault(symbol, len(self._token))
                    if node == len(self._token):
                        self._children.append({})
                        self._token.append(-1)
                self._token[node] = number
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._special = special
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self._labels = {number: token for token, number in (vocabulary | special).items()}
        rules = Tokenizer.from_str(content)
        self._normalise, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        latin = [chr(code) for code in range(ord("À"), ord("ſ") + 1) if LATIN.fullmatch(chr(code))]
        self._bytes = {ord(letter): "".join(word for word, _ in self._split(letter)) for letter in latin}
        self._words = _Remembered(self.encode_word)
        self._chunks = _Remembered(self._encode_chunk)

    def _spelt(self, token: str) -> str:
        """A token with its word end, if any, folded into the last symbol."""
        if token.endswith(self._suffix) and len(token) > len(self._suffix):
            token = token[: -len(self._suffix)]
            return token[:-1] + chr(ord(token[-1]) + WORD_END)
        return token

    def encode(self, text: str) -> list[int]:
        """The ids of a text. Neither words nor the rules that shape them reach across a space, so texts are cut there first."""
        return list(itertools.chain.from_iterable(map(self._chunks.__getitem__, text.replace("\n", " ").split(" "))))

    def _encode_chunk(self, chunk: str) -> list[int]:
        latin = LATIN.fullmatch(chunk)
        if latin:
            word, stop = latin.groups()
            ids = self._words[word.lower().translate(self._bytes)]
            return ids + self._words[stop] if stop else ids
        ids = []
        for part in self._cut.split(chunk) if self._cut else [chunk]:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                for word, _ in self._split(self._normalise(part)):
                    ids += self._words[word]
        return ids

    def encode_word(self, word: str) -> list[int]:
        """Follow the automaton, the longest token first, and turn back where no arc goes on.

        Only one path from the start spells a given part of the word, so a place left once is never entered again.
        """
        symbols = word[:-1] + chr(ord(word[-1]) + WORD_END)
        path: list[int] = []
        before: list[tuple[int, int, list[tuple[int, int]]]] = []
        dead: set[int] = set()
        at, state, options = 0, 0, self._tokens_from(symbols, 0)
        while at < len(symbols):
            while options:
                end, token = options.pop()
                reached = -1 if end in dead else self._automaton.arc(state, token)
                if reached >= 0:
                    path.append(token)
                    before.append((at, state, options))
                    at, state, options = end, reached, self._tokens_from(symbols, end)
                    break
            else:
                if not before:
                    raise ValueError(f"the vocabulary can't spell {word!r}")
                dead.add(at)
                at, state, options = before.pop()
                path.pop()
        return path

    def _tokens_from(self, symbols: str, at: int) -> list[tuple[int, int]]:
        """The tokens that stand at a place, as (end, token), the longest last."""
        found, node = [], 0
        for end in range(at, len(symbols)):
            node = self._children[node].get(symbols[end])
            if node is None:
                break
            if self._token[node] >= 0:
                found.append((end + 1, self._token[node]))
        return found

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, with a space between each two."""
        return " ".join(map(self._labels.__getitem__, ids))


_CODECS: dict[int, WordCodec] = {}


def _codec(content: str) -> WordCodec:
    """This worker's codec for a vocabulary; only the latest is kept."""
    known = hash(content)
    if known not in _CODECS:
        _CODECS.clear()
        _CODECS[known] = WordCodec(content)
    return _CODECS[known]


def encode_documents(
    docs: DataFrame, vocabulary: str, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text with the ``tokenizers`` file at path ``vocabulary``, and decode it again.

    Returns per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids with a space between
    each two), ``decoded_sha256`` (of the decoded text in UTF-8) and, if ``with_ids``, ``token_ids``.
    Special tokens that a text spells out get their own id. A null text counts as empty and has no
    tokens. Repeated rows each have their result; other columns are ignored; an empty table gives an
    empty result.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [("doc_id", docs.schema[id_col].dataType), ("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    if with_ids:
        fields.append(("token_ids", T.ArrayType(T.IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker runs many tasks; what it has learnt serves the next.
        codec = _codec(content.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                own = batch.slice(start, 500)
                counts, id_sums, text_sums, lists = [], [], [], []
                for value in own.column(1):
                    ids = codec.encode(value.as_py() or "")
                    counts.append(len(ids))
                    id_sums.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                    text_sums.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
                    if with_ids:
                        lists.append(ids)
                columns = [own.column(0), pa.array(counts, pa.int64()), pa.array(id_sums, pa.string()), pa.array(text_sums, pa.string())]
                if with_ids:
                    columns.append(pa.array(lists, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])

    return docs.select(id_col, text_col).mapInArrow(run, T.StructType([T.StructField(*f) for f in fields]))
