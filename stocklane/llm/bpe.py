"""Byte-pair encoding and decoding by a graph of tokens.

A node is the token read last, and an arc to a next token exists where byte-pair merging would leave
the two side by side. So exactly one path spells any string, and that path is its encoding. For a real
vocabulary all arcs would fill a table of billions of entries; each is therefore decided when a text
first asks for it, from the two merges that made its tokens. A word is read by its longest token
first, stepping back where no arc leads on. Decoding joins the tokens' labels.
"""

from __future__ import annotations

import json
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from stocklane.llm.columns import with_text_columns

#: The published split pattern of this family of vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside blocks whose letters and digits no Unicode version has changed since.
UNSETTLED = regex.compile("[^\u0000-ԯḀ-ỿ‐-‧‰-⁞ぁ-ゖ一-龥가-힣]")
ODD_SPACE = regex.compile(r"[^\S \n]|^ | $|\n | \n|  ")
#: Entries that a task keeps for repeated words before it starts anew.
CACHED_WORDS = 150_000
#: Bytes by which the tokens that may come next are looked up.
HEAD = 4
TOKENS = T.StructType([T.StructField("tokens", T.BinaryType()), T.StructField("n_tokens", T.LongType())])


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1 characters
    stand for themselves, the other bytes for the characters from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class TokenAutomaton:
    def __init__(self, labels: list[bytes], merges: list[tuple[int, int, int]], special: dict[str, int] | None = None):
        """``labels``: the bytes of each token. ``merges``: (left, right, result), in order.
        ``special``: texts that are one token wherever they occur."""
        self.labels = labels
        self.special = special or {}
        self.left, self.right, self.born = [-1] * len(labels), [-1] * len(labels), [0] * len(labels)
        self.merged: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        made = {r for _, _, r in merges}
        specials = set(self.special.values())
        self.ids = {b: t for t, b in enumerate(labels) if t not in made and t not in specials and len(b) == 1}
        for rank, (u, v, w) in enumerate(merges, start=1):
            if self.left[w] >= 0:
                raise ValueError(f"two merges make token {w}")
            # w gets arcs only if some path still reads u and then v when its turn comes
            reachable = labels[u] in self.ids and labels[v] in self.ids and self._leads(u, v, rank)
            self.merged[u, v] = rank
            self.left[w], self.right[w], self.born[w] = u, v, rank
            if reachable:
                self.ids[labels[w]] = w
        self.sizes = _Sizes(self.ids)

    @classmethod
    def from_file(cls, path: str) -> TokenAutomaton:
        """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, letters = file["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        labels = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, number in vocabulary.items():
            labels[number] = bytes(letters[c] for c in token) if token not in special else token.encode()
        for token, number in special.items():
            labels[number] = token.encode()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        return cls(labels, [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in pairs], special)

    def _leads(self, x: int, y: int, time: int) -> bool:
        """Whether an arc y left the state after x just before the merge of rank ``time``."""
        born, merged = self.born, self.merged
        leftmost = False
        while True:
            rank = merged.get((x, y), time + 1)
            if rank < time or leftmost and rank == time:
                return False
            newer_x, newer_y = born[x], born[y]
            if not newer_x and not newer_y:
                return True
            # in a run of one token its merge joins from the left, so it takes x first
            leftmost = newer_y > newer_x
            time = max(newer_x, newer_y)
            if newer_x >= newer_y:
                x = self.right[x]
            if newer_y >= newer_x:
                y = self.left[y]

    def leads(self, x: int, y: int) -> bool:
        known = self.arcs.get((x, y))
        if known is None:
            if len(self.arcs) >= 2 * CACHED_WORDS:
                self.arcs.clear()
            known = self.arcs[x, y] = self._leads(x, y, len(self.merged) + 1)
        return known

    def encode(self, word: bytes) -> tuple[int, ...]:
        """The labels of the one path that spells ``word``, longest arcs tried first.

        The path to a position is unique, so a position without a way on is never tried twice.
        """
        path: list[int] = []
        dead: set[int] = set()
        at, most, n = 0, len(word), len(word)
        ids, sizes, arcs, last = self.ids, self.sizes, self.arcs, -1
        while at < n:
            for size in sizes[word[at : at + HEAD]]:
                if size > most:
                    continue
                token = ids.get(word[at : at + size])
                if token is None or at + size in dead:
                    continue
                known = last < 0 or arcs.get((last, token))
                if known or known is None and self.leads(last, token):
                    path.append(token)
                    at, last, most = at + size, token, n
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a byte")
                dead.add(at)
                size = len(self.labels[path.pop()])
                at, most, last = at - size, size - 1, path[-1] if path else -1
        return tuple(path)

    def decode(self, tokens: np.ndarray) -> str:
        """The text of ``tokens``; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, tokens.tolist())).decode("utf-8", "replace")


class _Sizes(dict):
    """By the next bytes, HEAD of them or what is left, the sizes of the tokens that may come,
    largest first. A head that begins no token has the sizes of the one a byte shorter."""

    def __init__(self, ids: dict[bytes, int]):
        super().__init__({b"": ()})
        found: dict[bytes, set[int]] = {}
        for label in ids:
            found.setdefault(label[:HEAD], set()).add(len(label))
        for head, sizes in found.items():
            shorter = {n for n in range(1, len(head)) if head[:n] in ids}
            self[head] = (*sorted(sizes | shorter, reverse=True),)

    def __missing__(self, head: bytes) -> tuple[int, ...]:
        return self[head[:-1]]


class _Words(dict):
    """Encodings of words by text; ``before`` stands in front of each.

    Full, it becomes the older half, whose words come back when they are met again.
    """

    def __init__(self, automaton: TokenAutomaton, before: str):
        super().__init__()
        self.automaton, self.before = automaton, before
        self.older: dict[str, tuple[int, ...]] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word) or self._encode(self.before + word)
        if len(word) < 100:
            self[word] = found
        return found

    def _encode(self, word: str) -> tuple[int, ...]:
        return self.automaton.encode(word.encode())


class _Chunks(_Words):
    """Encodings of what stands between two spaces, made of those of its pieces."""

    def __init__(self, pieces: _Words, before: str):
        super().__init__(pieces.automaton, before)
        self.pieces = pieces

    def _encode(self, word: str) -> tuple[int, ...]:
        if word.isascii() and word[len(self.before) :].isalpha():  # one piece
            return self.automaton.encode(word.encode())
        return tuple(chain.from_iterable(map(self.pieces.__getitem__, split_words(word))))


def split_words(text: str) -> list[str]:
    """The pieces that are encoded each on its own.

    Texts with characters of blocks that still grow are split by the tokenizers library, as
    the installed regex module may know another Unicode version.
    """
    if not text.isascii() and UNSETTLED.search(text):
        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
    return SPLIT.findall(text)


class Encoder:
    """Encodes whole texts; keeps the encodings of words it has seen."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton
        self.pieces = _Words(automaton, "")
        self.after_space, self.plain = _Chunks(self.pieces, " "), _Chunks(self.pieces, "")
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(automaton.special, key=len, reverse=True))) + ")") if automaton.special else None

    def encode(self, text: str) -> array:
        tokens = array("I")
        parts = self.special.split(text) if self.special and any(s in text for s in self.automaton.special) else [text]
        for part in parts:
            if part in self.automaton.special:
                tokens.append(self.automaton.special[part])
            elif part and ODD_SPACE.search(part):
                tokens.extend(chain.from_iterable(map(self.pieces.__getitem__, split_words(part))))
            elif part:
                # single spaces between other characters always start a piece
                first, *rest = part.split(" ")
                tokens.extend(self.plain[first])
                tokens.extend(chain.from_iterable(map(self.after_space.__getitem__, rest)))
        return tokens


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``tokens``, the token ids of the whole text as little-endian unsigned 32-bit
    integers, and ``n_tokens``.

    ``vocabulary`` is a file that Spark's driver reads; executors get its merges by broadcast,
    whose size the vocabulary bounds. Special tokens in a text become their one id. A null or
    empty text has no tokens and an empty binary. Rows are neither dropped nor merged, and
    columns named like the results are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(TokenAutomaton.from_file(vocabulary))
    encoders: list[Encoder] = []  # each task fills its own copy, which ends with it

    def run(texts: pa.Array) -> list[pa.Array]:
        if not encoders:
            encoders.append(Encoder(shared.value))
        found = [encoders[0].encode(t.decode("utf-8", "replace")) if t else array("I") for t in texts.cast(pa.binary()).to_pylist()]
        packed = [np.asarray(x, dtype="<u4").tobytes() for x in found]
        return [pa.array(packed, pa.binary()), pa.array([len(x) for x in found], pa.int64())]

    return with_text_columns(df, text, TOKENS, run, keep)


def decode_tokens(df: DataFrame, vocabulary: str, tokens: str = "tokens", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df`` with the text that its packed ``tokens`` spell; null tokens give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(TokenAutomaton.from_file(vocabulary))

    def run(packed: pa.Array) -> list[pa.Array]:
        return [pa.array([shared.value.decode(np.frombuffer(p or b"", dtype="<u4")) for p in packed.to_pylist()], pa.string())]

    return with_text_columns(df, tokens, T.StructType([T.StructField(text, T.StringType())]), run, keep)
