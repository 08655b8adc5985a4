"""Byte-pair encoding as a streaming transducer, and decoding as a state machine that takes ids as they come.

A merge is settled once the text a little further on is known.  How far that is follows from the merge list: a merge of
(left, right) can only be prevented by an earlier merge that takes the end of `right` away, which in turn can only be
prevented by one still earlier.  The longest such chain, in characters, is the lookahead.  So a word of any length
is read through a window: tokens that end a lookahead before the window's end are final, and the next window starts behind them.

Vocabularies are tokenizer files whose split drops white space, so that texts can be cut there.  Their own normaliser
and split prepare the words.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import compress
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from cumulus.llm.words import SPACE, Words, layout, slices

#: Bytes of text that are encoded together.  Each distinct word is split and merged once for all of them.
_WINDOW = 1 << 22


def lookahead(merges: list[tuple[str, str]], end_of_word: str = "") -> int:
    """How many characters after a place decide, at most, whether a token ends there.  Parts must be made before they are used."""
    size = lambda token: len(token.removesuffix(end_of_word)) if end_of_word else len(token)
    edges: dict[str, set[str]] = {}  # what can stand at a token's right edge while it is being made
    reach: dict[str, int] = {}       # the longest chain that starts by taking a token to its right neighbour
    for left, right in merges:
        for part in (left, right):
            if size(part) > 1 and part not in edges:
                raise ValueError(f"the merge list uses {part!r} before it is made")
        rivals = edges.get(right, {right})
        reach[left] = max(reach.get(left, 0), size(right) + max(reach.get(token, 0) for token in rivals))
        made = left + right
        edges[made] = edges.get(made, {made}) | rivals
    return max(reach.values(), default=0)


class Codec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str, window: int = 4096):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.prepare = Tokenizer.from_file(path)
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.lookahead = lookahead(pairs, self.end)
        self.window = self.lookahead + max(window, max(map(len, model["vocab"])))
        self.controls = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.vocabulary = {**model["vocab"], **self.controls}
        self.cut = re.compile("|".join(map(re.escape, sorted(self.controls, key=len, reverse=True))) or r"(?!)")
        self.bytewise = (described.get("decoder") or {}).get("type") == "ByteLevel"
        # The same as arrays, to merge many short words at once: a pair of ids is one number, and the list is sorted by it.
        number = lambda token: self.vocabulary.get(token, -1)
        known = sorted((number(a) << 32 | number(b), i, number(a + b)) for (a, b), i in self.rank.items())
        self.pairs, self.places, made = (np.array(column, np.int64) for column in zip(*known))
        self.made = np.empty_like(made)
        self.made[self.places] = made
        # Where the file itself keeps a run of plain letters together, in lower case, such words need no further preparation.
        self.plain_words = [*self.split(ascii_letters)] == [ascii_letters.lower()]
        letters = [chr(n) for n in range(512)]  # the characters that stand for bytes are among these
        self.inner, self.last = np.array([[number(c) for c in letters], [number(c + self.end) for c in letters]])

    def merged(self, units: list[str]) -> list[str]:
        """Units after all merges, the earliest of the list first and each from left to right."""
        after, before = list(range(1, len(units) + 1)), list(range(-1, len(units) - 1))
        queue = [(self.rank[pair], i) for i, pair in enumerate(zip(units, units[1:])) if pair in self.rank]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            k = after[i]
            if units[i] is None or k >= len(units) or self.rank.get((units[i], units[k])) != rank:
                continue  # one of the two has been merged with another since
            units[i], units[k], after[i] = units[i] + units[k], None, after[k]
            if after[i] < len(units):
                before[after[i]] = i
            for first in (before[i], i):
                if first >= 0 and after[first] < len(units):
                    new = self.rank.get((units[first], units[after[first]]))
                    if new is not None:
                        heappush(queue, (new, first))
        return [u for u in units if u is not None]

    def tokens(self, word: str) -> Iterator[str]:
        """The tokens of a prepared word, each as soon as it is settled."""
        start = 0
        while len(word) - start > self.window:
            last = start + self.window - self.lookahead
            for token in self.merged(list(word[start:start + self.window])):
                if start + len(token) > last:
                    break
                yield token
                start += len(token)
        yield from self.merged([*word[start:-1], word[-1] + self.end])

    def merged_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short prepared words in a row, and how many each has: in each step, every word takes its earliest merge."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        token = np.where(np.diff(word, append=-1) != 0, self.last[text], self.inner[text])
        never, done = len(self.pairs), []
        while len(word):
            pair = token[:-1] << 32 | token[1:]
            found = np.minimum(np.searchsorted(self.pairs, pair), never - 1)
            place = np.append(np.where((self.pairs[found] == pair) & (word[1:] == word[:-1]), self.places[found], never), never)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            first = np.repeat(np.minimum.reduceat(place, starts), np.diff(starts, append=len(word)))
            chosen = (place == first) & (first < never)
            # Of pairs that overlap, as in three equal tokens, those count that an earlier one has left whole.
            index = np.arange(len(word))
            run = index - np.maximum.accumulate(np.where(chosen, -1, index))
            chosen &= run % 2 == 1
            token = np.where(chosen, self.made[np.minimum(place, never - 1)], token)
            gone = np.append(False, chosen[:-1])
            ended = first == never
            done.append((word[ended], token[ended]))
            left = ~(gone | ended)
            word, token = word[left], token[left]
        word, token = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *done))
        word, token = word[token >= 0], token[token >= 0]
        return token[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def parts(self, raws: list[bytes], short: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pieces of text without white space in a row, and how many each has."""
        texts = [raw.decode("utf-8", "replace") for raw in raws]
        ready = np.array([self.plain_words and t.isascii() and t.isalpha() and len(t) < short for t in texts], bool)
        mixed = np.array([not r and len(t) < short and len(t.split()) == 1 and not self.cut.search(t) for t, r in zip(texts, ready)], bool)
        joined = " ".join(compress(texts, mixed))
        joined = self.prepare.normalizer.normalize_str(joined) if self.prepare.normalizer else joined
        gaps = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
        words = self.prepare.pre_tokenizer.pre_tokenize_str(joined)
        numbers: dict[str, int] = {}
        number = lambda some: np.array([numbers.setdefault(w, len(numbers)) for w in some], np.int64)
        whole, within = number(t.lower() for t in compress(texts, ready)), number(w for w, _ in words)
        flat, counts = self.merged_together(list(numbers))
        part = np.searchsorted(gaps, np.array([at[0] for _, at in words], np.int64))
        others = [self.word(raw) for raw in compress(raws, ~(ready | mixed))]
        sizes = np.zeros(len(raws), np.int64)
        sizes[ready] = counts[whole]
        sizes[mixed] = np.bincount(part, counts[within], minlength=int(mixed.sum()))
        sizes[~(ready | mixed)] = [len(ids) for ids in others]
        ids = np.empty(sizes.sum(), np.int32)
        ids[np.repeat(ready, sizes)], ids[np.repeat(mixed, sizes)] = _taken(flat, counts, whole), _taken(flat, counts, within)
        ids[np.repeat(~(ready | mixed), sizes)] = [i for x in others for i in x]
        return ids, sizes

    def split(self, text: str, size: int = 1 << 16) -> Iterator[str]:
        """The words of a text without white space, prepared for merging, from parts of about `size` characters."""
        text = self.prepare.normalizer.normalize_str(text) if self.prepare.normalizer else text
        start, length = 0, size
        while start < len(text):
            part = text[start:start + length]
            words = self.prepare.pre_tokenizer.pre_tokenize_str(part)
            if start + length < len(text):  # what stands at the end may go on
                words = [w for w in words if w[1][1] <= length - 8]
                if not words:
                    length *= 2
                    continue
                start += words[-1][1][1]
            else:
                start = len(text)
            length = size
            yield from (w for w, _ in words)

    def word(self, raw: bytes) -> tuple[int, ...]:
        """Ids of a piece of text without white space inside."""
        text, ids, start = raw.decode("utf-8", "replace"), [], 0
        for control in [*self.cut.finditer(text), None]:
            between = text[start:control.start() if control else None]
            ids += [self.vocabulary[t] for w in self.split(between) for t in self.tokens(w) if t in self.vocabulary]
            if control:
                ids.append(self.controls[control[0]])
                start = control.end()
        return tuple(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start.  A null text has none."""
        found, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for rows, pieces in _windows(texts):
            words = Words(pieces)
            begins = np.zeros(len(words.data) + 1, bool)
            begins[words.offsets], begins[words.starts] = True, True
            bounds = np.flatnonzero(begins).astype(np.int32)
            parts = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(words.data)])
            coded = parts.dictionary_encode()
            ids, sizes = self.parts([p.strip() for p in coded.dictionary.to_pylist()])
            which = np.asarray(coded.indices)
            found.append(_taken(ids, sizes, which))
            owner = rows[np.searchsorted(words.offsets, bounds[:-1], side="right") - 1]
            np.add.at(counts, owner, sizes[which])
        return np.concatenate(found), np.append(0, np.cumsum(counts))


def _taken(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs of `values`, of the given sizes, that `which` asks for, in a row."""
    each = sizes[which]
    ends = np.cumsum(each)
    return values[np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - each), each) + np.arange(each.sum())]


def _windows(texts: pa.Array, most: int = _WINDOW) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Texts in parts of about `most` bytes, with their row numbers.  A longer text is cut before white space."""
    data, offsets = layout(texts)
    cuts, pieces = [offsets], np.ones(len(texts), np.int64)
    for row in np.flatnonzero(np.diff(offsets) > most):
        at = offsets[row] + most
        while at < offsets[row + 1]:
            blank = SPACE[data[at:min(at + most, offsets[row + 1])]]
            if blank.any():
                at += int(blank.argmax())
                cuts.append([at])
                pieces[row] += 1
            at += most
    bounds, rows = np.sort(np.concatenate(cuts)), np.repeat(np.arange(len(texts)), pieces)
    start = 0
    while start < len(rows):
        end = min(max(int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1, start + 1), len(rows))
        own = (bounds[start:end + 1] - bounds[start]).astype(np.int32)
        yield rows[start:end], pa.Array.from_buffers(pa.binary(), end - start, [None, pa.py_buffer(own), pa.py_buffer(data[bounds[start]:bounds[end]])])
        start = end


class Decoder:
    """Text from ids, in pieces: a character whose bytes are spread over several tokens waits for the last of them."""

    def __init__(self, codec: Codec):
        self.pieces, self.gap = _pieces(codec), b"" if codec.bytewise else b" "
        self.text, self.begun = codecs.getincrementaldecoder("utf-8")("replace"), False

    def feed(self, ids: list[int], last: bool = False) -> str:
        known = [*filter(None, map(self.pieces.get, ids))]
        lead = self.gap if self.begun and known else b""
        self.begun = self.begun or bool(known)
        return self.text.decode(lead + self.gap.join(known), last)


@lru_cache(maxsize=4)
def _pieces(codec: Codec) -> dict[int, bytes]:
    if not codec.bytewise:
        return {i: token.encode() for token, i in codec.vocabulary.items()}
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {}
    for n in range(0x800):  # these characters' bytes, and those of the lead bytes above them, cover all that occur
        for letter, byte in zip(split.pre_tokenize_str(chr(n))[0][0], chr(n).encode()):
            letters[letter] = byte
    for n in (*range(0x800, 0x10000, 0x1000), 0x10000, 0x40000, 0x80000, 0xC0000, 0x100000):
        if not 0xD800 <= n < 0xE000:
            letters |= dict(zip(split.pre_tokenize_str(chr(n))[0][0], chr(n).encode()))
    return {i: token.encode() if token in codec.controls or not set(token) <= set(letters) else bytes(letters[c] for c in token)
            for token, i in codec.vocabulary.items()}


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a file, read once per process."""
    return Codec(path)


def encode(df: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace the text column by `ids_col`, an array of token ids; other columns stay.

    `vocabulary` is a path that every executor can open.  Null and empty texts have an empty array.  Strings of
    control tokens inside a text are read as those tokens.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, _WINDOW):
                ids, starts = codec(vocabulary).encode(part.column(text_col))
                yield _with(part.drop_columns([text_col]), ids_col, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32())))

    return df.mapInArrow(read, _schema(df, text_col, ids_col, T.ArrayType(T.IntegerType())))


def decode(df: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text", window: int = 1 << 16) -> DataFrame:
    """Add `text_col`, the text of the ids; other columns stay.  Ids that the vocabulary lacks, and null, have no text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield _with(part, text_col, pa.array([text(ids) for ids in part.column(ids_col)], pa.string()))

    def text(ids: pa.ListScalar) -> str:
        decoder, values = Decoder(codec(vocabulary)), ids.values
        parts = range(0, len(values) if values is not None else 0, window)
        return "".join([*(decoder.feed(values.slice(at, window).to_numpy(zero_copy_only=False).tolist()) for at in parts), decoder.feed([], last=True)])

    return df.mapInArrow(read, _schema(df, text_col, text_col, T.StringType()))


def _with(part: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, name])


def _schema(df: DataFrame, gone: str, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*[f for f in df.schema if f.name != gone], T.StructField(name, kind)])
