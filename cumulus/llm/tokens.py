"""Byte-level BPE token ids of whole Arrow columns, encoding every distinct word of a slice once.

The vocabulary's split pattern always starts a new piece at a single space between two other
characters, so a text may be cut there and its parts encoded apart.  Prose repeats
its words, which makes encoding the distinct parts several times cheaper than encoding the texts.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from cumulus.llm.words import SPACE, layout

#: The vocabulary's one control token; its id follows those of the ranks.
CONTROL = "<|endoftext|>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def vocabulary(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and each token's length in bytes.  Read once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    control = max(ranks.values()) + 1
    lengths = np.zeros(control + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    lengths[control] = len(CONTROL)
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={CONTROL: control}), lengths


def _parts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the separately encodable parts of the texts start."""
    begins = np.zeros(len(data), bool)
    blank, wide = SPACE[data], data >= 128  # wide bytes may belong to white space beyond ASCII
    begins[1:-1] = (data[1:-1] == 32) & ~(blank[:-2] | blank[2:] | (wide[:-2] & wide[2:]))
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def _encode_distinct(parts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all parts in a row, and how many each part has."""
    encoder, lengths = vocabulary(path)
    data, offsets = layout(parts)
    first, last = data[offsets[:-1]], data[offsets[1:] - 1]
    plain = (first == 32) & (np.diff(offsets) > 1) & (last < 128) & ~SPACE[last] & ~SPACE[data[np.minimum(offsets[:-1] + 1, len(data) - 1)]]
    joined, ends = layout(parts.filter(pa.array(plain)))
    ids = encoder.encode_to_numpy(joined.tobytes().decode("utf-8", "replace"), allowed_special="all")
    counts = np.zeros(len(parts), np.int64)
    counts[plain] = np.diff(np.searchsorted(np.cumsum(lengths[ids]), ends[1:]) + 1, prepend=0)
    alone = [encoder.encode(p.decode("utf-8", "replace"), allowed_special="all") for p in parts.filter(pa.array(~plain)).to_pylist()]
    counts[~plain] = [len(x) for x in alone]
    out = np.empty(counts.sum(), np.uint32)
    of_plain = np.repeat(plain, counts)
    out[of_plain] = ids
    out[~of_plain] = [i for x in alone for i in x]
    return out, counts


def encode(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, each text closed by `end_id`, and where each text's ids start.

    The control string inside a text is read as its token.  A null text has no ids but the closing one.
    """
    data, offsets = layout(texts)
    starts = _parts(data, offsets) if len(data) else np.zeros(0, np.int64)
    bounds = np.append(starts, len(data)).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = parts.dictionary_encode()
    ids, counts = _encode_distinct(coded.dictionary, path)
    begins = np.cumsum(counts) - counts
    which = np.asarray(coded.indices)
    each = counts[which]
    ends = np.cumsum(each)
    text_starts = np.append(0, ends)[np.searchsorted(starts, offsets)] + np.arange(len(offsets))
    out = np.full(text_starts[-1], end_id, np.uint32)
    inside = np.ones(len(out), bool)
    inside[text_starts[1:] - 1] = False
    out[inside] = ids[np.repeat(begins[which] - (ends - each), each) + np.arange(len(out) - len(offsets) + 1)]
    return out, text_starts
