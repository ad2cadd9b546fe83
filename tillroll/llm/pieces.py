"""SentencePiece encoding with sampled segmentations, and lossless decoding.

A word can be cut into pieces in many ways. All cuts form a lattice; one pass
forward adds up the weights of all ways to reach each position, and one pass
backward draws a way in proportion to its weight. The draws depend only on the row
key and the position, so a rerun gives the same pieces. The model's pieces are
ranked, and a piece weighs as much as the inverse of its rank. Words are
cut at spaces, so pieces of several spaces are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.text import Texts, hash_spans, mix, slices

# Inside this module a space and the end of a word are bytes that UTF-8 never
# uses, so the model's mark for a space cannot be mistaken for the same character in a text.
SPACE, STOP = 0xFF, 0xFE
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """A vocabulary: the bytes of each piece, and for every length the prefixes that lead to one."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    prefixes: list[tuple[np.ndarray, np.ndarray]]


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model that has a piece for every byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    byte_ids = np.zeros(256, np.int64)
    texts, known = [], {}
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
            texts.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", "\0").encode().replace(b"\0", bytes([SPACE])))
            known[texts[-1]] = i
    if not byte_ids.any():
        raise ValueError("the model has no byte pieces, so it cannot encode every text")
    ranks = np.array([-model.get_score(i) for i in range(size)])
    weights = np.full(size, -np.log(size))
    ranked = list(known.values())
    weights[ranked] = -np.log(ranks[ranked] - ranks[ranked].min() + 2)
    levels: list[dict[int, int]] = [{} for _ in range(max(map(len, known)))]
    for text, i in known.items():
        value = 0
        for depth, byte in enumerate(text):
            value = (value * int(_STEP) + byte + 1) % 2 ** 64
            levels[depth].setdefault(value, -1)
        levels[len(text) - 1][value] = i
    prefixes = []
    for level in levels:
        keys = np.array(sorted(level), np.uint64)
        prefixes.append((keys, np.array([level[int(key)] for key in keys])))
    lengths = np.array([len(t) for t in texts])
    return Pieces(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths, weights, byte_ids,
                  prefixes)


def _lattice(data: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and piece of every match in ``data``; each word ends with a STOP."""
    places = np.flatnonzero(((data & 0xC0) != 0x80) & (data != STOP))
    firsts, values = places, np.zeros(len(places), np.uint64)
    found = []
    for depth, (keys, ids) in enumerate(pieces.prefixes):
        values = values * _STEP + data[places + depth] + np.uint64(1)
        at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
        open_ones = keys[at] == values
        places, values, at = places[open_ones], values[open_ones], at[open_ones]
        whole = ids[at] >= 0
        found.append((places[whole], places[whole] + depth + 1, ids[at][whole]))
        if not len(places):
            break
    starts, ends, ids = (np.concatenate(column) for column in zip(*found))
    # A character without a piece of its own is spelt in bytes.
    lead = data[firsts]
    size = np.where(lead < 0xC0, 1, np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4)))
    size[lead == SPACE] = 1
    width = np.zeros(len(data), np.int64)
    width[firsts] = size
    alone = np.zeros(len(data), bool)
    alone[starts[ends - starts == width[starts]]] = True
    spelt = firsts[~alone[firsts]]
    counts = width[spelt]
    spelt = np.repeat(spelt, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return (np.concatenate([starts, spelt]), np.concatenate([ends, spelt + 1]),
            np.concatenate([ids, pieces.byte_ids[data[spelt]]]))


def _draw(keys: np.ndarray) -> np.ndarray:
    """Even numbers from 0 to 1 for the keys."""
    return (mix(keys) >> np.uint64(11)).astype(float) / 2 ** 53


def encode(texts: Texts, keys: np.ndarray, pieces: Pieces, temperature: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and how many come before each text's end."""
    lengths = np.diff(texts.offsets)
    full = (lengths > 0).astype(np.int64)
    # Every text starts with a space of its own, as the model expects.
    offsets = np.concatenate([[0], np.cumsum(lengths + full)])
    data = np.full(offsets[-1], SPACE, np.uint8)
    owner = np.repeat(np.arange(len(texts)), lengths)
    data[np.arange(len(texts.data)) + np.cumsum(full)[owner]] = np.where(texts.data == 0x20, SPACE, texts.data)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)

    word_starts = np.flatnonzero(data == SPACE)
    word_ends = np.append(word_starts[1:], len(data))
    _, chosen, word = np.unique(hash_spans(data, word_starts, word_ends), return_index=True, return_inverse=True)
    sizes = (word_ends - word_starts)[chosen]
    slots = np.cumsum(sizes + 1) - sizes - 1
    distinct = np.full(int((sizes + 1).sum()), STOP, np.uint8)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    distinct[inside + np.repeat(slots, sizes)] = data[inside + np.repeat(word_starts[chosen], sizes)]

    starts, ends, ids = _lattice(distinct, pieces)
    base = np.repeat(slots, sizes + 1)
    order = np.argsort((ends - base[starts]) * len(distinct) + ends, kind="stable")
    starts, ends, ids = starts[order], ends[order], ids[order]
    reach = np.zeros(len(distinct))
    groups = np.flatnonzero(np.diff(ends, prepend=-1))
    counts = np.diff(groups, append=len(ends))
    depth = ends[groups] - base[starts[groups]]
    share = pieces.weights[ids] / temperature
    # Ends at the same distance from their word's start depend only on nearer ones.
    levels = np.append(np.flatnonzero(np.diff(depth, prepend=-1)), len(groups))
    for first, last in zip(levels[:-1], levels[1:]):
        a, b = groups[first], groups[last - 1] + counts[last - 1]
        share[a:b] += reach[starts[a:b]]
        reach[ends[groups[first:last]]] = np.logaddexp.reduceat(share[a:b], groups[first:last] - a)
    # Whole numbers add up exactly, so a draw does not depend on the words around.
    share = np.cumsum((np.exp(share - reach[ends]) * 2 ** 32).astype(np.int64) + 1)
    group_at = np.zeros(len(distinct), np.int64)
    group_at[ends[groups]] = np.arange(len(groups))

    piece_at = np.full(len(data) + 1, -1, np.int64)
    text_of = np.searchsorted(offsets, word_starts, "right") - 1
    key, shift = keys[text_of], word_starts - slots[word]
    local = offsets[text_of]
    at, bottom = slots[word] + sizes[word], slots[word]
    while len(at):
        group = group_at[at]
        first = groups[group]
        last = first + counts[group] - 1
        low = np.where(first > 0, share[first - 1], 0)
        place = at + shift
        drawn = low + _draw(key + (place - local).astype(np.uint64) * _STEP) * (share[last] - low)
        edge = np.clip(np.searchsorted(share, drawn, "right"), first, last)
        piece_at[place] = ids[edge]
        at = starts[edge]
        on = at > bottom
        at, bottom, key, shift, local = at[on], bottom[on], key[on], shift[on], local[on]
    used = piece_at >= 0
    return piece_at[used], np.concatenate([[0], np.cumsum(used)])[offsets + 1] * (offsets > 0)


def decode(ids: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and their offsets."""
    sizes = pieces.lengths[ids]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    data = pieces.data[place + np.repeat(pieces.starts[ids], sizes)]
    offsets = np.concatenate([[0], np.cumsum(sizes)])[bounds]
    own = np.ones(len(data), bool)
    own[offsets[:-1][np.diff(offsets) > 0]] = False
    data = np.where(data == SPACE, 0x20, data).astype(np.uint8)[own]
    return data, np.concatenate([[0], np.cumsum(own)])[offsets]


def encode_texts(docs: DataFrame, model_file: str, seed: int = 0, temperature: float = 1.0) -> DataFrame:
    """doc_id and the piece ids of every text, drawn for each document by its doc_id and ``seed``.

    A lower ``temperature`` favours frequent pieces more. A null or empty text has
    no pieces. Repeated rows get the same pieces; rows without a doc_id are drawn
    like document 0. The model file is read by the caller only; tasks receive the vocabulary.
    """
    pieces = load_pieces(model_file)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            keys = mix(texts.rows.column("doc_id").fill_null(0).to_numpy().astype(np.int64).view(np.uint64)
                       + np.uint64(seed) * _STEP)
            ids, bounds = encode(texts, keys, pieces, temperature)
            yield pa.RecordBatch.from_arrays(
                [texts.rows.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the exact text of every list of piece ids; a null list gives an empty text."""
    pieces = load_pieces(model_file)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            data, offsets = decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), pieces)
            text = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text.cast(pa.large_string()).cast(pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(compute, "doc_id long, text string")
