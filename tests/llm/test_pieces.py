"""Sampled SentencePiece segmentations: exact round trips, valid pieces and the right odds."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.pieces import decode, decode_texts, encode, encode_texts, load_pieces
from tillroll.llm.text import slices


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model_file):
    return load_pieces(model_file)


def _encode(texts, pieces, keys=None, temperature=1.0):
    (part,) = slices(iter([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})]))
    keys = np.arange(len(texts), dtype=np.uint64) if keys is None else keys
    return encode(part, keys, pieces, temperature)


def test_any_text_reads_back(pieces):
    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(max_size=40), st.text(alphabet=" ▁a\nthe<0x>é", max_size=40)),
                    min_size=1, max_size=6))
    def check(texts):
        ids, bounds = _encode(texts, pieces)
        data, offsets = decode(ids, bounds, pieces)
        assert [bytes(data[a:b]).decode() for a, b in zip(offsets, offsets[1:])] == [t or "" for t in texts]
    check()


def test_segmentations_come_in_proportion_to_their_weight(pieces):
    ids, bounds = _encode(["the"] * 20_000, pieces)
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:]))
    text = b"\xffthe"
    known = {bytes(pieces.data[s:s + n]): i for i, (s, n) in enumerate(zip(pieces.starts, pieces.lengths))
             if n and i not in set(pieces.byte_ids.tolist())}
    ways = {}
    for cuts in range(8):
        ends = [i + 1 for i in range(3) if cuts >> i & 1] + [4]
        parts = [text[a:b] for a, b in zip([0, *ends], ends)]
        if all(part in known for part in parts):
            way = tuple(known[part] for part in parts)
            ways[way] = np.exp(sum(pieces.weights[i] for i in way))
    assert set(drawn) <= set(ways)
    for way, weight in ways.items():
        assert drawn[way] / 20_000 == pytest.approx(weight / sum(ways.values()), abs=0.015)


def test_documents_reproduce_and_read_back(spark, sf001, model_file):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, "x"), (-2, "", "x"), (-3, "é" * 100_000, "x"), (-4, " a  b ", "x"),
                                 (None, "no id", "x")], docs.schema)
    docs = docs.union(odd)
    first = encode_texts(docs, model_file)
    again = encode_texts(docs.repartition(5), model_file)
    assert first.exceptAll(again).count() == 0
    back = decode_texts(first, model_file).withColumnRenamed("text", "back")
    assert back.count() == docs.count()
    assert docs.na.fill("").join(back, docs.doc_id.eqNullSafe(back.doc_id)).filter("text <> back").count() == 0
    assert encode_texts(docs.limit(0), model_file).count() == 0
