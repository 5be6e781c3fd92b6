"""SentencePiece models run by the tokenizers library.

The model file is read field by field; vocabulary, scores or merges, normaliser, white-space marker
and byte fallback are rebuilt for the other library, which encodes batches in several threads.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from steerage.session import table_path

_MARK = "▁"
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6  # kinds of pieces
_UNIGRAM, _BPE = 1, 2  # kinds of models


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protobuf message; fixed-width values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, data[at:at + size]
        at += size


def read_model(data: bytes) -> tuple[list[tuple[str, float, int]], dict[int, int | bytes], dict[int, int | bytes]]:
    """Pieces (text, score, kind), trainer settings and normaliser settings of a model file."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            f = dict(_fields(value))
            pieces.append((f[1].decode(), struct.unpack("<f", f.get(2, b"\0" * 4))[0], f.get(3, _NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return pieces, trainer, normaliser


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best result first."""
    known = {p: score for p, score, kind in pieces if kind == _NORMAL}
    found = [(-score, i, p[:i], p[i:]) for p, score in known.items() for i in range(1, len(p)) if p[:i] in known and p[i:] in known]
    return [(a, b) for *_, a, b in sorted(found)]


@cache
def tokenizer(data: bytes) -> Tokenizer:
    """A tokenizer that gives the same ids as the SentencePiece model in ``data``."""
    pieces, trainer, normaliser = read_model(data)
    kind, fallback = trainer.get(3, _UNIGRAM), bool(trainer.get(35, 0))
    unknown = next(i for i, p in enumerate(pieces) if p[2] == _UNKNOWN)
    if kind == _BPE:
        model = models.BPE(vocab={p: i for i, (p, _, _) in enumerate(pieces)}, merges=_merges(pieces),
                           unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
    elif kind == _UNIGRAM:
        model = models.Unigram([(p, score) for p, score, _ in pieces], unknown, fallback)
    else:
        raise ValueError(f"only unigram and BPE models can be rebuilt, not kind {kind}")
    out = Tokenizer(model)
    steps = [normalizers.Precompiled(normaliser[2])] if normaliser.get(2) else []
    if normaliser.get(4, 1):  # remove extra white space
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    prefix = bool(normaliser.get(3, 1))
    out.normalizer = normalizers.Sequence(steps + [normalizers.Prepend(_MARK)] * prefix + [normalizers.Replace(" ", _MARK)])
    out.add_tokens([AddedToken(p, normalized=True) for p, _, k in pieces if k == _USER])
    out.decoder = decoders.Sequence([decoders.Replace(_MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                    + [decoders.Strip(" ", 1, 0)] * prefix)
    return out


@cache
def _normaliser(data: bytes) -> Callable[[str], str]:
    """What the model does to a text before it looks for pieces."""
    settings = read_model(data)[2]
    characters = normalizers.Precompiled(settings[2]).normalize_str if settings.get(2) else str
    prefix, squeeze = _MARK if settings.get(3, 1) else "", settings.get(4, 1)

    def run(text: str) -> str:
        text = characters(text)
        if squeeze:
            text = re.sub(" {2,}", " ", text.strip())
        return prefix + text.replace(" ", _MARK) if text else text
    return run


@cache
def _units(data: bytes) -> tuple[Tokenizer, re.Pattern]:
    """A tokenizer for normalised text, and the units that it may encode one by one.

    If no piece reaches from one word into the next, units are words with the marks before them;
    otherwise they are whole texts.
    """
    pieces = [p for p, _, kind in read_model(data)[0] if kind in (_NORMAL, _USER)]
    bare = Tokenizer.from_str(tokenizer(data).to_str())
    bare.normalizer = normalizers.Sequence([])
    bare.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse()])
    return bare, re.compile("(?s).+" if any(_MARK in p.lstrip(_MARK) for p in pieces) else f"{_MARK}*[^{_MARK}]+|{_MARK}+")


_KNOWN = 1 << 17  # words whose ids a worker remembers
_AT_ONCE = 1 << 12  # words that the library encodes in one call; its results are large
_CHUNK = 1 << 20  # characters that a worker encodes at once, or one longer text


def encode_batch(texts: list[str], data: bytes, known: dict[str, tuple[list[int], bool]] | None = None) -> tuple[pa.ListArray, list[bool]]:
    """Ids of each text, and whether they decode to the normalised text.

    Every distinct unit is encoded and decoded once, spread over the library's threads; ``known``
    keeps what earlier batches had.
    """
    known = {} if known is None else known
    normalise, (bare, unit) = _normaliser(data), _units(data)
    found = [unit.findall(normalise(t)) if t else [] for t in texts]
    words = pa.array(chain.from_iterable(found), pa.large_string()).dictionary_encode()
    distinct = words.dictionary.to_pylist()
    if len(known) > _KNOWN:
        known.clear()
    new = [w for w in distinct if w not in known]
    for at in range(0, len(new), _AT_ONCE):
        some = new[at:at + _AT_ONCE]
        ids = [e.ids for e in bare.encode_batch_fast(some, add_special_tokens=False)]
        back = bare.decode_batch(ids, skip_special_tokens=False)
        known.update(zip(some, zip(ids, map(str.__eq__, some, back))))
    ids, same = zip(*map(known.__getitem__, distinct)) if distinct else ((), ())

    taken = pa.array(ids, pa.large_list(pa.int32())).take(words.indices)
    ends = np.cumsum([0, *map(len, found)])
    offsets = taken.offsets.to_numpy()[ends] if len(taken) else np.zeros(len(ends), np.int64)
    wrong = np.concatenate(([0], np.cumsum(~np.array(same, bool)[words.indices.to_numpy()])))
    return (pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), taken.flatten()),
            (wrong[ends[1:]] == wrong[ends[:-1]]).tolist())


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", threads: int = 2) -> DataFrame:
    """``docs`` without the text, with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` tells whether decoding the ids gives the normalised text back.  Null counts as
    empty; an empty text has no tokens.  A column of ``docs`` with the name of a new one is replaced.
    """
    made = ("token_ids", "n_tokens", "round_trip")
    names = [c for c in docs.columns if c not in (text_col, *made)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.update(RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM="true")
        known: dict[str, tuple[list[int], bool]] = {}
        for batch in batches:
            at = 0
            for size in _slices(pc.utf8_length(batch["text"]).to_pylist()):
                part = batch.slice(at, size)
                at += size
                ids, back = encode_batch([x or "" for x in part["text"].to_pylist()], model, known)
                yield pa.record_batch({"_row": part["_row"], "token_ids": ids, "n_tokens": pc.list_value_length(ids), "round_trip": back})

    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names]).alias("_row"), F.col(text_col).alias("text"))
    kind = rows.schema["_row"].dataType.simpleString()
    found = rows.mapInArrow(run, f"_row {kind}, token_ids array<int>, n_tokens int, round_trip boolean")
    return found.select(*[F.col(f"_row.`{c}`") for c in names], *made)


def _slices(lengths: list[int | None]) -> Iterator[int]:
    """Numbers of rows that make up about ``_CHUNK`` characters each."""
    rows = size = 0
    for n in lengths:
        rows, size = rows + 1, size + (n or 0)
        if size > _CHUNK:
            yield rows
            rows = size = 0
    if rows:
        yield rows


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return encode_texts(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"), model_bytes())
