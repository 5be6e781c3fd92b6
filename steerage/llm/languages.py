"""Language identification with hyperdimensional profiles.

Each letter stands for a fixed random vector of -1 and 1.  Three letters in a row are bound by
multiplying their vectors, each rotated by its place; a text is the bundle (sum) of its trigrams,
and a language is the bundle of its training texts.  A text has the language whose vector has the
largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.words import mix
from steerage.session import table_path

_WIDTH = 1024
_CHUNK = 1 << 18  # characters worked on at once
_CELLS = 1 << 23  # texts times characters worked on at once
_GRAMS = 1 << 13  # trigrams whose vectors are held at once
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    words = np.arange(_WIDTH // 64, dtype=np.uint64)
    bits = mix((codes.astype(np.uint64)[:, None] * np.uint64(1 << 16) + words + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _trigram_vectors(vectors: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Bound vectors of trigrams, which are numbers with three digits to the base of the letters."""
    base = len(vectors)
    first, second, third = grams // base ** 2, grams // base % base, grams % base
    return (np.roll(vectors, 2, 1)[first] * np.roll(vectors, 1, 1)[second] * vectors[third]).astype(np.float32)


def _distinct(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values under ``limit``, and the place of each value among them."""
    if limit > 1 << 23:
        return np.unique(values, return_inverse=True)
    values = values.astype(np.int64)
    present = np.zeros(limit, bool)
    present[values] = True
    found = np.flatnonzero(present)
    place = np.empty(limit, np.int64)
    place[found] = np.arange(len(found))
    return found, place[values]


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts in groups of bounded size, with the number of each; long texts come in several pieces."""
    rows, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), _CHUNK):
            rows.append(i)
            parts.append(text[at:at + _CHUNK].lower())
            size += len(parts[-1])
            if size >= _CHUNK or size * len(parts) >= _CELLS:
                yield np.array(rows), parts
                rows, parts, size = [], [], 0
    if rows:
        yield np.array(rows), parts


def bundles(texts: list[str | None], groups: np.ndarray, n: int) -> np.ndarray:
    """Sums of trigram vectors for ``n`` groups; ``groups`` has the group of each text.

    Letters are taken in lower case; whatever lies between them counts as one space.  A text
    without letters adds nothing.
    """
    out = np.zeros((n, _WIDTH), np.float64)
    for rows, parts in _pieces(texts):
        lengths = np.array([len(p) + 2 for p in parts])
        codes = np.frombuffer("".join(f" {p} " for p in parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(parts)), lengths)
        codes = np.where(_letters()[codes], codes, _SPACE)
        keep = (codes != _SPACE) | np.concatenate(([True], codes[:-1] != _SPACE))
        keep[np.cumsum(lengths) - lengths] = True
        letters, codes = _distinct(codes[keep], 0x110000)
        owner = owner[keep]
        # Trigrams of one text that hold a letter: not the spaces where two texts meet.
        inside = (owner[:-2] == owner[2:]) & ((letters[codes[:-2]] != _SPACE) | (letters[codes[1:-1]] != _SPACE))
        grams = ((codes[:-2] * len(letters) + codes[1:-1]) * len(letters) + codes[2:])[inside]
        if not len(grams):
            continue
        grams, where = _distinct(grams, len(letters) ** 3)
        used, group = np.unique(groups[rows], return_inverse=True)
        counts = np.bincount(group[owner[:-2][inside]] * len(grams) + where, minlength=len(used) * len(grams))
        counts, vectors = counts.reshape(len(used), -1), _letter_vectors(letters)
        for at in range(0, len(grams), _GRAMS):
            some = slice(at, at + _GRAMS)
            out[used] += counts[:, some].astype(np.float32) @ _trigram_vectors(vectors, grams[some])
    return out


def language_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit vector of every language, bundled over all rows of ``labelled`` that name one.

    Tasks send one vector per language, and Spark adds them up, so the driver gets as many numbers
    as there are languages times the width.  Without labelled rows there are no profiles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, groups = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
            for name, v in zip(names.tolist(), bundles(batch["text"].to_pylist(), groups, len(names))):
                sums[name] = sums.get(name, 0) + v
        for name, v in sums.items():
            yield pa.record_batch({"lang": [name] * _WIDTH, "place": np.arange(_WIDTH, dtype=np.int32), "v": v})

    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sums = rows.mapInArrow(run, "lang string, place int, v double").groupBy("lang", "place").agg(F.sum("v").alias("v")).toArrow()
    out: dict[str, np.ndarray] = {}
    for lang, place, v in zip(*(sums[c].to_pylist() for c in ("lang", "place", "v"))):
        out.setdefault(lang, np.zeros(_WIDTH))[place] = v
    return {k: v / norm for k, v in sorted(out.items()) if (norm := np.linalg.norm(v))}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred`` and ``score`` (the cosine, from 0 to 1).

    Columns of these two names are replaced.  Long texts are read whole, in pieces.  Texts that are null or have no letter get ``und`` and a score of 0, and so does every text when
    there are no profiles.
    """
    names = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    langs, matrix = list(profiles), np.array(list(profiles.values())).reshape(-1, _WIDTH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = bundles(batch["text"].to_pylist(), np.arange(batch.num_rows), batch.num_rows)
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ matrix.T / np.maximum(norms, 1e-9)[:, None]
            known = (norms > 0) & bool(langs)
            best = cosines.argmax(1) if langs else np.zeros(batch.num_rows, int)
            score = np.clip(cosines.max(1), 0, 1) if langs else np.zeros(batch.num_rows)
            yield pa.record_batch({
                "_row": batch["_row"], "lang_pred": [langs[b] if k else "und" for b, k in zip(best, known)],
                "score": np.where(known, score, 0.0)})

    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names]).alias("_row"), F.col(text_col).alias("text"))
    kind = rows.schema["_row"].dataType.simpleString()
    found = rows.mapInArrow(run, f"_row {kind}, lang_pred string, score double")
    return found.select(*[F.col(f"_row.`{c}`") for c in names], "lang_pred", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the others are held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    profiles = language_profiles(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles)
