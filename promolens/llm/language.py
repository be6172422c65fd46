"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector by rotating each letter's vector by its place and
multiplying them; a text is the sum of its three-letter vectors.  A language's
prototype is the sum of its training texts, each at unit length, and a text
gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.common import on_own_ids, read, stored, text_blocks, with_row_ids

DIMENSIONS = 512
UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


def letter_codes() -> np.ndarray:
    """Code of each code point: 0 for no letter, 1-26 for a-z, 27-63 for others."""
    if not _LETTERS:
        codes = np.zeros(0x110000, dtype=np.uint32)
        for point in range(0x110000):
            if chr(point).isalpha():
                codes[point] = point - 96 if 97 <= point <= 122 else 27 + point % 37
        _LETTERS.append(codes)
    return _LETTERS[0]


def letter_vectors(dimensions: int) -> list[np.ndarray]:
    """Vectors of the 64 codes as first, second and third letter."""
    vectors = np.random.default_rng(7).integers(0, 2, (64, dimensions)).astype(np.float32) * 2 - 1
    return [np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors]


def profiles(texts: list[str], vectors: list[np.ndarray]) -> np.ndarray:
    """The vector of each text; all zero without letters.

    Everything between letters counts as one word boundary.
    """
    codes, owner, grams = letter_codes(), [], []
    for i, text in enumerate(texts):
        code = codes[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")]
        keep = code > 0
        keep[1:] |= code[:-1] > 0
        keep[0] = True
        code = code[keep]
        if len(code) > 2:
            grams.append((code[:-2] << 12) | (code[1:-1] << 6) | code[2:])
            owner.append(np.full(len(grams[-1]), i))
    if not grams:
        return np.zeros((len(texts), vectors[0].shape[1]), dtype=np.float32)
    grams, owner = np.concatenate(grams), np.concatenate(owner)
    present = np.zeros(1 << 18, dtype=bool)
    present[grams] = True
    distinct = np.flatnonzero(present)
    number = np.cumsum(present) - 1
    counts = np.bincount(owner * len(distinct) + number[grams], minlength=len(texts) * len(distinct))
    bound = vectors[0][distinct >> 12] * vectors[1][(distinct >> 6) & 63] * vectors[2][distinct & 63]
    return counts.reshape(len(texts), -1).astype(np.float32) @ bound


def _texts(batches, start=0) -> Iterator[tuple[np.ndarray, list[str]]]:
    for block in text_blocks(batches):
        raw = block.data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(block.bounds[:-1], block.bounds[1:])]
        for i in range(0, len(texts), 256):
            yield block.ids[i:i + 256], texts[i:i + 256]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A unit vector per language from (text, lang); rows without lang are skipped.

    All rows are used.  Tasks add up their texts and Spark adds up the tasks,
    so the driver receives one vector per language.
    """
    vectors = letter_vectors(dimensions)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for langs, texts in _texts(batches):
            found = _unit(profiles(texts, vectors))
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + found[langs == lang].sum(axis=0)
        for lang, vector in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "v": pa.array([vector.tolist()], pa.list_(pa.float64()))})

    parts = labelled.where("lang IS NOT NULL").select("lang", "text").mapInArrow(sums, "lang string, v array<double>")
    rows = (parts.select("lang", F.posexplode("v")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("v")).orderBy("lang").collect())
    return {r["lang"]: _unit(np.array([[x["x"] for x in r["v"]]]))[0] for r in rows}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score.

    The score is the cosine, 0 at least.  A text that is null or has no letter
    is ``und`` with score 0; so is every text when no language was learnt.
    Equal cosines go to the first language in alphabetical order.  One row
    comes back for each row, those without a doc_id included.
    """
    return on_own_ids(docs, lambda own: _identify(own, prototypes))


def _identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    names = sorted(prototypes)
    dimensions = len(prototypes[names[0]]) if names else DIMENSIONS
    known = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(-1, dimensions)
    vectors = letter_vectors(dimensions)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _texts(batches):
            found = profiles(texts, vectors)
            lettered = found.any(axis=1) & bool(names)
            near = _unit(found) @ known.T if names else np.zeros((len(texts), 1))
            best = near.argmax(axis=1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids, "lang_pred": [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                "score": np.where(lettered, np.clip(near.max(axis=1), 0, 1), 0).astype(np.float64)})

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Documents that prototypes never learn from: a quarter by digest of doc_id."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % 4 == 2


def score_floor(found: DataFrame, labels: DataFrame, share: float = 0.999) -> float:
    """Half the score that ``share`` of the rightly identified held-out documents reach, 0 without any.

    Half, because a few documents say little about how low a score can be.
    ``found`` has doc_id, lang_pred and score, ``labels`` doc_id, held_out and lang.
    """
    right = found.join(labels.where("held_out AND lang IS NOT NULL"), "doc_id").where("lang_pred = lang")
    return (right.agg(F.percentile_approx("score", 1 - share)).first()[0] or 0.0) / 2


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose text is in a known language, with all their columns.

    Prototypes are learnt from the documents' own labels.  A text stays if it
    is not much farther from a prototype than labelled documents are that were
    not learnt from.  Without labels to learn from, every text with a letter stays.
    """
    prototypes = learn_prototypes(docs.where(~held_out()))
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = with_row_ids(docs)
    found = stored(_identify(rows.select(F.col("row_id").alias("doc_id"), "row.text"), prototypes), "languages")
    labels = rows.select(F.col("row_id").alias("doc_id"), held_out(F.col("row.doc_id")).alias("held_out"), "row.lang")
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= score_floor(found, labels)))
    return rows.join(known.select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled ones that are not held out."""
    docs = read(spark, folder, "documents")
    found = identify(docs, learn_prototypes(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
