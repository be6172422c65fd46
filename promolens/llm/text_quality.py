"""A small classifier of text quality, learnt from labelled documents.

Text is described by a few shares that need no vocabulary, so what is learnt
from documents holds for other text as well, such as that of web pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000  # labelled documents that are learnt from


def traits(text: Column) -> Column:
    """Shares that tell prose from junk: words that end in several symbols, capital
    letters, symbols and digits, and the length of a word in tenths of 20."""
    words = F.greatest(F.regexp_count(text, F.lit(r"[^\s]+")), F.lit(1))
    size = F.greatest(F.length(text), F.lit(1))
    counts = (F.regexp_count(text, F.lit(r"[^\s\p{L}\p{N}]{2,}(?=\s|$)")) / words, F.regexp_count(text, F.lit(r"\p{Lu}")) / size,
              F.regexp_count(text, F.lit(r"[^\s\p{L}]")) / size, F.least(size / words / 20, F.lit(1.0)))
    return F.array(*[c.cast("double") for c in counts])


def learn_junk(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> list[float]:
    """Weights of the traits, then a constant, by logistic regression; empty
    unless there are labelled texts of both kinds.

    ``labels`` has doc_id and quality (0 is junk).  Of the labelled documents,
    the ``most`` with the smallest doc_ids are learnt from, so that no more
    than their part of the texts is read.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    last = usable.orderBy("doc_id").limit(most).agg(F.max("doc_id")).first()[0]
    if last is None:
        return []
    known = docs.where((F.col("doc_id") <= last) & F.col("text").isNotNull()).select("doc_id", "text").join(usable, "doc_id")
    rows = known.select(array_to_vector(traits(F.col("text"))).alias("features"), (F.col("quality") == 0).cast("double").alias("label"))
    rows = rows.cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return []
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows)
    finally:
        rows.unpersist()
    return [*model.coefficients.tolist(), model.intercept]


def is_junk(text: Column, weights: Sequence[float]) -> Column:
    """Whether junk is the likelier; false when nothing was learnt."""
    if not weights:
        return F.lit(False)
    found = traits(text)
    return sum((F.get(found, F.lit(k)) * w for k, w in enumerate(weights[:-1])), F.lit(weights[-1])) > 0
