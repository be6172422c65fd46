"""Small document tables built by the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, size long, digest string"


def invented(rng: random.Random, n: int) -> str:
    """``n`` made-up words with blanks of several kinds between them."""
    return "".join(rng.choice(("na", "To", "ri", "él", "ß", "on", "the", "x,")) + rng.choice(("", "ka", "um", "is"))
                   + rng.choice((" ", " ", " ", "\n", "  ", "\t")) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, null, empty, blank,
    one very long and one of a single repeated letter."""
    rng = random.Random(5)
    shared, base = invented(rng, 60), invented(rng, 120)
    out = [invented(rng, rng.randint(1, 200)) for _ in range(30)]
    out += [invented(rng, 30) + shared + invented(rng, 30) for _ in range(12)]
    out += [base] * 15 + [base.replace(" ", "\n"), base + "end", "new " + base, base.upper()]
    out += [None, None, "", " \n ", "one", "one", "two words", "a" * 700, "a b " * 300, "\x00\x1c odd <|endoftext|> ~ 12",
            invented(rng, 9000)]
    rng.shuffle(out)
    return [(i * 7 - 50, t) for i, t in enumerate(out)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if k % 9 == 0 else "xx", None if k % 5 == 0 else f"s{k % 4}", 0, "b", 1, "d") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
