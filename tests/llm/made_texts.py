"""Made-up documents with copies, edits, shared passages and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, grp string, token string, row int, score string, part string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeéßxyz", k=rng.randint(1, 7))) for _ in range(n)]


def texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    passage = words(rng, 90)
    out: list[str | None] = [None, "", "  \n\t ", "one", "One", "one two three four", "ONE two  three\nfour", "x " * 900, "y" * 2000, "a, b. C!  d\n\ne "]
    for _ in range(12):
        base = words(rng, rng.randint(5, 400))
        out += [" ".join(base)] * rng.randint(1, 3)
        for _ in range(rng.randint(0, 6)):
            edited = list(base)
            for _ in range(rng.randint(1, max(1, len(base) // 40))):
                edited[rng.randrange(len(edited))] = "edit" + str(rng.random())[2:6]
            out.append(" ".join(edited))
        out.append(" ".join(words(rng, rng.randint(1, 60)) + passage + words(rng, 30)))
    out.append(" ".join(words(rng, 30_000)))
    return out


def documents(spark: SparkSession, held: list[str | None]) -> DataFrame:
    """The texts with columns whose names the operators use themselves."""
    rows = [(3 * i + 1, t, ("en", "de", None)[i % 3], None if i % 7 == 0 else f"s{i % 4}", len(t or ""), "g", "t", 1, "s", "p") for i, t in enumerate(held)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
