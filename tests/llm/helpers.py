"""Small document tables made up for the tests, with odd rows and clashing column names."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti", "vu", "ze") for b in ("dan", "fel", "gor", "hip", "jum", "kas", "lem", "nor", "pid", "rut")]

#: Names that the operators use inside must not matter.
COLUMNS = "doc_id long, text string, id string, n string, component string, tile string, digest string, run string, places string, keep_id string"


def words(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, *["x"] * 8) for i, t in rows], COLUMNS)


ODD = [(90, None), (91, ""), (92, " \t\n"), (93, "one"), (93, "one"), (94, "😀 ünï cödé"), (None, "no id here at all"), (95, None)]
