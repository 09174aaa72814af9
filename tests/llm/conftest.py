"""Documents made up for these tests: near copies, repeated lines and odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    text = [rng.choice("the of and river stone light under morning walks quiet seven green house".split()) + rng.choice(["", "s", "ly", "er"]) for _ in range(words)]
    return "\n".join(" ".join(text[i : i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, prose(i, 40 + 9 * i), "en" if i % 3 else "de", f"s{i % 2}") for i in range(40)]
    rows += [(100 + i, rows[5][1].replace("river", "lake", i), "en", "s0") for i in range(6)]  # near copies
    rows += [(200, rows[7][1], None, None), (7, rows[7][1], "en", "s1"), (None, rows[7][1], "en", "s1")]
    rows += [(300, None, "en", "s0"), (301, "", "en", None), (302, " \n\t\n ", None, "s0"), (303, "one two", "en", "s0"), (304, "x" * 50_000 + " end", "en", "s1")]
    rows += [(305, prose(99, 30_000), "en", "s1")]
    return spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
