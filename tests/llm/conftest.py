from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id int, text string, lang string, score double, row int, start long"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts with shared passages, exact and near copies, and odd rows."""
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return rng.choices(names, k=n)

    passage, base = prose(40), prose(120)
    rows = [" ".join(prose(rng.randint(1, 80))) for _ in range(30)]
    rows += [" ".join(prose(10) + passage + prose(rng.randint(0, 20))) for _ in range(8)]
    for _ in range(12):
        near = list(base)
        near[rng.randrange(120)] = "changed"
        rows.append(" ".join(near))
    rows += [rows[0], rows[0].replace(" ", "\n "), rows[3] + "  ", "", "  \t", None, "12 34", "x", "x", "a b c", "again " * 60, "\u0000  wide", " ".join(prose(6000)), " ".join(passage[5:30])]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(i, rows[k]) for i, k in enumerate(order)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, some named like those of results, and a row without an id."""
    rows = [(i, t, None, 0.5, 1, 7) for i, t in texts]
    return spark.createDataFrame([*rows, (None, texts[0][1], None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
