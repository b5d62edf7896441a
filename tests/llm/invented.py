import random

import pytest

SCHEMA = "doc_id BIGINT, text STRING, id STRING, shard STRING, words INT"


def invented_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abdegilmnorstu") for _ in range(rng.randint(2, 9)))
            for _ in range(count)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up documents: odd ones, exact and near copies, and a passage that several share."""
    base, passage = invented_words(1, 400), invented_words(2, 70)
    near = base[:200] + ["changed"] + base[201:]
    out = {
        0: None, 1: "", 2: " \t\n\x0b ", 3: "one", 4: "one", 5: "ONE two  three",
        6: "Ünïcode çañón naïve space ß", 7: " ".join(base), 8: " ".join(base),
        9: " ".join(near), 10: " \n".join(near).upper(), 11: "same " * 130,
        12: " ".join(invented_words(3, 60) + passage + invented_words(4, 30)),
        13: " ".join(passage), 14: " ".join(passage[:49]), 15: " ".join(passage[20:] + passage),
        16: " ".join(invented_words(5, 20_000)), 17: "a" * 5_000, 18: "## | $$ %% && ** <> !!",
        19: "line one here\nline one here\n\n\nline one here \n other",
    }
    for i in range(20, 60):
        own = base[:]
        own[(i * 7) % 400] = f"edit{i}"
        out[i] = " ".join(own) if i % 3 else " ".join(invented_words(i, 90) + passage)
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The documents with extra columns whose names operators might use themselves."""
    rows = [(i, t, None, "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
