import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, kept string"


def words(rng, count, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(count))


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: copies, near copies, nulls, empty, odd and very long ones."""
    rng = random.Random(5)
    plain = [words(rng, rng.choice([1, 3, 9, 10, 40, 200])) for _ in range(60)]
    near = []
    for base in [words(rng, 300).split() for _ in range(3)]:
        for _ in range(13):
            base[rng.randrange(300)] = "xx"
            near.append(" ".join(base))
    odd = [None, None, "", " \t\n", "\x0b\x0c", "!!! ...", "ÄÖ ÉÉ ß ſ Straße", "a b   c", "42 42", "\U0001f600 \U0001f600 x"]
    copies = [plain[0].upper(), plain[0] + "  ", plain[0].replace(" ", "\n"), *[plain[3]] * 30, plain[3] + "\t\t"]
    return plain + near + odd + copies + [words(rng, 30_000)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents whose ids repeat or are null here and there, with columns named like results."""
    ids = [None if i % 37 == 36 else i // 2 * 2 if i % 29 == 1 else i for i in range(len(texts))]
    sources = [None if i % 11 == 5 else "big" if i % 3 else f"s{i % 7}" for i in range(len(texts))]
    rows = [(ids[i], text, "en" if i % 5 else None, sources[i], "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(5, "text").cache()


@pytest.fixture(scope="session")
def rows(docs):
    return [row.asDict() for row in docs.collect()]


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
