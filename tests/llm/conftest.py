import random

import pytest

WORDS = "the of rain river stone paper light window garden music letter winter summer market silver bridge".split()


def prose(seed, n):
    """Made-up text of n words in sentences and lines."""
    rnd = random.Random(seed)
    words = [rnd.choice(WORDS) + rnd.choice(["", "s", "ed", "ing", "er"]) for _ in range(n)]
    return "".join(w + (".\n" if i % 17 == 16 else " ") for i, w in enumerate(words)).strip()


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for these tests: NULL, empty, blank, repeated, accented, and one very long."""
    a, b = prose(1, 120), prose(2, 90)
    return [
        None, "", " \n\t ", "word", "two words", a, a, a.upper(), a.replace("rain", "snow", 1), b, a + " " + b,
        "été naïve œuvre  " + b, "x " * 300, prose(3, 40_000), "1.2.3.4 +49 (30) 1234-5678 é@b.co a@b.co", "😀".encode("utf-16", "surrogatepass").decode("utf-16") * 9,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with ids, a repeated row and columns whose names operators might use themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", i, "extra", 7) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, n int")
