import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for the tests: ordinary ones, copies, and odd rows, with columns whose names clash with results."""
    words = "river stone light paper winter garden music letter window summer bridge forest".split()
    line = lambda seed, n: " ".join(words[(seed * 7 + k * k + k) % len(words)] + str((seed + k) % 5) for k in range(n))
    long = line(3, 400)
    texts = [line(1, 60), line(2, 60), long, long + " end", long, None, "", " \t\n", "word", "Two words", "é" * 3000, "x " * 20000]
    rows = [(k, t, "en" if k % 2 else None, "node", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, found string, n_words int")
