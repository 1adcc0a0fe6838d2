import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts; it has a column more, whose name clashes with one used inside."""
    def make(texts, ids=None, sources=None):
        rows = [(i, text, "en", source, 0, "x") for i, text, source in zip(
            ids or range(len(texts)), texts, sources or ["a"] * len(texts))]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, id string")
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made up: words from a small list, with copies, edited copies, shared passages, nulls and long runs."""
    import random

    rng = random.Random(7)
    names = [a + b for a in ("ba", "de", "ki", "lo", "mu", "é") for b in ("n", "r", "st", "x", "The", "#")]
    texts = [" ".join(rng.choices(names, k=rng.randint(1, 160))) for _ in range(60)]
    passage = " ".join(rng.choices(names, k=40))
    for i in range(15):
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "edited"
        texts += [" ".join(words), texts[i].replace(" ", "\n\t", 3), texts[i + 20] + " " + passage]
    return texts + [None, "", " \n ", "one", "one", "One", "a b", "word " * 3000, None,
                    "Été, naïve?! ÉTÉ e\u0301t\u00e9. «là»... a×b÷c ß-ÿ µm ªº it's 3.5 x2, (a)b;c, 中文,字 Œuvre, ĳ!"]
