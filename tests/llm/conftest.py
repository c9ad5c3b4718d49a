import pytest

#: Made up for the tests: columns whose names the operators use themselves.
CLASHING = "class string, key long, place long, size long, copies int, kept boolean, path string, source string"


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text), with columns of clashing names."""

    def build(rows):
        return spark.createDataFrame([(i, text, "c", 1, 2, 3, 4, True, "p", f"s{(i or 0) % 3}") for i, text in rows], f"doc_id long, text string, {CLASHING}")

    return build


def invented(seed: int, n: int) -> str:
    """``n`` invented words."""
    import random

    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 8))) for _ in range(n))


#: Odd texts: null, empty, white space, one word, one very long word, a very long text, characters outside ASCII.
ODD = [None, "", " \n\t ", "word", "x" * 100_000, invented(1, 60_000), "É \u00a0 日本語\u3000テキスト 😀 \x1c end", "a  b\r\n\r\nc ***"]
