"""Small texts for the operators, odd ones among them."""

import random

# Made-up words; every test text is put together from them.
WORDS = "stone river lamp cloud paper garden silver window bridge corn engine letter orange salt".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(50)) for _ in range(n))


def odd_texts() -> list[str | None]:
    """No text, empty, blank, one word, repeated, other scripts, marks only, and a very long one."""
    return [None, "", " \n\t ", "word", "word", "ÉTÉ été Kİ", "!!! ??? ...", prose(1, 30_000)]


def documents(spark, texts, **more):
    """Documents with ids from 0 and columns whose names the operators use themselves."""
    rows = [(i, t, "mine", 1.5, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    names = "".join(f", {c} string" for c in more)
    return spark.createDataFrame(rows, f"doc_id bigint, text string, labels string, score double{names}")
