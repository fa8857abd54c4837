"""Small document tables with the rows that jobs tend to trip over."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string, hits string, start string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: copies, near copies, nulls, empty and long texts, repeated rows, columns with clashing names."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", ". ", "\n", "  "]) for _ in range(n))

    texts = [text(rng.randint(0, 120)) for _ in range(60)]
    for base in texts[:12]:
        parts = base.split(" ")
        if len(parts) > 20:
            parts[10] = "changed"
        texts += [base, " ".join(parts), base[len(base) // 3 :] + text(20)]
    texts += [None, "", " ", "\n\n", "one", "a" * 700, "ab " * 300, text(9000), "<|endoftext|> and </s>", "A shared line here\nx", "  a SHARED line here \ny", "a shared line here"]
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[5], None, None, None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir():
    import os

    return os.environ["TOKENIZER_DIR"]


def rows_of(docs):
    """The documents as (doc_id, text) in order; a null id comes first, a null text is empty."""
    rows = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
