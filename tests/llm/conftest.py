import os
import random

import pytest


def prose(seed: int, words: int) -> str:
    """Invented text: words of random syllables."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ba", "ri", "to", "ne", "lu", "so"], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, empty and long texts, repeated rows and columns named like results."""
    shared = prose(1, 60)
    rows = [(1, shared, 7), (2, f"{prose(2, 30)} {shared}", 7), (2, f"{prose(2, 30)} {shared}", 7), (3, None, None),
            (4, "", 7), (None, "only three words", 7), (5, " \n\t ", 7), (6, "a" * 3000, 7), (7, prose(3, 3000), 7),
            (8, shared.upper(), 7), (9, "same " * 200, 7), (10, "é日本 <|endoftext|> ok", 7)]
    return spark.createDataFrame(
        [(i, t, n, n, n) for i, t, n in rows], "doc_id long, text string, n_words long, score long, ids long")


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
