import os

import pytest


@pytest.fixture(scope="session")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: NULLs in every column, empty and very long texts, repeated rows and keys, and
    columns named like those that the operations add."""
    words = "the quick brown fox jumps over lazy dogs while rain falls on green hills near old rivers".split()
    text = lambda seed, n: " ".join(words[(seed * i * i + i) % len(words)] + str(seed % 7) * (i % 3 == 0) for i in range(n))
    rows = [(i, text(i, 20 + i), "en" if i % 2 else "xx", f"s{i % 3}", 1) for i in range(40)]
    rows += [(3, rows[3][1], "en", "s0", 1)] * 2 + [(50, rows[5][1], "en", "s1", 1), (50, rows[6][1], None, None, 1)]
    rows += [(60, None, None, "s2", None), (None, "", "en", None, 1), (None, None, None, None, None), (61, "   \n\t", "en", "s1", 1)]
    rows += [(70, "word " * 30_000, "en", "s1", 1), (71, "x" * 50_000, "en", "s2", 1), (72, "12 34 !?", "en", "s0", 1)]
    return spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, "
                                 "score int, size int").repartition(3)
