import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of public tokenizer files (from TOKENIZER_DIR)."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents: copies, near copies, repeated lines, null and empty texts, a repeated row, odd columns."""
    words = [f"w{i * 7919 % 1009}" for i in range(4000)]
    base = words[:120]
    shared = "This line stands in many of the documents."
    rows = [(i, " ".join(words[i * 90 : i * 90 + 80]) + "\n" + shared) for i in range(1, 12)]
    rows += [(100 + i, " ".join([*base[: i * 9], f"x{i}", *base[i * 9 + 1 :]])) for i in range(12)]
    rows += [(200, " ".join(base)), (201, " ".join(base).upper()), (202, None), (203, ""), (204, " \t\n"), (205, "one two"), (206, "One  two"), (207, None)]
    rows += [(None, " ".join(words[2000:2050])), (5, rows[4][1]), (208, "lorem " * 30_000)]
    table = [(i, text, "en", None if i is None else f"s{i % 4}", 0, "clash", "clash") for i, text in rows]
    return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, size string, dropped string").repartition(3)
