import os
import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """A table of documents with odd rows, as (doc_id, text) pairs and as a frame."""
    frame = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    return {row["doc_id"]: row["text"] for row in frame.select("doc_id", "text").collect()}, frame


@pytest.fixture(scope="session")
def made_up(spark):
    """Made-up texts: missing, empty, blank, repeated, without spaces, very long, in several scripts."""
    draw = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "delta", "étude", "Straße", "東京", "x1", "--", "omega."]
    long_line = "This line stands in many of the made-up documents, word for word."
    texts = [None, "", " ", "\n", "\n\n", "a", "A", "...", long_line, f" {long_line.upper()}\t", "z" * 30_000]
    for i in range(40):
        lines = [" ".join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(draw.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(draw.randint(0, len(lines)), long_line)
        texts.append("\n".join(lines))
    texts += texts[-3:] + [" ".join(draw.choices(words, k=20_000))]
    rows = {7 * i + 3: text for i, text in enumerate(texts)}
    frame = spark.createDataFrame([(i, text, None, None, None) for i, text in rows.items()], DOCS)
    return rows, frame


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer_model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")
