"""Piece encoding and decoding against the sentencepiece library."""

import hashlib
import random

import pytest
import sentencepiece

from strata.llm.piece_tokens import PieceCodec, round_trip


def digest(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


@pytest.mark.parametrize("table", ["documents", "made_up"])
def test_every_text_has_the_library_ids(request, table, tokenizer_model):
    texts, frame = request.getfixturevalue(table)
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_model)
    found = {r["doc_id"]: tuple(r)[1:4] for r in round_trip(frame, tokenizer_model).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        ids = library.encode(text or "")
        assert found[i] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))), text


def test_random_texts_and_runs_of_spaces(tokenizer_model):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_model)
    with open(tokenizer_model, "rb") as file:
        codec = PieceCodec(file.read())
    draw = random.Random(3)
    texts = ["".join(draw.choices("aab  ethinr\n.,1▁é\U0001f389s<>", k=draw.randint(1, 30)))
             for _ in range(2000)]
    for text in texts + ["x" + " " * 20_001 + "y", "<s> </s> <0x0A> <unk>", "� \x00"]:
        ids = library.encode(text)
        assert codec.encode(text) == ids
        assert codec.decode(ids) == library.decode(ids)


def test_no_rows(no_documents, tokenizer_model):
    assert round_trip(no_documents, tokenizer_model).count() == 0
