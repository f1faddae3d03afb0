"""Token ids of whole texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from tracerlake.llm.token_ids import IdEncoder


def test_words_are_encoded_once(monkeypatch):
    """Texts made up for the test, with control strings, unusual letters and white space."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["it's a word, a word", "", " \n", "a<|endoftext|>b <|endoftext|>", "Ünï 日本 é é ́x İ ﬁ 😀", "a\x1cb\x85c 12345 unheardofword"]
    encoder, learned = IdEncoder(path), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words: (learned.extend(words), learn(words)))
    for limit in (10**6, 0):
        monkeypatch.setattr("tracerlake.llm.token_ids.REMEMBERED_CHARACTERS", limit)
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(learned) == ["a", "it's", "word", "word,"]


def test_marks_after_a_word_do_not_encode_it_again(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder, seen = Tokenizer.from_file(path), IdEncoder(path), []

    class Recorded:
        def encode(self, text, **options):
            seen.extend(text.split())
            return library.encode(text, **options)

    monkeypatch.setattr(encoder, "library", Recorded())
    text = "harbour harbour, Élan?! harbour... it's, 12. ,"
    [ids] = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(seen) == sorted(["harbour", "Élan", ",", "?!", "...", "it's,", "12."])
