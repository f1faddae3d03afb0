"""Which neighbouring tokens exact merging leaves as they are."""

import random

from tracerlake.llm.bpe import END, default_tokenizer, encoder


def test_pairs_stand_without_merging_them_again(monkeypatch):
    words, rnd = encoder(default_tokenizer()), random.Random(1)
    last = [i for i, t in words.token.items() if i not in words.library.get_added_tokens_decoder() and len(t.removesuffix(END)) < 4]
    first = [i for i in last if not words.token[i].endswith(END)]
    pairs = [(rnd.choice(first), rnd.choice(last)) for _ in range(3000)] + [(i, i) for i in first]
    expected = [words.merge(words.symbols([words.token[a], words.token[b]])) == [words.token[a], words.token[b]] for a, b in pairs]
    assert {True, False} == set(expected)
    assert all(words.whole(i) for i in last)
    monkeypatch.setattr(words, "merge", None)
    assert [words.stands(a, b) for a, b in pairs] == expected
