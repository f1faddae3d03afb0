"""Token groups against an alignment of whole texts, on made-up documents."""

import os
import random

import pytest

from tracerlake.llm import token_alignment
from tracerlake.llm.bpe import byte_letters

VOCABULARIES = os.environ["TOKENIZER_DIR"]
FILES = (os.path.join(VOCABULARIES, "byte_bpe_50k.json"), os.path.join(VOCABULARIES, "piece_bpe_32k.model"))


def random_texts():
    rng = random.Random(7)
    parts = [*"ab  cdE'st19.,<>|\n\t\r\x00\x1c\x85é日本🎉▁‍'s", "<s>", "<|endoftext|>", "  ", "<0x41>", " the", " word"]
    return [None, "", " ", "the the the", "x" * 30_000, "日本" * 5_000] + [
        "".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(600)]


def whole_text_groups(aligner, text):
    """Encode the whole text at once and cut where both vocabularies end a token."""
    if not text:
        return []
    letters = {c: b for b, c in byte_letters().items()}
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    spelled = [[bytes(map(letters.__getitem__, aligner.a.id_to_token(i))) for i in a], []]
    for i in b:
        piece = aligner.b.id_to_piece(i)
        spelled[1].append(bytes([int(piece[3:5], 16)]) if aligner.b.is_byte(i) else piece.replace("▁", " ").encode())
    if any(b"".join(tokens) != (" " + text).encode() for tokens in spelled):
        return []
    groups, sides = [], [[], []]
    at, taken = [0, 0], [0, 0]
    while sum(taken) < len(a) + len(b):
        side = 0 if at[0] <= at[1] else 1
        sides[side].append((a, b)[side][taken[side]])
        at[side] += len(spelled[side][taken[side]])
        taken[side] += 1
        if at[0] == at[1]:
            groups.append(tuple(sides))
            sides = [[], []]
    return groups


@pytest.fixture(scope="module")
def texts():
    return random_texts()


def test_long_groups_give_the_same_links(texts, monkeypatch):
    usual = list(token_alignment.Aligner(*FILES).align([t or "" for t in texts]))
    monkeypatch.setattr(token_alignment, "PAIRS_PER_TOKEN", 0)
    for a, b in zip(usual, token_alignment.Aligner(*FILES).align([t or "" for t in texts])):
        assert a[:4] == b[:4] and dict(zip(a[4], a[5])) == dict(zip(b[4], b[5]))
