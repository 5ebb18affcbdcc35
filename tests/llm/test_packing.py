import random

import numpy as np
from rows import odd_documents, words

from shelfspark.llm.packing import WordEncoder, packed, plan_sequences, tokenized_pieces, tokenizer_json


def test_cached_words_give_the_tokenizer_s_ids():
    encode = WordEncoder(tokenizer_json(), cached=50)
    rng = random.Random(3)
    texts = ["".join(rng.choice("aB.,'s \n\té\u03017!<Σİ가\xa0 ") for _ in range(60)) for _ in range(500)]
    texts += ["", "<|endoftext|> a. b", "don't, it's. 12"]
    for text, ids in zip(texts, encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_places_every_piece_once_without_gaps():
    rng = random.Random(1)
    for _ in range(100):
        capacity = rng.choice([12, 30, 4096])
        counts = {rng.randint(1, capacity): rng.randint(1, 9) for _ in range(rng.randint(1, 30))}
        plan, sequences = plan_sequences(counts, capacity), {}
        for length, count in counts.items():
            for rank in range(count):
                _, first, sequence, each, offset = [r for r in plan if r[0] == length and r[1] <= rank][-1]
                nth, place = divmod(rank - first, each)
                sequences.setdefault(sequence + nth, []).append((offset + place * length, length))
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity
            assert sum(3 * length > capacity for _, length in pieces) <= 2


def test_documents_come_back_from_their_pieces(spark):
    docs = odd_documents(spark, [words(1, 900), words(2, 90), "a"])
    pieces = tokenized_pieces(docs, capacity=256)
    found = packed(pieces, capacity=256).collect()
    encode = WordEncoder(tokenizer_json())
    long = sorted((r.piece, r.start, bytes(r.ids)) for r in found if r.doc_id == 100)
    assert b"".join(x[2] for x in long) == encode([words(1, 900)])[0] + b"\1\0\0\0"
    assert [x[1] for x in long] == [256 * i for i in range(len(long))]
    assert len([r for r in found if r.doc_id == 1]) == 1 and len(found) == pieces.count()
    assert len({(r.sequence_id, r.offset) for r in found}) == len(found)
    assert packed(tokenized_pieces(docs.limit(0))).count() == 0
