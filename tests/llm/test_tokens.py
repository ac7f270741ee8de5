"""Encoding in linear time and the alignment of two tokenizers, against the tokenizers' own libraries."""

import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from scanfleet.llm import linear_bpe, token_alignment

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    """Made-up texts: repeated letters, all kinds of white space, rare characters, names of special tokens."""
    pick = random.Random(4)
    texts = [None, "", " ", "x" * 5000, "=-" * 900 + " ", "a<|endoftext|> b <|endoftext|>", " \n\n  a  b\r\n c ", "a\x1c b\x85 c"]
    texts += ["\u0558\u088f12\u0c5ca \U000323b0", "été Ünïcode 漢字かな 😀👩\u200d👧 \x00", "a ▁ b▁c", "the the cat, the CAT's 1234 dogs"]
    texts += ["".join(chr(pick.randrange(1, 0x3000)) for _ in range(500))]
    return texts + ["".join(pick.choices("ab tha-=e'sn  \n", k=80)) for _ in range(60)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "taken") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "`doc.id` long, text string, token_ids string").coalesce(2)


def test_linear_encoding_equals_the_library_and_decodes(documents):
    library = Tokenizer.from_file(BYTES)
    encoded = linear_bpe.encode_texts(documents, BYTES, doc_id="doc.id")
    for row in linear_bpe.decode_ids(encoded, BYTES).collect():
        text = odd_texts()[row["doc.id"]] or ""
        assert row.token_ids == library.encode(text, add_special_tokens=False).ids
        assert row.decoded_text == text


def test_ids_that_form_no_characters_decode_like_the_library():
    bpe, library = linear_bpe.LinearBpe(BYTES), Tokenizer.from_file(BYTES)
    ids = np.random.default_rng(0).integers(0, 50257, 4000)
    assert bpe.decode(ids, np.array([1000, 1000, 4000])) == library.decode_batch(
        [ids[:1000].tolist(), [], ids[1000:].tolist()], skip_special_tokens=False
    )


def plain_alignments(texts):
    """Each text's groups of first and second ids, by whole texts and one token at a time."""
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    letters = linear_bpe.byte_letters()
    with open(BYTES, encoding="utf-8") as file:
        first = {i: linear_bpe.token_bytes(name, letters) for name, i in json.load(file)["model"]["vocab"].items()}
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)

    def second(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        sides = []
        for ids, token in ((library.encode(f" {text}", add_special_tokens=False).ids, first.get), (pieces.encode(text or ""), second)):
            sides.append((ids, [token(i) for i in ids]))
        whole = f" {text}".encode()
        if not text or any(b"".join(tokens) != whole for _, tokens in sides):
            yield []
            continue
        ends = [np.cumsum(list(map(len, tokens))).tolist() for _, tokens in sides]
        groups, last = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, end in zip(ids, own) if last < end <= cut] for (ids, _), own in zip(sides, ends)])
            last = cut
        yield groups


@pytest.mark.parametrize("table_pairs", [token_alignment.TABLE_PAIRS, 500])
def test_alignment_and_counts(documents, monkeypatch, table_pairs):
    monkeypatch.setattr(token_alignment, "TABLE_PAIRS", table_pairs)  # in one block, and in several
    monkeypatch.setattr(token_alignment, "FAN", 2)
    groups = list(plain_alignments(odd_texts()))
    links = [[(a, b) for first, second in own for a in first for b in second] for own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    rows = token_alignment.align_tokens(documents.repartition(3), BYTES, PIECES, doc_id="doc.id").collect()
    assert len(rows) == len(groups)
    for row in rows:
        own, pairs = groups[row["doc.id"]], links[row["doc.id"]]
        assert row.alignment == ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        assert (row.n_first, row.n_second) == tuple(sum(len(g[i]) for g in own) for i in (0, 1))
        assert (row.n_groups, row.n_links) == (len(own), len(pairs))
        assert row.count_sum == sum(counts[p] for p in pairs)
        assert row.n_best == sum(counts[p] == highest[p[0]] for p in pairs)


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_pair_hash_is_minimal_and_perfect(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 2**40, size).astype(np.uint64))
    hashed = token_alignment.PairHash([(3, *token_alignment.build_hash(keys))])
    assert sorted(hashed.places(keys, np.full(len(keys), 3))) == list(range(len(keys)))


def test_empty_tables(documents):
    none = documents.where("false")
    assert linear_bpe.decode_ids(linear_bpe.encode_texts(none, BYTES, doc_id="doc.id"), BYTES).count() == 0
    assert token_alignment.align_tokens(none, BYTES, PIECES, doc_id="doc.id").count() == 0
