"""Token alignment against a walk over byte offsets, on texts made up for these tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roundlens.llm import token_alignment as alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    "A plain sentence, with marks; and numbers 12345.", "twice  spaced\n\n and\tbroken \n lines ", "naïve façade — “quotes” 日本語 🙂👩‍🚀",
    "<|endoftext|> and <s> are text here", "a▁b has the mark of a space", " ", "x", "", None, "unbelievably " * 3000,
    "A plain sentence, with marks; and numbers 12345.",
]


def spelled(text):
    """Ids with their first and last byte, for both tokenizers; nothing if the bytes differ from the text."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    shown = {chr(letter): byte for byte, letter in alignment.byte_alphabet().items()}
    pieces = [(i, bytes(shown[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    names = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    words = [(i, bytes([int(n[1:-1], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]
    if {b"".join(p for _, p in side) for side in (pieces, words)} != {(" " + text).encode()}:
        return [], []
    ends = [np.cumsum([len(p) for _, p in side]).tolist() for side in (pieces, words)]
    return tuple([(i, end - len(p), end) for (i, p), end in zip(side, end_of, strict=True)] for side, end_of in zip((pieces, words), ends, strict=True))


def expected(text):
    a, b = spelled(text) if text else ([], [])
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    inside = lambda side, low, high: ",".join(str(i) for i, start, end in side if low <= start and end <= high)
    groups = [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts, strict=False)]
    near = [(i, [j for j, s, e in b[max(0, at - 40) : at + 40] if s < end and start < e]) for at, (i, start, end) in enumerate(a)]
    return len(a), len(b), len(cuts), ";".join(groups), Counter((i, j) for i, others in near for j in others)


@pytest.fixture(scope="module")
def aligned(spark):
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row long, links string")
    return alignment.aligned_texts(frame.repartition(3), *PATHS).cache()


def test_groups_and_links_equal_those_of_the_byte_offsets(aligned):
    rows = {row.doc_id: row for row in aligned.collect()}
    short = [i for i, text in enumerate(TEXTS) if len(text or "") < 1000]
    for i in short:
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.groups, {(x.a, x.b): x.times for x in row.links}) == expected(TEXTS[i]), TEXTS[i]
    assert rows[9].n_groups == len(rows[9].groups.split(";")) > 3000
    assert rows[4].n_a == 0 and rows[3].n_a > 8


def test_translation_table_counts_documents(aligned):
    want = Counter(pair for text in TEXTS if len(text or "") < 1000 for pair in expected(text)[4])
    table = {(row.a, row.b): row for row in alignment.translation_table(aligned.where("doc_id <> 9")).collect()}
    assert {pair: row.documents for pair, row in table.items()} == want
    assert all(row.most == max(n for (a, _), n in want.items() if a == row.a) for row in table.values())


@pytest.mark.parametrize("frequent", [0, 20, 1 << 18])
def test_links_of_frequent_and_rare_pairs_are_all_counted(spark, aligned, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    table = alignment.translation_table(aligned).cache()
    links = aligned.selectExpr("doc_id", "inline(links)")
    want = links.join(table, ["a", "b"]).select("doc_id", "a", "b", "times", "documents", "most")
    got = alignment.with_counts(links, table).select(*want.columns)
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() == links.count() > 20


def test_an_empty_table_has_no_alignment(spark):
    assert alignment.aligned_texts(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
