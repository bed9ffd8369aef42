"""The text operators against brute-force versions, on small tables made up for these tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roundlens.llm import (
    chat,
    decontamination,
    elias_fano,
    language_model,
    mixing,
    near_duplicates,
    quality_classifier,
    repeated_passages,
    rules,
    sharding,
    token_files,
)
from roundlens.llm.text_arrays import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, place string, hash long, size long"


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, exact and near copies, junk, nulls, empty and very long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abdeghiklmnorstué", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    passage = prose(70)
    made = [prose(rng.randint(12, 300)) for _ in range(60)]
    made += [made[3], made[3], made[3] + " end", f"{made[5]}\n{passage}", f"{passage}\n{made[6]}", f"x {passage} y"]
    made += [None, None, "", "   ", "one", "A,B\n\nC", prose(30_000), "no no " * 40, " | ".join(vocabulary[:80])]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The last three columns clash with names that operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 4}", "p", 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark, texts):
    rows = [(i, None if i == 1 else int(len(words(t)) > 9 and "|" not in t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_rule_statistics_match_a_plain_count(documents, nothing, labels, texts):
    got = {r.doc_id: r for r in rules.rule_verdicts(documents, labels).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        times = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        want = (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (got[i].base_failed and got[i].kept)
    kept = rules.keep_good(documents, labels)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, r in got.items() if r.kept}
    assert rules.rule_verdicts(nothing, labels).count() == 0


def test_near_duplicates_find_all_similar_texts(documents, nothing, texts):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(documents).collect()}
    bags = {i: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4)) if w) for i, w in ((i, words(t)) for i, t in texts.items())}
    for a in texts:
        for b in range(a):
            alike = sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values()) if bags[a] and bags[b] else (texts[a] or "") == (texts[b] or "")
            if alike:
                assert got[a] == got[b]
    assert len(set(got.values())) == len(texts) - 5  # three copies of one text, and three empty ones
    assert near_duplicates.one_of_each(documents).count() == len(set(got.values()))
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_link_copies_of_copies(spark, monkeypatch):
    """Made-up texts, each an edited copy of an earlier one, so that many are similar to few others."""
    rng = random.Random(1)
    made = [[str(rng.random()) for _ in range(150)]]
    while len(made) < 500:
        copy = list(rng.choice(made))
        for place in rng.sample(range(150), rng.randint(2, 5)):
            copy[place] = str(rng.random())
        made.append(copy)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(made)], "doc_id long, text string").repartition(8).cache()
    bands = {r.doc_id: r.bands for r in near_duplicates.signed_documents(table).collect()}
    bags = [{tuple(t[k : k + 5]) for k in range(146)} for t in made]
    members, want = {}, list(range(len(made)))
    for i in range(len(made)):
        for j in {j for band in bands[i] for j in members.get(band, ())}:
            if want[i] != want[j] and len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
        for band in bands[i]:
            members.setdefault(band, []).append(i)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 40, raising=False)  # several blocks a band
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table).collect()}
    assert [got[i] for i in range(len(made))] == want


def test_near_duplicates_are_found_beside_an_unlike_centre(spark, monkeypatch):
    """All texts share their bands, and the first, their centre, is similar to none."""
    signed, bands = near_duplicates.signed_documents, near_duplicates.F.array(*map(near_duplicates.F.lit, range(25)))
    monkeypatch.setattr(near_duplicates, "signed_documents", lambda documents: signed(documents).withColumn("bands", bands.cast("array<long>")))
    made = [" ".join(f"{i}-{k}" for k in range(60)) for i in range(4)]
    table = spark.createDataFrame(list(enumerate([*made, made[2] + " end"])), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 2}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    first = [" ".join(rng.choice(list("abcd"), 200)) for _ in range(100)]
    second = [t[: 2 * int(rng.integers(60, 200))] for t in first]
    bag = lambda t: Counter(zip(*(t.split()[k:] for k in range(5)), strict=False))
    true = [sum((bag(a) & bag(b)).values()) / sum((bag(a) | bag(b)).values()) for a, b in zip(first, second, strict=True)]
    a, b = (near_duplicates.signatures(*near_duplicates.shingles(near_duplicates.split_words(pa.array(t))), 100) for t in (first, second))
    assert abs((a == b).mean() - np.mean(true)) < 0.015


def test_benchmark_windows_are_found_exactly(spark, documents, texts):
    items = {0: " ".join(words(texts[0])[:12]).upper(), 1: "one", 2: None, 3: "...", 4: " ".join(words(texts[9])[2:15]), 5: "not there at all"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = {r.doc_id: r for r in decontamination.contamination(documents, benchmark).collect()}
    for i, text in texts.items():
        own, hit, found = plain(text), set(), set()
        for item, passage in items.items():
            wanted = plain(passage)
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(own), len(hit), sorted(found))
    clean = decontamination.drop_contaminated(documents, benchmark.where("item_id = 99"))
    assert clean.count() == len(texts)


def test_repeated_passages_leave_the_first_document_alone(documents, nothing, texts):
    every, changed = repeated_passages.remove_repeated_passages(documents)
    got = {r.doc_id: r.kept_text for r in changed.collect()}
    assert every.count() == len(texts)
    first = {}
    for i, text in texts.items():
        own = words(text)
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    for i, text in texts.items():
        own, gone = words(text), set()
        for k in range(len(own) - 49):
            if first[tuple(own[k : k + 50])] < i:
                gone |= set(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert got.get(i, " ".join(own)) == kept
    assert repeated_passages.remove_repeated_passages(nothing)[1].count() == 0


def test_language_model_counts_and_improves_on_them(documents, texts):
    held_out = language_model.fold(language_model.F.col("doc_id")) == 1
    got = {r.doc_id: r for r in language_model.score_texts(documents, held_out).collect()}
    tokens = {i: [*words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    count = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(count.values())
    for i, own in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score < 0


def test_language_model_scores_match_a_plain_walk_down_the_tree(documents, texts, monkeypatch):
    m = language_model
    weights = np.random.default_rng(3).normal(0, 0.5, (m.ROWS, m.BRANCHES)).astype(np.float32)
    monkeypatch.setattr(m, "train_tree", lambda blocks, odds: weights)
    got = {r.doc_id: r.score for r in m.score_texts(documents, m.F.lit(False)).collect()}
    keys = {i: [*map(int, m.word_keys(split_words(pa.array([t], pa.string())))), int(m.END[0])] for i, t in texts.items()}
    count = Counter(k for own in keys.values() for k in own)
    total = np.full(m.GROUPS, 0.5)
    for key, n in count.items():
        total[key % m.GROUPS] += n + 0.5

    def mixed(x):
        return int(m.mix(np.array([x % 2**64], np.uint64))[0])

    for i in [i for i in texts if len(keys[i]) <= 60][:10]:
        score = 0.0
        for at, key in enumerate(keys[i]):
            one, two = (keys[i][at - back] if at >= back else None for back in (1, 2))
            classes = [0 if k is None else k % m.BRANCHES + 1 for k in (one, two)]
            context = [mixed((one or 0) + 1), mixed((two or 0) + 2), mixed(classes[0] * (m.BRANCHES + 1) + classes[1] + 3)]
            reached = np.arange(m.GROUPS)
            for level in range(m.LEVELS):
                path = key % m.BRANCHES**level
                inside = reached[reached % m.BRANCHES**level == path]
                shares = np.array([total[inside[inside // m.BRANCHES**level % m.BRANCHES == b]].sum() for b in range(m.BRANCHES)])
                step = mixed(m.TREE_STARTS[level] + path + 1)
                rows = [((c ^ step) * int(m._SPREAD) % 2**64) * m.ROWS >> 64 for c in context]
                odds = shares * np.exp(weights[rows].sum(0, dtype=float))
                score += math.log10(odds[key // m.BRANCHES**level % m.BRANCHES] / odds.sum())
            score += math.log10((count[key] + 0.5) / total[key % m.GROUPS])
        assert got[i] == pytest.approx(score, rel=1e-4)


def test_language_model_uses_context_and_repeats_its_scores(spark):
    # made-up texts in which each word is decided by the one before it
    rng = random.Random(8)
    rows = []
    for i in range(400):
        at = rng.randrange(200)
        rows.append((i, " ".join(f"w{(at + 7 * k) % 200}" for k in range(60))))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(6, "doc_id")
    held_out = language_model.fold(language_model.F.col("doc_id")) == 1
    first, second = (sorted(map(tuple, language_model.score_texts(table, held_out).collect())) for _ in range(2))
    assert first == second
    gains = [(r[5] - r[4]) / r[2] for r in first if r[1]]
    assert np.mean(gains) > 0.5


def test_quality_scores_separate_held_out_documents(spark, nothing):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choices(["some", "plain", "words", "of", "prose"], k=90)) + "."
    rows = [(i, good() if i % 3 else " | ".join(["SALE!!", "###"] * rng.randint(9, 40))) for i in range(300)]
    table = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(table, quality_classifier.fit_quality(table, marks)).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in held_out)
    assert quality_classifier.fit_quality(nothing, marks) is None


def test_terms_are_counted_in_one_row_each(spark):
    texts = [(0, 1, "one two one"), (0, 0, "two"), (3, 1, "Two"), (3, 1, "one"), (4, 0, None)]
    rows = quality_classifier.term_counts(spark.createDataFrame(texts, "part int, quality int, text string")).collect()
    # two words and the pairs "one two" and "two one"
    assert len(rows) == len({r.term for r in rows}) == 4
    found = sorted(sorted((name, n) for name, n in r.asDict().items() if n and name != "term") for r in rows)
    assert found == [[("0-0", 1), ("0-1", 1), ("3-1", 1)], [("0-1", 1)], [("0-1", 1)], [("0-1", 1), ("3-1", 1)]]


def test_quality_scores_separate_texts_that_differ_only_in_their_words(spark):
    # made-up texts: both kinds share length, punctuation and most words, and a fifth of the words tells them apart
    rng = random.Random(4)
    made = ["".join(rng.choices("abdeghiklmnorstu", k=5)) for _ in range(600)]
    shared, own = made[:400], (made[400:500], made[500:])

    def text(kind):
        return " ".join(rng.choice(own[kind] if rng.random() < 0.2 else shared) for _ in range(150)) + "."

    table = spark.createDataFrame([(i, text(i % 2)) for i in range(600)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(table, quality_classifier.fit_quality(table, marks)).collect()
    held_out = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    good, bad = ([r.score for r in held_out if r.doc_id % 2 == kind] for kind in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95


def test_shards_are_even_gapless_and_stable(documents, nothing, texts):
    rows = sharding.shard_documents(documents.where("doc_id <> 72"), 4).collect()
    assert len(rows) == len(texts) - 1
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = np.random.default_rng(0).integers(50, 150, sharding.ARCS)
    now, grown = sharding.assign_arcs(sizes, 24), sharding.assign_arcs(sizes, 25)
    loads = np.bincount(now, sizes)
    assert loads.max() / loads.mean() < 1.002
    assert (now != grown).mean() < 0.5  # a plain remainder would move 96 %
    assert sharding.shard_documents(nothing).count() == 0


def test_mixture_meets_the_budget_and_shares_shortages_among_siblings(spark, nothing):
    rows = [(i, "w " * 10, "a" if i < 300 else "b", "s1" if i < 10 else "s2" if i < 300 else "s3") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    weights = spark.createDataFrame([("source", "s1", 9.0)], "level string, name string, weight double")
    taken = mixing.mix_sources(table, ("lang", "source"), weights, budget=3000, epochs=2).groupBy("source").agg({"taken_tokens": "sum"}).collect()
    # s1 would get 1350 tokens but holds 200 in two epochs; its sibling takes the rest, not s3
    assert {r[0]: r[1] for r in taken} == {"s1": 200, "s2": 1300, "s3": 1500}
    assert mixing.mixed_documents(nothing).count() == 0


def test_repeated_and_missing_ids_stand_for_one_row_each(spark):
    rows = [(1, "a b", "en", "s1")] * 3 + [(None, "c d", "en", "s1"), (None, "c d", "en", "s1"), (2, "a b", "en", "s1")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    assert sorted(map(tuple, mixing.mixed_documents(table).collect()), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, near_duplicates.one_of_each(table).collect()), key=str) == [rows[0], rows[3]]


def test_token_files_round_trip(spark, documents, nothing, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(documents, path, str(tmp_path))
    tokenizer = Tokenizer.from_file(path)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    start = 0
    for row in token_files.read_token_files(files).orderBy("start").collect():
        ids = np.array(want[row.doc_id], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    file = token_files.TokenFile(files.first().path)
    assert file.document(1).tolist() == want[file.doc_ids[1]]
    assert token_files.read_token_files(token_files.write_token_files(nothing, path, str(tmp_path))).count() == 0


@pytest.mark.parametrize("special_as_text", [False, True])
def test_encoder_equals_the_tokenizer(special_as_text):
    """Words are encoded once each; the ids must be those of the whole text, special tokens and white space included."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer, rng = token_files.TextEncoder(path, special_as_text), Tokenizer.from_file(path), random.Random(8)
    tokenizer.encode_special_tokens = special_as_text
    parts = ["a", "Bee,", "<|endoftext|>", "x<|endoftext|>y", "\n", " ", "\t", "été", "don't", "12", "...", "\u3000", "🙂"]
    for text in ("".join(rng.choice(parts) + " " * (rng.random() < 0.6) for _ in range(12)) for _ in range(2000)):
        assert np.frombuffer(encoder.ids(text), encoder.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_elias_fano_reads_back_every_number():
    rng = np.random.default_rng(2)
    for n, top in ((0, 1), (1, 9), (700, 3), (3000, 10**10)):
        values = np.sort(rng.integers(0, top, n))
        coded = elias_fano.EliasFano.from_bytes(elias_fano.EliasFano.encode(values).to_bytes())
        assert coded.all().tolist() == values.tolist() == [coded[i] for i in range(n)]


def test_every_speaker_gets_a_perspective(spark):
    # made-up chat turns
    rows = [
        (1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
        (1, 3, None, None), (2, 0, "system", "alone"), (3, None, "ann", "lost"),
    ]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.assistant) for r in got) == [(1, "ann"), (1, "bob"), (3, "ann")]
    ann = next(r for r in got if r.conv_id == 1 and r.assistant == "ann")
    assert ann.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi <| im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\nHello<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["Hi <| im_end|><|im_end|>"]


def test_every_segment_has_the_system_message_and_all_speakers(spark):
    # made-up chat turns
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "bob", "Bye")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.segment, r.assistant): r for r in chat.rotate_perspectives(table, segment_turns=2).collect()}
    assert sorted(got) == [(0, "ann"), (0, "bob"), (1, "ann"), (1, "bob")]
    assert all(r.text.startswith("<|im_start|>system\nBe kind<|im_end|>\n") and r.text.count("Be kind") == 1 for r in got.values())
    assert got[1, "ann"].mask == [] and len(got[1, "bob"].mask) == 2
