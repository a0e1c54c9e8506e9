"""Corpus operators on documents against plain versions of the same rules (all texts are made up)."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from lessonbook.llm import batches, mixing, packing, pii, quality, simhash, substrings
from lessonbook.llm.graph import connected_components, merge

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    rows = [(k, t, "en", (sources or {}).get(k, "a"), None if t is None else len(t)) for k, t in texts]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(random_source, many):
    return " ".join("".join(random_source.choices("abcdefgh", k=5)) for _ in range(many))


def components(links, nodes):
    parent = np.arange(nodes)
    for a, b in links:
        merge(parent, np.array([a]), np.array([b]))
    return parent


def test_connected_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "t").collect()}
    parent = components(links, 301)
    assert {(found[a] == found[b]) for a in found for b in found if parent[a] == parent[b]} == {True}
    assert len(set(found.values())) == 3 and 300 not in found
    assert connected_components(spark.createDataFrame([], "a long, b long"), "t").count() == 0


def plain_fingerprint(text):
    found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(
        bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))))
    shingles = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "Two WORDS", "É a b c  d\te f", "x y z " * 50])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


@pytest.mark.parametrize("tree_size", [3, 20_000])
def test_fingerprint_links_connect_what_lies_within_two_bits(spark, tree_size):
    draw = random.Random(4)
    prints = set()
    for _ in range(40):
        centre = draw.getrandbits(64)
        prints |= {centre ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 3))}) for _ in range(8)}
    prints = np.array(sorted(prints), np.uint64)
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    place = {int(p): k for k, p in enumerate(prints.view(np.int64))}
    found = [(place[r["a"]], place[r["b"]]) for r in simhash.fingerprint_links(frame, 2, tree_size).collect()]
    assert (components(found, len(prints)) == components(near, len(prints))).all()


def test_one_row_of_each_group_stays(spark):
    text = words(random.Random(1), 60)
    docs = documents(spark, [(5, text), (3, text.upper()), (3, text.upper()), (None, text), (7, "other words here"),
                             (8, None), (9, ""), (None, words(random.Random(2), 60))]).withColumn("print", F.lit(1))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "7", "8", "None"]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_quality_is_learnt_from_form_and_held_out_rows_agree(spark):
    draw = random.Random(3)
    good = [(k, words(draw, 40).capitalize() + ".") for k in range(60)]
    bad = [(k, " ".join(w + "$$$" for w in words(draw, 40).split())) for k in range(60, 90)]
    labels = spark.createDataFrame([(k, int(k < 60), 0) for k in range(90) if k % 3] + [(None, 1, 0), (1, None, 0)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(spark, good + bad + [(90, None), (91, "")])
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert all((scores[k] >= 0.5) == (k < 60) for k in range(90))
    assert scores[90] == scores[91] and 0 <= scores[90] <= 1
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_is_learnt_from_words_of_the_same_shape(spark):
    # Invented texts that differ in a few words only.
    draw = random.Random(12)
    texts = []
    for k in range(240):
        own = ["casino", "jackpot", "winner"] if k % 2 else ["harvest", "library", "river"]
        texts.append((k, " ".join(draw.choices(own, k=12) + draw.choices(["the", "and", "with", "from", "over"], k=28))))
    labels = spark.createDataFrame([(k, 1 - k % 2, 0) for k in range(160)], "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(documents(spark, texts), labels).collect()}
    assert all((scores[k] >= 0.5) == (k % 2 == 0) for k in range(240))


def test_word_vectors_come_from_all_documents(spark):
    sums = quality.neighbour_sums(documents(spark, [(1, "One two."), (2, "two three"), (3, None), (4, "")]).repartition(3))
    index = quality.index_vectors(quality.WORDS)
    one, two, three = quality.word_numbers("one two three")
    assert (sums[two] == 2 * (index[one] + index[three])).all() and (sums[one] == 2 * index[two]).all()


def test_every_source_keeps_its_share_to_within_a_block(spark):
    given = mixing.share_slots({"a": 5, "b": 3, "c": 1.5, None: 0.5}, 200)
    assert sum(given.values()) == 200
    seen = Counter()
    for source, _, release, deadline, slot in mixing.plan_round(given):
        assert release <= slot < deadline
        seen[source] += 1
        assert all(abs(seen[s] - n * (slot + 1) / 200) < 1 for s, n in given.items())


def test_the_mix_reads_every_row_and_repeats_scarce_sources(spark):
    docs = documents(spark, [(k, "x") for k in range(400)], {k: None if k % 4 == 0 else "b" for k in range(400)})
    mixed = mixing.mix_sources(docs, {None: 1, "b": 1}, slots=10, rows_per_block=5).toPandas()
    assert set(mixed["doc_id"]) == set(range(400))
    assert abs((mixed["source"] == "b").mean() - 0.5) < 0.1
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_a_rare_source_is_read_no_more_than_its_share(spark):
    docs = spark.range(100_001).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, "rare").otherwise("big").alias("source"),
                                       F.lit(3).alias("slot"), F.lit("x").alias("block"))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == ["doc_id", "source", *mixing.PLACE]
    assert 1 <= mixed.where("source = 'rare'").count() <= 4
    assert mixed.where("release > slot or slot >= deadline").count() == 0
    assert mixed.where("source = 'big'").count() < 105_000
    many = mixing.mix_sources(spark.range(5_000).select(F.col("id").cast("string").alias("source")), slots=100)
    assert many.select("source").distinct().count() == 5_000


def test_bins_are_full_and_few():
    draw = random.Random(6)
    for _ in range(50):
        sizes = [draw.randint(1, 20) if draw.random() < 0.6 else draw.randint(1, 64) for _ in range(draw.randint(1, 300))]
        bins = Counter()
        taken = set()
        places = sorted(packing.plan_bins(Counter(sizes), 64))
        for size, many in Counter(sizes).items():
            own = [p for p in places if p[0] == size]
            for number in range(many):
                _, first, each, start, offset = max(p for p in own if p[1] <= number)
                ahead, beside = divmod(number - first, each)
                span = {(start + ahead, offset + beside * size + k) for k in range(size)}
                assert not span & taken
                taken |= span
                bins[start + ahead] += size
        assert max(bins.values()) <= 64 and all((b, n - 1) in taken for b, n in bins.items())
        assert len(bins) <= 11 * sum(sizes) / 64 / 9 + sum(s > 32 for s in sizes) + 1


def test_pieces_hold_all_tokens_of_each_document(spark):
    long = words(random.Random(7), 900) + " <|endoftext|> Ünï"
    docs = documents(spark, [(1, long), (2, ""), (3, None), (None, "short text"), (2, "")])
    packed = packing.pack_pieces(packing.token_pieces(docs, capacity=256), 256).toPandas()
    one = packed[packed["doc_id"] == 1].sort_values("piece")
    ids = np.frombuffer(b"".join(one["ids"]), "<u4")
    from tokenizers import Tokenizer
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids.tolist() == tokenizer.encode(long, add_special_tokens=False).ids + [0]
    assert (one["length"].iloc[1:] == 256).all() and (one["start"] == one["length"].cumsum() - one["length"]).all()
    ordered = packed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert len(packed) == len(one) + 4


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if max(map(int, m[0].split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(pii.BASE_KINDS[kind], start, end) for start, kind, end in sorted(found)]


def test_personal_data_agrees_with_patterns():
    # Invented numbers and addresses, mixed at random.
    parts = [*"0123456789..@@+--() aZ_%é", "4111111111111111", "10.20.30.40", "+1 (234) 555-1234", "a@b.example", "\n"]
    draw = random.Random(8)
    for _ in range(5_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 50)))
        assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == plain_spans(text)
    assert pii.find_spans(None) == []
    assert len(pii.find_spans("1" * 100_000 + "a" * 100_000)) == 0
    assert pii.find_spans("0" * 5_000 + "1.2.3.4") == [("ip", 0, 5_007)]


@pytest.mark.parametrize(("text", "number"), [
    # Invented numbers, and IBANs from public examples.
    ("IBAN: DE89 3704 0044 0532 0130 00 and more", "DE89 3704 0044 0532 0130 00"),
    ("IBAN DE89370400440532013000.", "DE89370400440532013000"),
    ("iban = 'GB82 WEST 1234 5698 7654 32'", "GB82 WEST 1234 5698 7654 32"),
    ("IBAN: DE88 3704 0044 0532 0130 00", None),
    ("IBAN: DE89 3704 0044 0532 0130", None),
    ("SSN 123-45-6789", "123-45-6789"), ("userSsn: 123456789", "123456789"), ("SSN 000-45-6789", None),
    ("account number: 1234 5678 90 is closed", "1234 5678 90"), ("Account Number 12345678", "12345678"),
    ("account number = AB/12-345/x9", "AB/12-345/x9"), ("passport no. X1234567", "X1234567"),
    ("Passport C01X00T47 was lost", "C01X00T47"), ("a passport is needed in 2025", None), ("lessness 123456789", None),
    ("classnotes 123-45-6789", None)])
def test_numbers_after_their_cues(text, number):
    assert [text[start:end] for kind, start, end in pii.find_spans(text) if kind == "secret"] == [number] * bool(number)


def test_masking_replaces_spans_and_cues(spark):
    # An invented token and login.
    text = 'write to x.y@mail.example, token = "0a1b2c3d4e5f", https://joe:pass1@host.example/'
    masked = pii.mask_personal_data(documents(spark, [(1, text), (2, None), (3, "clean text")])).collect()
    assert masked[0]["text"] == 'write to <email>, token = "<secret>", https://<login>@host.example/'.replace(
        "<login>@host.example", masked[0]["text"].split("https://")[1].rstrip("/"))
    assert "pass1" not in masked[0]["text"] and masked[0]["n_chars"] == len(masked[0]["text"])
    assert (masked[1]["text"], masked[2]["text"]) == (None, "clean text")


@pytest.mark.parametrize("family", [2, 4_000])
def test_repeated_strings_go_and_all_else_stays(spark, family):
    draw = random.Random(9)
    shared, line = words(draw, 60), words(draw, 25)
    texts = [words(draw, 30) + shared + words(draw, 20), shared[40:] + "é" * 300, "é" * 260, None, "", line * 4,
             shared[:250], words(draw, 100), "aab" * 200] + [words(draw, 5) + line + words(draw, 5) for _ in range(6)]
    texts.append(texts[7])
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[k:k + 200] for t in data for k in range(len(t) - 199))
    wanted = []
    for text in data:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            gone[k:k + 200] |= counts[text[k:k + 200]] > 1
        edges = np.diff(np.concatenate([[0], gone, [0]]))
        wanted.append((bytes(np.frombuffer(text, np.uint8)[~gone]), int((edges == 1).sum())))
    found = substrings.remove_repeats(documents(spark, list(enumerate(texts))), 200, family).toPandas().sort_values("doc_id")
    assert [(bytes(k), len(s)) for k, s in zip(found["kept"], found["spans"])] == wanted


def test_large_frames_are_worked_through_in_small_ones():
    keys = np.sort(np.append(np.random.default_rng(4).integers(0, 900, 9_000), [77] * 1_000))
    frames = [pd.DataFrame({"key": part}) for part in (keys[:9_500], keys[9_500:9_500], keys[9_500:])]
    found = list(batches.whole_groups(iter(frames), ["key"], 500))
    assert np.array_equal(np.concatenate([f["key"] for f in found]), keys)
    assert sum(f["key"].nunique() for f in found) == len(np.unique(keys))
    assert max(map(len, found)) < 1_000 + 2 * 500


@pytest.mark.parametrize("operator", [
    lambda docs: quality.score_quality(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality"))),
    simhash.near_duplicate_groups, pii.mask_personal_data, packing.token_pieces])
def test_python_tasks_get_long_texts_in_small_batches(spark, operator):
    fresh = spark.newSession()
    operator(documents(fresh, [(1, "one text"), (2, None)]))
    texts = fresh.range(0, 2_000, 1, 1).select(F.repeat(F.lit("long "), 2_000).alias("text"))
    sizes = texts.mapInPandas(lambda frames: (pd.DataFrame({"size": [f["text"].str.len().sum()]}) for f in frames),
                              "size long").toPandas()["size"]
    assert sizes.sum() == 2_000 * 10_000 and sizes.max() <= batches.BATCH + 10_000


def test_repeated_starts_agree_with_counting():
    draw = np.random.default_rng(5)
    for length in (1, 3, 6, 7, 8, 20):
        for _ in range(30):
            parts = [draw.integers(1, 4, draw.integers(length, 60)) for _ in range(4)]
            text = np.concatenate([np.append(p, 0) for p in [*parts, parts[0][3:], np.append(parts[1], parts[0])]])
            strings = [tuple(text[k:k + length]) for k in range(len(text) - length + 1)]
            whole = np.array([0 not in s for s in strings])
            counts = Counter(strings)
            wanted = np.array([counts[s] > 1 for s in strings]) & whole
            assert np.array_equal(substrings.repeated_starts(text, length)[:len(strings)] & whole, wanted)
