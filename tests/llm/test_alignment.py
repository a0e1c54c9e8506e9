"""Token alignment against a plain walk over both token lists (all texts are made up)."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lessonbook.llm import alignment, jobs
from lessonbook.llm.encoders import LONG_SPACE, ByteEncoder


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def byte_alphabet():
    """Character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def plain_groups(text, tokenizers):
    """(groups, links) by comparing byte ranges one by one."""
    a, b = tokenizers
    letters = byte_alphabet()
    ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    words = [[bytes(letters[c] for c in a.id_to_token(k)) for k in ids[0]],
             [bytes([int(p[3:5], 16)]) if (p := b.id_to_piece(k)).startswith("<0x") else p.replace("▁", " ").encode()
              for k in ids[1]]]
    if any(b"".join(w) != (" " + text).encode() for w in words if text):
        return "", []
    ends = [np.cumsum([len(x) for x in w]).tolist() for w in words]
    links = [(x, y) for x, ea, wa in zip(ids[0], ends[0], words[0]) for y, eb, wb in zip(ids[1], ends[1], words[1])
             if max(ea - len(wa), eb - len(wb)) < min(ea, eb)]
    groups, before = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(k) for k, e in zip(ids[s], ends[s]) if before < e <= end) for s in (0, 1)))
        before = end
    return ";".join(groups), links


TEXTS = ["A plain sentence, unbelievably long-winded words.", "Ünï  \t codé\r\n\n 漢字 🙂 x", " ", "x", "<|endoftext|> <s>", "", None,
         "a▁b", "zzzzqqqq 12345678901234567890", "naïve\x00   text", "A plain sentence, unbelievably long-winded words."]


@pytest.mark.parametrize("work", [1, 2, 3, 7, 1 << 16])
def test_pieces_of_the_merge_find_every_overlap(work):
    draw = random.Random(1)
    for _ in range(200):
        size = draw.randint(1, 40)
        a, b = (np.array(sorted({*draw.sample(range(1, size + 1), draw.randint(0, size)), size})) for _ in range(2))
        found = sorted(zip(*(x.tolist() for x in alignment.overlaps(a, b, work))))
        starts = [np.append(0, x[:-1]) for x in (a, b)]
        assert found == [(i, j) for i in range(len(a)) for j in range(len(b))
                         if max(starts[0][i], starts[1][j]) < min(a[i], b[j])]


def test_groups_links_and_counts(spark, tokenizers):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_links int")
    wanted = {k: plain_groups(t or "", tokenizers) for k, t in enumerate(TEXTS)}
    aligned = alignment.align_tokens(docs.repartition(3))
    counts = Counter(pair for _, links in wanted.values() for pair in set(links))
    highest = defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    for most in (4, 1 << 18):
        found = {r["doc_id"]: r for r in alignment.weigh_links(aligned, most).collect()}
        assert len(found) == len(TEXTS)
        for k, (groups, links) in wanted.items():
            row = found[k]
            assert (row["groups"], row["n_links"], row["n_groups"]) == (groups, len(links), len(groups.split(";")) if groups else 0)
            assert row["count_sum"] == sum(counts[p] for p in links)
            assert row["n_best"] == sum(counts[p] == highest[p[0]] for p in links)
    assert alignment.weigh_links(alignment.align_tokens(docs.limit(0))).count() == 0


def test_the_job_digests_groups(spark, tmp_path):
    spark.createDataFrame([(1, "one two"), (2, None), (None, "a▁b")], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in jobs.token_alignment(spark, str(tmp_path)).collect()}
    assert len(rows[1]["groups_sha256"]) == 64 and rows[1]["n_a"] > 0
    assert {tuple(rows[k])[1:] for k in (2, None)} == {(0, 0, 0, 0, 0, 0, "")}


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space_is_encoded(tokenizers, space):
    text = "a" + space * (20 * LONG_SPACE) + "<|endoftext|> b"
    encoder = ByteEncoder(ByteEncoder.files(None), special=False)
    assert encoder.encode(text).tolist() == tokenizers[0].encode(text, add_special_tokens=False).ids
    assert 50256 in ByteEncoder(ByteEncoder.files(None), special=True).encode(text)
