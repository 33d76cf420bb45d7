"""Operators on whole texts against plain versions, on small rows with odd ones among them."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rosterkit.llm import packing, quality_model, quality_rules, simhash
from rosterkit.llm.common import WORD
from rosterkit.llm.token_counts import count_tokens

# Made-up texts; the long ones come from repeating words.
TEXTS = [None, "", " ", "\n\n", "one", "two words", "The cat sat.\nThe cat sat.\n\n The  cat\tsat", "a<|endoftext|>b c",
         "don't stop, I'll go on  now", "été à la plage, naïve façade", "日本語 テキスト 123 abc4", "x\x1cy  z \r\n end ",
         "same text here for all", "same text here for all", " ".join(f"word{i % 7}" for i in range(5000)),
         " ".join(f"w{i * 7919 % 100003}" for i in range(4000)), "é" * 3000, "### *** $$$ %%%", "UPPER lower UPPER lower UPPER"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, None if i % 5 == 0 else f"s{i % 3}", None, "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None), rows[5]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def words(text):
    return re.findall(WORD, text or "")


def test_token_counts_are_the_librarys(docs, tokenizer, ids_of):
    for frequent in (0, 50):
        rows = count_tokens(docs, tokenizer, frequent_entries=frequent).collect()
        assert len(rows) == len(TEXTS) + 2
        assert all(row.n_tokens == len(ids_of(row.text)) for row in rows)
    assert count_tokens(docs.limit(0), tokenizer).count() == 0


def test_token_counts_with_a_sentencepiece_model(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(row.n_tokens == len(library.encode(row.text or "")) for row in count_tokens(docs, path).collect())


def test_pieces_restore_every_document(docs, tokenizer, ids_of):
    pieces = packing.cut_documents(docs.where("doc_id != 5"), tokenizer, capacity=64).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == doc_id and doc_id != 5), key=lambda p: p.piece)
        if doc_id != 5:
            restored = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
            assert restored == [*ids_of(text), 0]
            assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1].tolist()]
            assert all(p.length == 64 for p in own[1:])


def test_short_ids_are_the_same_ids(docs, tokenizer):
    long, short = (packing.cut_documents(docs.where("doc_id = 6"), tokenizer, id_bytes=n).first() for n in (4, 2))
    assert np.frombuffer(long.ids, "<u4").tolist() == np.frombuffer(short.ids, "<u2").tolist()


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_packing_places_every_row_once_and_tightly(spark, block_rows):
    lengths = [1 + i * i * 31 % 100 for i in range(600)] + [100] * 5
    items = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    rows = packing.pack(items, capacity=100, block_rows=block_rows).collect()
    assert Counter((r.doc_id, r.length) for r in rows) == Counter((i // 2, n) for i, n in enumerate(lengths))
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 100
    assert len(sequences) <= packing.fewest_bins(np.array(lengths), 100) * (1.02 if block_rows > 1000 else 1.1)
    assert packing.pack(items.limit(0)).count() == 0
    with pytest.raises(ValueError):
        packing.pack(items, capacity=50)


def test_packing_goes_on_while_it_saves(spark, monkeypatch):
    rounds, write = [], packing.written

    def saving(df, label):  # six rounds that save 50 sequences a block each
        if label == "packing-blocks":
            rounds.append(label)
            df = df.withColumn("bins", F.col("bins") + 50 * max(0, 7 - len(rounds))).withColumn("bound", F.lit(0).cast("long"))
        return write(df, label)

    monkeypatch.setattr(packing, "written", saving)
    items = spark.range(90).select((F.col("id") % 60 + 1).alias("length"))
    assert packing.pack(items, capacity=100, block_rows=30).count() == 90 and len(rounds) > 6


def test_bound_never_exceeds_what_packing_needs():
    random = np.random.default_rng(3)
    for top in (20, 50, 100):
        for _ in range(30):
            lengths = random.integers(1, top + 1, 40)
            assert packing.fewest_bins(lengths, 100) <= packing.best_fit(lengths, 100)[2]
    assert packing.fewest_bins(np.array([51] * 9), 100) == 9
    assert packing.fewest_bins(np.array([34] * 9), 100) == 5


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = words(lower)
    shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    for row in simhash.with_fingerprint(docs, "size").collect():
        assert row.size % 2**64 == plain_fingerprint(row.text)


def test_groups_are_all_prints_within_two_bits(spark):
    random = np.random.default_rng(5)
    prints = [int(x) for x in random.integers(-2**63, 2**63, 30)] + [0, -1]
    for at in range(60):  # chains of near copies, across the sign bit too
        flip = sum({1 << int(b) for b in random.integers(0, 64, 1 + at % 3)})
        prints.append(((prints[int(random.integers(0, len(prints)))] ^ flip) + 2**63) % 2**64 - 2**63)
    rows = [(i, p) for i, p in enumerate(prints)] + [(1000, prints[0]), (None, 0)]
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if bin((a ^ b) % 2**64).count("1") <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    found = simhash.groups(spark.createDataFrame(rows, "doc_id long, bits long"), "bits", "doc_id").collect()
    expected = {doc_id: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for (doc_id, _), g in zip(rows, group)}
    assert len(found) == len(rows) and all(row.least == expected[row.doc_id] for row in found)


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.collect()]
    # Texts without words are one group, the equal texts another; the repeated row stays once.
    assert sorted(i for i in ids if i is not None) == [0, 4, 5, *range(6, 13), *range(14, len(TEXTS))]
    assert ids.count(None) == 1


def test_rule_facts(docs):
    for row in quality_rules.with_facts(docs).collect():
        found, text = words(row.text), row.text or ""
        grams = Counter(zip(*(found[i:] for i in range(5))))
        repeated = {i + j for i in range(len(found) - 4) if grams[tuple(found[i:i + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        assert tuple(row.facts) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                                    len(lines) - len(set(lines)), len(repeated))


def test_hosts_that_mostly_fail_are_rejected(spark):
    rows = [("bad", i < 95) for i in range(100)] + [("good", i < 5) for i in range(100)] + [("new", True), (None, False)]
    rows += [(f"h{i}", i % 20 == 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "source string, failed boolean")
    kept = {(r.source, r.failed): r.kept for r in quality_rules.judge_hosts(docs, "source", "failed").collect()}
    assert not kept["bad", False] and kept["good", False] and not kept["good", True] and kept[None, False]


def test_classifier_tells_held_out_junk(spark):
    random = np.random.default_rng(1)
    syllables = ["ta", "re", "no", "li", "su", "mi", "ka", "do"]

    def text(junk):  # made-up words; junk ends some of them in symbols
        made = ["".join(random.choice(syllables, 3)) + ("###" if junk and random.random() < 0.3 else "") for _ in range(60)]
        return " ".join(made)

    docs = spark.createDataFrame([(i, text(i % 3 == 0)) for i in range(400)] + [(400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)] + [(None, 1), (9999, None)], "doc_id long, quality int")
    net = quality_model.fit(docs, labels)
    scored = quality_model.with_score(docs, net).withColumn("held", quality_model.held_out("doc_id")).collect()
    assert all((zlib.crc32(str(r.doc_id).encode()) % 5 == 0) == r.held and 0 <= r.score <= 1 for r in scored)
    held = [(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in scored if r.held and r.doc_id < 400]
    assert np.mean(held) > 0.95
    nothing = quality_model.fit(docs, labels.limit(0))
    assert quality_model.with_score(docs, nothing).where(F.col("score") != 0.5).count() == 0


def test_scores_cover_the_whole_text():
    net = quality_model.train([b"fine words only " * 20, b"fine words ### " * 20] * 20, np.array([1, 0] * 20))
    long = b"fine words only " * 40_000
    whole, parts = net.scores([long + b"fine words ### " * 20])[0], net.scores([long])[0]
    assert whole < 0.5 < parts
    assert net.scores([long[:2000], long])[0] == pytest.approx(parts, abs=0.05)


def test_scores_in_blocks_are_those_of_the_whole_text(monkeypatch):
    net = quality_model.train([b"fine words only " * 20, b"fine words ### " * 20] * 20, np.array([1, 0] * 20))
    random = np.random.default_rng(5)
    texts = [bytes(random.integers(32, 127, size).astype("uint8")) for size in (400_000, 131_072, 131_073, 131_080, 131_081, 262_152)]
    blockwise = [net.logit(t) for t in texts]
    monkeypatch.setattr(quality_model, "AT_ONCE", 1 << 30)
    assert blockwise == pytest.approx([net.logit(t) for t in texts], abs=1e-5)


def test_classifier_learns_from_long_documents(spark):
    good, bad = "fine words only " * 4000, "fine words ### " * 4000  # 60 kB each
    docs = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")  # some have no document
    net = quality_model.fit(docs, labels, bytes_per_class=500_000)
    scores = {r.doc_id: r.score for r in quality_model.with_score(docs, net).collect()}
    assert all((score > 0.5) == (i % 2 == 1) for i, score in scores.items())
