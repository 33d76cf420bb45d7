"""Text likelihoods, whitening and collocations against plain versions on small rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterkit.llm import language_model, phrases, queries, whitening

TEXTS = ["The cat sat on the mat. The cat sat.", "the cat ran\ton; the dog, sat", None, "", " \n ", "Éa ÉA éa naïve 日本語",
         "a a a a a a a a", "the cat sat on the mat. The cat sat.", "zebra quux!", "the\x0bcat\x1csat on The mat " * 30]


def documents(spark, texts=TEXTS, langs=("en", None, "xx")):
    rows = [(i, text, langs[i % len(langs)], f"r{i}", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, run string, times long")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


class PlainTrees:
    """The weighted probability by its definition, node by node: one tree of contexts for each bit decision."""

    def __init__(self, texts, depth=4):
        self.depth, self.seen = depth, defaultdict(lambda: defaultdict(Counter))
        for text in texts:
            for context, byte in self.bytes_of(text):
                for decision, bit in self.bits(byte):
                    for d in range(depth + 1):
                        self.seen[decision][context[depth - d:]][bit] += 1

    def bytes_of(self, text):
        padded = b"\xff" * self.depth + lower(text).encode() + b"\xff"
        return [(padded[i - self.depth:i], padded[i]) for i in range(self.depth, len(padded))]

    def bits(self, byte):
        text = f"{byte:08b}"
        return [(text[:i], int(text[i])) for i in range(8)]

    def weighted(self, decision, context, path, bit):
        """log P of this context's decisions, after one more ``bit`` where ``path`` goes through it."""
        counts = Counter(self.seen[decision].get(context, {}))
        if bit is not None and path.endswith(context):
            counts[bit] += 1
        if not counts.total():
            return 0.0
        own = kt(counts[0], counts[1])
        if len(context) == self.depth:
            return own
        longer = {c for c in self.seen[decision] if len(c) == len(context) + 1 and c.endswith(context)}
        if bit is not None and path.endswith(context):
            longer.add(path[self.depth - len(context) - 1:])
        return np.logaddexp(own, sum(self.weighted(decision, c, path, bit) for c in longer)) - math.log(2)

    def score(self, text):
        return sum(self.weighted(decision, b"", context, bit) - self.weighted(decision, b"", context, None)
                   for context, byte in self.bytes_of(text) for decision, bit in self.bits(byte)) / math.log(10)


def test_likelihoods_are_those_of_the_plain_trees(spark):
    texts = TEXTS[:-1]
    docs = documents(spark, texts).withColumnRenamed("doc_id", "block")  # a name that the operator itself uses
    found = {r["block"]: r for r in language_model.text_likelihoods(docs, F.col("block") % 3 != 1, "block").collect()}
    training = [t for i, t in enumerate(texts) if i % 3 != 1]
    trees = PlainTrees(training)
    tokens = Counter(w for t in training for w in [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), "the end"])
    tokens["the end"] += 0
    total, distinct = tokens.total(), len(tokens)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + ["the end"]
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(tokens[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((tokens[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
        assert row.score == pytest.approx(trees.score(text), rel=1e-9)
        assert row.bits_per_byte == pytest.approx(-row.score * math.log2(10) / (len(lower(text).encode()) + 1))


def test_likelihoods_without_training_texts_or_rows(spark):
    docs = documents(spark)
    for row in language_model.text_likelihoods(docs, F.lit(None).cast("boolean")).collect():
        size = len((TEXTS[row.doc_id] or "").encode()) + 1
        assert row.bits_per_byte == pytest.approx(8) and row.score == pytest.approx(-8 * size * math.log10(2))
        assert row.n_known == 0 == row.train_tokens
    assert language_model.text_likelihoods(docs.limit(0), F.lit(True)).count() == 0


def test_likelihoods_do_not_depend_on_blocks(spark, monkeypatch):
    docs = documents(spark, TEXTS * 5).repartition(3)
    whole = {r.doc_id: r.score for r in language_model.text_likelihoods(docs, F.col("doc_id") > 4).collect()}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100)
    monkeypatch.setattr(language_model, "AT_ONCE", 64)
    cut = {r.doc_id: r.score for r in language_model.text_likelihoods(docs, F.col("doc_id") > 4).collect()}
    assert cut == pytest.approx(whole)


def test_familiar_texts_are_likelier(spark, small):
    rows = queries.text_likelihoods(spark, small).where("held_out and n_tokens > 20").collect()
    assert rows and all(r.bits_per_byte < 6 for r in rows)
    assert np.mean([r.bits_per_byte for r in rows]) < 3.5


def vectors(rows=300, dims=9, seed=3):
    random = np.random.default_rng(seed)
    mixed = random.normal(size=(rows, dims)) @ random.normal(size=(dims, dims)) * np.geomspace(3, 0.05, dims)
    return np.float32(mixed)


def test_whitened_vectors_are_those_of_an_eigendecomposition(spark):
    given = vectors()
    rows = [(i, v.tolist(), i, "x") for i, v in enumerate(given)]
    rows += [(1000 + i, given[0].tolist(), 0, "x") for i in range(50)]  # copies count once
    odd = [None, [], [1.0] * 8 + [None], [1.0] * 8 + [math.nan], [math.inf] * 9, [1.0, 2.0], [3e38] * 9]
    rows += [(2000 + i, v, 0, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, j int, placed string")
    points = table.withColumn("grid", whitening.on_grid(F.col("embedding")))
    fitted = whitening.fit(points, "grid", most=5)
    found = whitening.whiten(points, "grid", fitted).collect()
    assert {r.vec_id for r in found} == {*range(300), *range(1000, 1050)} and len(found) == 350 * 5

    x = np.floor(given.astype("float64") * 64).astype("int64") + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov((fit - 1_000_000).T.astype("float64"), bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    scores = defaultdict(dict)
    for r in found:
        scores[r.component][r.vec_id] = r.whitened
        own = x[r.vec_id if r.vec_id < 300 else 0]
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums)))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    for component, own in scores.items():
        expected = ((x - 1_000_000) - (sums / n - 1_000_000)) @ axes[:, component - 1] / np.sqrt(values[component - 1])
        got = np.array([own[i] for i in range(300)])
        assert np.allclose(got, expected * np.sign(got @ expected), atol=1e-7)


def test_whitening_of_dependent_equal_and_missing_vectors(spark):
    flat = np.hstack([vectors(100, 3), vectors(100, 3)])  # rank 3 in 6 dimensions
    covariance = np.cov(flat.T.astype("float64"), bias=True)
    turned = whitening.orthogonal_columns(whitening.triangular_factor(covariance))
    assert np.sort((turned**2).sum(0))[::-1][:3] == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:3])
    assert np.allclose(turned @ turned.T, covariance)
    same = spark.createDataFrame([(i, [5, 7]) for i in range(4)], "vec_id long, grid array<long>")
    assert whitening.whiten(same, "grid", whitening.fit(same, "grid")).count() == 0
    assert whitening.whiten(same.limit(0), "grid", whitening.fit(same.limit(0), "grid")).count() == 0


def plain_collocations(docs, longest=3, least=10, most=2000):
    counts = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = {}
    for lang, f in counts.items():
        kept = []
        candidates = {p: a for p, a in f.items() if " " in p and a >= least}
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {other} " and other != phrase and 100 * b >= 50 * a for other, b in candidates.items()):
                continue
            words = phrase.split(" ")
            sides = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            kept.append((-score, -a, phrase.encode(), l, r))
        n = sum(a for p, a in f.items() if " " not in p)
        out |= {(lang, i + 1): (p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(kept)[:most])}
    return out


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_are_those_of_plain_counting(spark, monkeypatch, longest):
    random = np.random.default_rng(longest)
    words = ["the", "of", "New", "york", "city", "é", "a", "b\x85c", "x."]
    texts = [" ".join(random.choice(words, 40, p=[.2, .15, .1, .1, .1, .1, .1, .1, .05])) + "\n new York city!" for _ in range(60)]
    texts += [texts[0]] * 40 + TEXTS * 4 + ["same " * 500]
    docs = documents(spark, texts)
    monkeypatch.setattr(phrases, "AT_ONCE", 3000)
    found = phrases.collocations(docs, longest=longest, most=30).collect()
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], longest, most=30)
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == expected
    assert len(expected) > 30


def test_chunks_cover_each_word_once():
    text = " ".join(f"w{i % 97}" for i in range(3000)).encode()
    chunks = [c.split(b" ") for c in phrases.parse(text, 2, phrases.Memory(phrases.zlib.crc32))]
    assert len(chunks) > 20 and b" ".join(w for c in chunks for w in c[:-2]) == text
    assert all(a[-2:] == b[:2] for a, b in zip(chunks, chunks[1:]))
    assert len({tuple(c) for c in chunks}) < len(chunks) / 5  # repeated passages share their chunks


def test_collocations_of_no_documents(spark):
    assert phrases.collocations(documents(spark).limit(0)).count() == 0
