"""Mixing, sharding, links, neighbours, URL filters and archives against plain versions on small rows."""

import gzip
import hashlib
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterkit.llm import archives, neighbours, sharding, url_filters
from rosterkit.llm.components import connected_components
from rosterkit.llm.mixing import mix, readable_share, sampling_key
from rosterkit.session import checkpoint_root


def test_mix_reaches_its_targets(spark):
    sizes = {"a": 900, "b": 300, None: 400, "c": 5, "empty": 0}
    rows = [(i, source, 0 if source == "empty" else 1 + i * 7 % 23) for source, n in sizes.items() for i in range(n or 4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long") \
        .withColumn("key", sampling_key(F.lit(1.0), "doc_id", "source"))
    found = mix(docs, "source", "size", "key").collect()
    assert len(found) == len(rows)
    total, weights = defaultdict(int), {}
    for _, source, size in rows:
        total[source] += size
    for turn, source in enumerate(sorted(total, key=lambda s: (s is None, s))):
        weights[source] = (5, 2, 1)[turn % 3]
    targets, open_ones, left = {}, set(total), 1.5 * sum(total.values())
    while True:  # what full sources can't take goes to the others
        share = {s: left * weights[s] / sum(weights[o] for o in open_ones) for s in open_ones}
        full = {s for s in open_ones if share[s] > 2 * total[s]}
        if not full:
            break
        targets |= {s: 2 * total[s] for s in full}
        left -= sum(2 * total[s] for s in full)
        open_ones -= full
    targets |= share
    taken = defaultdict(int)
    for row in found:
        assert row.target == pytest.approx(targets[row.source]) and row.source_size == total[row.source]
        assert 0 <= row.copies <= 2 or row.size == 0
        taken[row.source] += row.copies * row.size
    assert all(abs(taken[s] - targets[s]) <= 2 for s in targets if total[s] > 100)
    assert mix(docs.limit(0), "source", "size", "key").count() == 0


def test_heavier_documents_are_sampled_oftener(spark):
    docs = spark.range(4000).select("id", F.lit("s").alias("source"), F.lit(1).cast("long").alias("size"),
                                    F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("weight"))
    docs = docs.withColumn("key", sampling_key(F.col("weight"), "id"))
    mixed = mix(docs, "source", "size", "key", share=0.25, most=2.0).where("copies = 1")
    heavy = mixed.where("weight = 4").count() / mixed.count()
    assert 0.74 < heavy < 0.84  # four to one, a little less as the heavy ones run out


def test_empty_texts_have_a_weight(spark):
    texts = spark.createDataFrame([("",), (None,), ("word",), ("##",), ("#a",)], "text string")
    assert [r[0] for r in texts.select(readable_share(F.col("text"))).collect()] == [1, 1, 1, 0.05, 0.0625]


def test_mixed_documents_keep_their_columns(spark):
    rows = [(i, f"s{i % 3}", "some words", f"t{i}", -i, i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target string, Copies long, source_size long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.schema == docs.schema
    found = [tuple(r) for r in mixed.collect()]
    assert len(found) > 60 and set(found) <= set(rows)


def smallest_largest(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle, used, held = (low + high) // 2, 1, 0
        for size in sizes:
            if held + size > middle:
                used, held = used + 1, 0
            held += size
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return low


@pytest.mark.parametrize("copies", [1, 300])
def test_shards_are_the_smallest_possible(spark, copies):
    rows = [(i, 1 + i * i % 97, i // 2) for i in range(500)] + [(1000 + i, 50, 7) for i in range(copies)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, text long")
    found = sharding.shard_by_size(docs, "size", F.xxhash64("text"), 8, F.col("doc_id")).collect()
    places = {r.text: r.place for r in docs.select("text", F.xxhash64("text").alias("place")).distinct().collect()}
    group, shards, slots = Counter(), Counter(), defaultdict(list)
    for _, size, text in rows:
        group[places[text]] += size
    for row in found:
        shards[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert max(shards.values()) == smallest_largest([group[p] for p in sorted(group)], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.text, r.shard) for r in found}) == len(places) and len(found) == len(rows)
    assert sharding.shard_by_size(docs.limit(0), "size", F.xxhash64("text"), 8, F.col("doc_id")).count() == 0


def test_equal_groups_are_sharded(spark):
    docs = spark.range(22).withColumn("size", F.lit(100).cast("long"))
    found = sharding.shard_by_size(docs, "size", F.xxhash64("id"), 8, F.col("id")).groupBy("shard").count().collect()
    assert max(r["count"] for r in found) == 3 and sum(r["count"] for r in found) == 22


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(i, 200 + (i - 199) % 9) for i in range(200, 209)]
    links += [(5, 5), (-3, -9), (-3, -9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in range(200, 209)} | {-3: -9, -9: -9}


def test_neighbours_are_nearly_the_nearest(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(8, 24))
    vectors = [(i, (centres[i % 8] + random.normal(size=24) * 0.4).tolist()) for i in range(1500)]
    vectors += [(2000 + i, vectors[3][1]) for i in range(30)]  # copies tie
    odd = [(9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [None] * 24), (9400, [1.0, 2.0]), (9500, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in neighbours.nearest(table, F.col("vec_id") % 100 == 0, block=600, query_block=7).collect():
        found[row.query_id].append(row)
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    hits = 0
    for query in ids[ids % 100 == 0]:
        rows = sorted(found.pop(query), key=lambda r: r["rank"])
        distance = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert all(r.score == pytest.approx(distance[ids == r.vec_id][0], abs=1e-12) for r in rows)
        hits += len({r.vec_id for r in rows} & set(ids[best].tolist()))
    assert not found and hits >= 0.9 * 10 * 16
    few = neighbours.nearest(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]


RULES = (("allow", "org/"), ("block", "example.org/es/"))


def test_urls_follow_the_longest_rule(spark):
    urls = {"http://A.example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "https://example.org/en": ("example.org", "/en", "org/", "allow"),
            "ftp://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://x.org?q=/es/": ("x.org", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "://h#/p": ("h", "", None, "allow")}
    pages = spark.createDataFrame([(u, None, "old") for u in urls] * 2, "url string, good boolean, host string")
    found = url_filters.judge_urls(pages, RULES).collect()
    assert len(found) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in found)


def test_templates_known_as_bad_are_blocked(spark):
    rows = [(f"http://shop.example/{part}/{i}.html", None if i % 3 else part != "spin", part) for part in ("spin", "blog", "news") for i in range(120)]
    found = url_filters.judge_urls(spark.createDataFrame(rows, "url string, good boolean, part string"), ())
    verdicts = {(r.part, r.verdict): r["count"] for r in found.groupBy("part", "verdict").count().collect()}
    assert verdicts == {("spin", "block"): 120, ("blog", "allow"): 120, ("news", "allow"): 120}


def test_branches_may_differ_at_any_depth(spark):
    below = {"a/b/c": ("spam", "blog"), "a/b/c/d/e/f": ("junk", "news")}
    rows = [(f"http://deep.example/{above}/{part}/{i}", None if i % 3 else part == good, part)
            for above, (bad, good) in below.items() for part in (bad, good) for i in range(120)]
    rows.append(("http://deep.example/" + "x/" * 300, None, "far"))
    found = url_filters.judge_urls(spark.createDataFrame(rows, "url string, good boolean, part string"), ())
    verdicts = {(r.part, r.verdict): r["count"] for r in found.groupBy("part", "verdict").count().collect()}
    assert verdicts == {("spam", "block"): 120, ("blog", "allow"): 120, ("junk", "block"): 120, ("news", "allow"): 120,
                        ("far", "allow"): 1}


def arc(version, records):
    """A made-up ARC file."""
    about = f"{version} 0 made-up\nfields\n".encode()
    data = f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain {len(about)}\n".encode() + about + b"\n"
    for uri, mime, block in records:
        more = b"" if version == 1 else b"200 - - 0 a.arc "
        data += f"{uri} 192.0.2.1 20200102030405 {mime} ".encode() + more + str(len(block)).encode() + b"\n" + block + b"\n"
    return data


def test_archives_survive_the_conversion(spark, tmp_path):
    def page(n, body):
        return b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % n + body

    long = b"line\r\n\r\nWARC/1.1\r\n" * 100
    first = [("http://a.example/1", "text/html", page(1, long)), ("http://a.example/a b", "text/html", page(2, b"")),
             ("dns:a.example", "text/dns", b"192.0.2.7")]
    second = [("http://b.example/", "text/html", page(3, long)), ("http://b.example/s", "text/html", page(4, b"short")),
              ("http://b.example/t", "text/html", page(5, b"short"))]
    (tmp_path / "one.arc").write_bytes(arc(1, first) + arc(2, first[:1]))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc(2, second)))
    number = F.regexp_extract("http_header", r"X-Number: (\d+)", 1).try_cast("long")
    target = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    records = archives.read_arc(spark, str(tmp_path))
    assert records.count() == 10
    archives.convert(records, target, number)
    found = archives.read_warc(spark, target).withColumn("n", number).collect()
    assert Counter(r.record_type for r in found) == {"warcinfo": 3, "resource": 1, "response": 4, "revisit": 2}
    kept = next(r for r in found if r.n == 3)
    assert bytes(kept.payload) == long and kept.payload_digest == "sha1:" + hashlib.sha1(long).hexdigest()
    assert kept.date == "2020-01-02T03:04:05Z"
    assert all(r.refers_to == kept.record_id and r.payload_digest == kept.payload_digest for r in found if r.record_type == "revisit")
    assert {bytes(r.payload) for r in found if r.n in (2, 4, 5)} == {b"", b"short"}
    assert len({r.record_id for r in found}) == 10


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="declared"):
        list(archives.arc_records(arc(1, [("http://a.example/", "text/html", b"whole")])[:-4], "cut.arc"))
