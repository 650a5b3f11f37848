"""Vector clusters, web archives and the dataset manifest against plain Python versions, on small rows made up here."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from feederlake.llm import merkle_manifest, vector_clusters, web_archive
from feederlake.session import run_dir


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def full_search(vectors, centres, rounds):
    """Clusters of integer vectors, with every distance computed."""
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for v in vectors:
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k], strict=True)] if k in members else c for k, c in enumerate(centres)]
    return [nearest(v)[::-1] for v in vectors], centres


@pytest.mark.parametrize("centroids", [1, 2, 9])
def test_clusters_equal_a_full_search(spark, centroids):
    rng = random.Random(4)
    spots = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(12)]
    rows = [(k, [x + rng.gauss(0, 0.1) for x in rng.choice(spots)]) for k in range(400)]
    rows += [(k, [0.5, 0.5, 0.0, -0.25]) for k in range(400, 600)]  # one very common vector, and ties on a coarse grid
    rows += [(k, [rng.choice([0.0, 0.5]) for _ in range(4)]) for k in range(600, 700)]
    odd = [(700, None), (701, [1.0]), (702, [1.0, None, 0.0, 0.0]), (703, [1.0, math.nan, 0.0, 0.0]), (704, [math.inf, 0.0, 0.0, 0.0]), (0, rows[0][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(3)
    whole = [(k, [math.floor(256 * x) for x in v]) for k, v in [*rows, odd[-1]]]
    want, centres = full_search([v for _, v in whole], [v for _, v in sorted(whole, key=lambda r: (r[0], r[1]))][:centroids], 3)
    got, found = vector_clusters.cluster_vectors(table, F.col("vec_id"), centroids, 3, dimensions=4)
    assert found.tolist() == centres
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got.collect()) == sorted((k, *w) for (k, _), w in zip(whole, want, strict=True))


def test_clusters_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [5.0, 5.0])], "vec_id long, embedding array<float>")
    got, centres = vector_clusters.cluster_vectors(table, F.col("vec_id"), dimensions=2)
    assert {(r.vec_id, r.cluster, r.distance) for r in got.collect()} == {(1, 0, 0), (2, 1, 0)} and len(centres) == 2
    got, centres = vector_clusters.cluster_vectors(table.limit(0), F.col("vec_id"), dimensions=2)
    assert got.count() == len(centres) == 0


#: Made-up payloads, some of which hold what looks like records or their ends.
PAYLOADS = [
    "<p>one</p>" * 40, "<p>one</p>" * 40, "small", "small", "", None, "é日本\U0001f600" * 30, "<p>two</p>" * 40, "<p>one</p>" * 40,
    "ends with line ends\r\n" * 9 + "\r\n\r\n", "\r\n\r\nstarts with them" * 9,
    "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nfalse\r\n\r\n" * 6,
    "text\r\n\r\nWARC/1.1\r\nContent-Length: 1000000\r\n\r\nfar beyond the payload" * 5, "x\r\n\r\nWARC/1.", "y" * 3000,
]


@pytest.mark.parametrize("split", ["64m", "150b"])
def test_archives_give_back_every_page(spark, split, monkeypatch):
    rows = [(k, f"http://example.org/{k} \r\n" if k % 3 else None, p, 1) for k, p in enumerate(PAYLOADS * 2)]
    pages = spark.createDataFrame([*rows, (None, None, PAYLOADS[0], 1)], "page_id long, url string, payload string, size int").repartition(2)
    folder = run_dir(spark, "test-archives")
    web_archive.write_archives(pages, folder)
    fresh = type(spark).newSession

    def small_splits(session):
        out = fresh(session)
        out.conf.set("spark.sql.files.maxPartitionBytes", split)
        return out

    monkeypatch.setattr(type(spark), "newSession", small_splits)
    got = {r.record_id: r for r in web_archive.read_archives(spark, folder).collect()}
    assert len(got) == len(rows) + 1 and bytes(got["urn:page:"].payload).decode() == PAYLOADS[0]
    for k, url, payload, _ in rows:
        raw, r = (payload or "").encode(), got[f"urn:page:{k}"]
        first = min(j for j, _, p, _ in rows if (p or "") == (payload or ""))
        again = len(raw) >= 100 and first != k
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:page:{first}") if again else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(raw), sha(raw)) and (r.payload is None if again else bytes(r.payload) == raw)
        assert r.url == (url and f"http://example.org/{k}%20")


def test_no_pages_and_a_broken_archive(spark):
    folder = run_dir(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, payload string"), folder)
    assert web_archive.read_archives(spark, folder).count() == 0
    spark.createDataFrame([("WARC/1.1\r\nContent-Length: 100\r\n\r\ntoo short",)], "value string").write.mode("append").text(folder)
    with pytest.raises(ValueError, match="breaks off"):
        web_archive.read_archives(spark, folder)


def reduced(level):
    """All levels of a tree, up to its root."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][k:k + 3])) for k in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, k):
    for level in levels[:-1]:
        yield level[k - k % 3:k], level[k + 1:k - k % 3 + 3]
        k //= 3


@pytest.mark.parametrize("band", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, band):
    rng = random.Random(band)
    sizes = {None: 4, "a": 28, "é": 1, "b": 9, "": 2}
    rows, k = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            k += rng.randint(1, 9)
            rows.append((k, rng.choice([None, "", "two\nlines", "one line é"]), rng.choice([None, "en"]), source, rng.choice([None, 3]), "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, tree string").repartition(4)
    got = {r.doc_id: r for r in merkle_manifest.dataset_manifest(docs, F.replace("text", F.lit("\n"), F.lit("")), band).collect()}
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha("".join(map(part, (r[0], r[3], r[2], r[4], text))))
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = [reduced([leaf(r, r[1]) for r in sorted(r for r in rows if r[3] == s)]) for s in order]
    top = reduced([t[-1][0] for t in trees])
    assert len(got) == len(rows)
    for at, (source, tree) in enumerate(zip(order, trees, strict=True)):
        for k, r in enumerate(sorted(r for r in rows if r[3] == source)):
            path = [*siblings(tree, k), *siblings(top, at)]
            folded = leaf(r, r[1] and r[1].replace("\n", ""))
            for before, after in path:
                folded = sha("".join([*before, folded, *after]))
            proof = sha("".join("".join(before + after) for before, after in path))
            assert tuple(got[r[0]]) == (r[0], leaf(r, r[1]), tree[-1][0], top[-1][0], proof, folded, "\n" not in (r[1] or ""))


def test_manifest_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1, "x", None, "a", 1)] * 2 + [(None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    got = merkle_manifest.dataset_manifest(docs).collect()
    assert len(got) == 3 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert merkle_manifest.dataset_manifest(docs.limit(0)).count() == 0
