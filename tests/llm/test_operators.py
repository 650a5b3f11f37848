"""The text operators against brute force, exact round trips and held-out labels, on small rows made up here."""

import base64
import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feederlake.llm import (byte_bpe, byte_dedup, digest_index, language_id, phrase_dedup, quality_grades, quality_rules,
                            repeated_windows, shingle_join, source_mix, toxicity)
from feederlake.llm.sorted_groups import connected_components
from feederlake.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot int, key string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, shared passages, runs of one word, odd and missing texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage = prose(90)
    out = [prose(rng.randint(1, 300)) + "." for _ in range(40)]
    out += [prose(20) + " " + passage + "\n" + prose(20) for _ in range(6)]
    for text in out[:8]:
        changed = text.split()
        changed[len(changed) // 2] = "Changed"
        out += [text.upper(), " ".join(changed)]
    return out + ["la " * 300, "la " * 200 + "end", "ab" * 700, "ab" * 900, "x", "x", "", None, " \t\n", "one two three",
                  "One  two three", "日本語 \U0001f600 don't", "1 2 3", "a\x0bb\x0cc", "line |  a | b | c | d\n" * 20, "y" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k * 3, t, None if k % 11 == 0 else "en", None if k % 7 == 0 else f"src{k % 3}", None, 1, "k") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def repeated(sequences, window):
    count = Counter(tuple(s[k:k + window]) for s in sequences for k in range(len(s) - window + 1))
    for s in sequences:
        gone = [False] * len(s)
        for k in range(len(s) - window + 1):
            if count[tuple(s[k:k + window])] > 1:
                gone[k:k + window] = [True] * window
        yield gone


def test_repeated_phrases_go(docs, texts, empty):
    got = {r.doc_id: r for r in phrase_dedup.remove_repeated_phrases(docs).collect()}
    sequences = [words_of(t) for t in texts]
    for k, (words, gone) in enumerate(zip(sequences, repeated(sequences, 35), strict=True)):
        row = got[3 * k]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert row.clean_text == " ".join(w for w, g in zip(words, gone, strict=True) if not g)
    assert phrase_dedup.remove_repeated_phrases(empty).count() == 0


def test_repeated_bytes_go(docs, texts, empty):
    got = {r.doc_id: r for r in byte_dedup.remove_repeated_bytes(docs).collect()}
    sequences = [(t or "").encode() for t in texts]
    for k, (raw, gone) in enumerate(zip(sequences, repeated(sequences, 400), strict=True)):
        row = got[3 * k]
        assert bytes(row.kept) == bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        assert row.n_spans == sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        assert row.n_removed == sum(gone)
    assert byte_dedup.remove_repeated_bytes(empty).count() == 0


def test_no_task_compares_more_text_of_one_name_than_set(docs, texts, monkeypatch):
    limit, compare = 3000, repeated_windows.equal_windows

    def watched(window, unit):
        def run(batches):
            def checked():
                units = Counter()
                for batch in batches:
                    for name, n in zip(batch.column("name").to_pylist(), batch.column("n").to_pylist(), strict=True):
                        units[name] += n + window - 1
                        assert units[name] <= limit
                    yield batch
            return compare(window, unit)(checked())
        return run

    monkeypatch.setattr(repeated_windows, "equal_windows", watched)
    monkeypatch.setattr(repeated_windows, "GROUP_UNITS", limit, raising=False)
    test_repeated_bytes_go(docs, texts, docs.limit(0))
    monkeypatch.setattr(repeated_windows, "GROUP_UNITS", 0)  # every window counted by itself
    test_repeated_bytes_go(docs, texts, docs.limit(0))
    test_repeated_phrases_go(docs, texts, docs.limit(0))


def test_near_duplicates_match_all_pairs(docs, texts, empty, monkeypatch):
    sets = []
    for t in texts:
        w = words_of((t or "").translate(LOWER))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    top, links = list(range(len(sets))), [0] * len(sets)
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((top[a], top[b]))
                top = [low if x == high else x for x in top]
    for size in (shingle_join.SLICE, 1):  # also with every group cut into slices
        monkeypatch.setattr(shingle_join, "SLICE", size)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in shingle_join.near_duplicates(docs).collect()}
        assert got == {3 * k: (len(s), 3 * top[k], links[k]) for k, s in enumerate(sets)}
    assert shingle_join.near_duplicates(empty).count() == 0


def test_components_of_chains_stars_and_rings(spark):
    chain = [(k, k + 1) for k in range(0, 20)]
    star = [(50, k) for k in range(30, 50)]
    ring = [(k, k % 10 + 61) for k in range(61, 71)]
    links = chain[::-1] + star + ring + [(90, 91), (91, 90), (95, 95)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == ({k: 0 for k in range(21)} | {k: 30 for k in range(30, 51)} | {k: 61 for k in range(61, 71)}
                   | {90: 90, 91: 90})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_copies_and_a_second_batch(spark, docs, texts, empty):
    index = run_dir(spark, "test-index")
    got = {r.doc_id: r for r in digest_index.deduplicate(docs, index).collect()}
    key = [(t or "").translate(LOWER) for t in texts]
    for k, text in enumerate(key):
        same = [j for j, x in enumerate(key) if x == text]
        assert (got[3 * k].keep_id, got[3 * k].group_size, got[3 * k].kept) == (3 * max(same), len(same), k == max(same))
        assert got[3 * k].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    more = docs.withColumn("doc_id", F.col("doc_id") + 10_000)
    assert digest_index.deduplicate(more, index).where("kept").count() == 0
    assert digest_index.drop_copies(docs, run_dir(spark, "test-index")).count() == len(set(key))

    # A new session finds the folder, but no table, and may ask for another number of buckets.
    name, buckets = digest_index.open_index(spark, index)
    spark.sql(f"DROP TABLE {name}")
    assert digest_index.deduplicate(more, index, buckets // 8).where("kept").count() == 0
    assert digest_index.deduplicate(empty, run_dir(spark, "test-index")).count() == 0


def test_quality_figures_and_columns(docs, texts, empty):
    got = {r.doc_id: r.quality for r in quality_rules.document_figures(docs).collect()}
    for k, text in enumerate(texts):
        w = words_of(text)
        seen = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        covered = {i + j for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        q = got[3 * k]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert q.n_dup_lines == len(lines) - len(set(lines))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert q.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    kept = quality_rules.apply_quality_rules(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < len(texts)
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_a_notice_goes_and_a_mention_stays(spark):
    # Made-up articles: one long line that mentions a notice, and short notices of their own.
    rng = random.Random(5)
    article = " ".join("".join(rng.choices("abcde", k=6)) for _ in range(200))
    mention = f"{article} Their Privacy Policy changed. {article[::-1]}"
    notices = "All rights reserved.\nThis work is licensed under the GNU General Public License, version 3."
    rows = [(1, mention), (2, f"{mention}\n{notices}"), (3, notices)]
    kept = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: mention, 2: mention}


def test_bpe_equals_a_reference_encoder_and_round_trips(docs, texts, empty):
    tiktoken = pytest.importorskip("tiktoken")
    path = byte_bpe.default_vocabulary()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_documents(docs, path).collect():
        text = texts[row.doc_id // 3] or ""
        assert row.ids == encoder.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert byte_bpe.token_digests(empty, path).count() == 0


def test_budgets_go_to_siblings_first():
    tokens = {("a", "en", "x"): 10, ("a", "en", "y"): 1000, ("b", "en", "z"): 1000}
    got = source_mix.leaf_budgets(tokens, {}, 400, 1)
    assert got == pytest.approx({("a", "en", "x"): 10, ("a", "en", "y"): 190, ("b", "en", "z"): 200})
    got = source_mix.leaf_budgets(tokens | {("a", "en", "y"): 20}, {}, 400, 2)
    assert got == pytest.approx({("a", "en", "x"): 20, ("a", "en", "y"): 40, ("b", "en", "z"): 340})


def test_mix_takes_whole_epochs_and_a_prefix(docs, texts, empty):
    got = source_mix.mix_sources(docs, F.lit("all"), {("all", "unknown"): 0.0}, 1.5, 4).collect()
    assert len(got) == len(texts) and {r.copies for r in got if r.language == "unknown"} == {0}
    total = sum(r.n_tokens for r in got)
    longest = max(r.n_tokens for r in got)
    leaves = len({(r.language, r.source) for r in got})
    assert 1.5 * total <= sum(r.n_tokens * r.copies for r in got) <= 1.5 * total + leaves * longest
    assert source_mix.mix_documents(empty).count() == 0


def test_mix_keeps_documents_without_a_listed_language(spark):
    # Made-up documents: most in English, a few without a language or in one that has no weight of its own.
    rows = [(k, "some words " * 20, {0: None, 1: "it"}.get(k, "en"), "src1", None, 1, "k") for k in range(100)]
    got = source_mix.mix_documents(spark.createDataFrame(rows, SCHEMA), max_epochs=1).collect()
    assert {r.doc_id for r in got if r.language != "en" and r.copies == 1} == {0, 1}
    tokens = {("curated", language, "src1"): 1000 for language in ("en", "it", "unknown")}
    budgets = source_mix.leaf_budgets(tokens, source_mix.WEIGHTS, 600, 1)
    assert budgets == pytest.approx(dict(zip(tokens, (500, 50, 50), strict=True)))


def test_mix_raises_the_share_of_curated_text(spark):
    # Made-up documents: the crawl has a quarter of all tokens.
    rows = [(k, "some words " * 20, "en", "src0" if k % 4 == 0 else "src1", None, 1, "k") for k in range(200)]
    got = source_mix.mix_documents(spark.createDataFrame(rows, SCHEMA)).groupBy("domain").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("n")).collect()
    taken = {r.domain: r.n for r in got}
    assert taken["curated"] / sum(taken.values()) == pytest.approx(6 / 7, abs=0.01)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts in two invented languages; some hold an invented insult, also with characters put in."""
    rng = random.Random(3)
    rows = []
    for k in range(600):
        lang = "aa" if k % 2 else "bb"
        parts = ("ka", "lo", "mi", "tu", "re") if k % 2 else ("sch", "ein", "ung", "ber", "heit")
        words = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(80)]
        toxic = int(k % 5 == 0)
        for at in (10, 40, 60) if toxic else ():
            words[at] = rng.choice(["grubnak", "grub.nak", "grubxnak", "vozzle"])
        bad = int(k % 7 == 0)
        rows.append((k, " ".join(w + "$$" for w in words) if bad else " ".join(words), lang, toxic, 0 if bad else 2 - toxic))
    return spark.createDataFrame([*rows, (1000, None, None, None, None), (1001, "12 !", "aa", None, None)],
                                 "doc_id long, text string, lang string, toxic int, grade int")


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_languages_of_held_out_texts(labelled, empty):
    truth = {r.doc_id: r.lang for r in labelled.collect()}
    got = {r.doc_id: r for r in language_id.identify_languages(labelled, language_id.learn_languages(labelled)).collect()}
    assert {got[1000].lang_pred, got[1001].lang_pred} == {"und"}
    tested = [k for k in truth if k < 1000 and held_out(k)]
    assert np.mean([got[k].lang_pred == truth[k] for k in tested]) > 0.97
    assert language_id.identify_languages(labelled, language_id.learn_languages(empty)).where("lang_pred <> 'und'").count() == 0


def test_toxicity_of_held_out_texts(labelled, empty):
    sample = toxicity.labelled_sample(labelled, labelled.select("doc_id", F.col("toxic").alias("label")), 500)
    truth = {r.doc_id: r.toxic for r in labelled.collect()}
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(labelled, toxicity.learn_toxicity(sample)).collect()}
    assert all(0 <= score <= 1 for score in got.values())
    tested = [k for k in truth if k < 1000 and held_out(k)]
    assert np.mean([(got[k] >= 0.7) == truth[k] for k in tested]) > 0.95
    assert toxicity.score_toxicity(empty, None).count() == 0


def test_grades_of_held_out_texts(labelled, empty):
    sample = quality_grades.labelled_sample(labelled, labelled.select("doc_id", F.col("grade").alias("label")), 300)
    truth = {r.doc_id: r.grade for r in labelled.collect()}
    got = {r.doc_id: r for r in quality_grades.grade_documents(labelled, quality_grades.learn_grades(sample)).collect()}
    assert got[1000].expected_grade == 0
    tested = [k for k in truth if k < 1000 and held_out(k)]
    assert all(got[k].p_grade_1 >= got[k].p_grade_2 for k in tested)
    assert np.mean([(got[k].p_grade_1 >= 0.5) == (truth[k] > 0) for k in tested]) > 0.95
    assert quality_grades.grade_documents(empty, {"grades": [0]}).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, empty):
    import corpus_pipeline
    assert "TOKENIZER_DIR" in os.environ
    for table in (docs, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, "").columns == docs.columns


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, docs, labelled):
    """The same texts as stored tables, and some labelled ones."""
    root = run_dir(spark, "test-tables")
    known = labelled.select((F.col("doc_id") + 10_000).alias("doc_id"), "text", "lang", F.lit("src1").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.select(known.columns).unionByName(known).write.parquet(f"{root}/documents.parquet")
    labelled.select((F.col("doc_id") + 10_000).alias("doc_id"), (F.col("grade") > 0).cast("int").alias("quality"), "toxic").write.parquet(f"{root}/labels.parquet")
    return root


def test_jobs_over_stored_tables(spark, folder):
    """Every job returns a row per document, with digests of what its operator gives and the held-out third marked."""
    table = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = lambda job: {r.doc_id: r for r in job(spark, folder).collect()}
    got = {job: rows(job) for job in (phrase_dedup.unrepeated_phrases, byte_dedup.unrepeated_bytes, byte_bpe.tokenized_documents,
                                      digest_index.exact_copies, shingle_join.near_duplicate_documents, quality_rules.quality_report,
                                      toxicity.document_toxicity, language_id.document_languages, quality_grades.document_grades,
                                      source_mix.source_mixture)}
    assert all(set(found) == set(table) for found in got.values())
    ids = sorted(table)
    for job, words, window, kept in ((phrase_dedup.unrepeated_phrases, [words_of(table[k].text) for k in ids], 35, " ".join),
                                     (byte_dedup.unrepeated_bytes, [(table[k].text or "").encode() for k in ids], 400, bytes)):
        for k, units, gone in zip(ids, words, repeated(words, window), strict=True):
            assert got[job][k].kept_sha256 == sha(kept(w for w, g in zip(units, gone, strict=True) if not g))
    for k, r in table.items():
        assert got[byte_bpe.tokenized_documents][k].decoded_sha256 == sha(r.text or "")
        assert got[digest_index.exact_copies][k].text_sha256 == sha((r.text or "").translate(LOWER))
        for job in (toxicity.document_toxicity, language_id.document_languages, quality_grades.document_grades):
            assert got[job][k].held_out == held_out(k)


def test_pipeline_over_stored_tables(spark, folder):
    import corpus_pipeline
    out = corpus_pipeline.run(spark, folder).collect()
    assert out and all(r.n_tokens == len(r.ids) > 0 and r.text for r in out) and len({r.doc_id for r in out}) == len(out)
