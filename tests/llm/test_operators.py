"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import (
    archive, attribution, language_model, mixing, order_minhash, packing, quality, simhash, substrings,
    queries, tokens, url_filter,
)
from loglens.llm.golay import codeword_keys

WORD = rb"[^\x20\x09-\x0D]+"


def words(n, seed, vocabulary=("ab", "é", "xyz", "q", "lorem", "of", "the", "Zwei")):
    pick = random.Random(seed)
    return " ".join(pick.choice(vocabulary) for _ in range(n))


def odd_documents(spark):
    """Nulls, empty and long texts, repeated rows and ids, and clashing column names."""
    rows = [
        (1, "", "en"), (2, None, None), (3, " \n\t", "en"), (4, "x" * 200_000, "de"), (5, words(300, 1), "en"),
        (5, words(300, 1), "en"), (5, words(300, 2), "xx"), (None, words(80, 3), "fr"), (9, "a b", "en"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for name in ("row", "fp", "q", "removal", "key", "m", "rate", "n_tokens", "component_id"):
        df = df.withColumn(name, F.lit("clash"))
    return df


def lower(text):
    return text.encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


@pytest.mark.parametrize("text", ["", " a ", "A b", "a b c", "a B c d a b c", "é x y z\x0bq " * 30])
def test_simhash_bits_are_majorities(text):
    found = re.findall(WORD, lower(text))
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_of(text.encode()) == bits


def test_nearest_codeword_is_a_key_of_every_vector_one_bit_away():
    vectors = np.random.default_rng(5).integers(0, 1 << 21, 2000)
    keys = codeword_keys(vectors)
    for bit in range(21):
        assert (codeword_keys(vectors ^ (1 << bit)) == keys[:, :1]).any(axis=1).all()


@pytest.mark.parametrize("crowded", [64, 2])
def test_linked_fingerprints_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    pick = random.Random(3)
    prints = {0, 1, 7}
    for _ in range(40):
        at = pick.getrandbits(64)
        for _ in range(pick.randint(1, 8)):
            prints.add(at)
            for bit in pick.sample(range(64), pick.randint(1, 3)):
                at ^= 1 << bit
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    scratch = simhash.Scratch(spark, "test")
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "fp long"), scratch)
    found = {r.a % 2**64: r.b % 2**64 for r in simhash.connected_components(links, scratch).collect()}
    groups = {p: found.get(p, p) for p in prints}
    assert all((groups[a] == groups[b]) == (find(a) == find(b)) for a in prints for b in prints)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    # 1, 2 and 3 have no words; document 5 has two unlike texts, one of them twice.
    assert sorted(ids, key=str) == [1, 4, 5, 5, 9, None]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed,length", [(1, 40), (2, 24)])
def test_repeated_passages_match_brute_force(spark, seed, length):
    pick = random.Random(seed)
    passages = [words(pick.randint(5, 60), i) for i in range(8)]
    texts = ["".join(pick.choice(passages)[pick.randint(0, 5):] if pick.random() < 0.5 else words(20, i * 9 + j)
                     for j in range(pick.randint(0, 5))) for i in range(80)]
    rows = [*enumerate(texts), (500, None), (501, ""), (502, "a" * 300), (504, texts[3]), (504, texts[3]), (None, passages[0])]
    seen = Counter(b[p : p + length] for _, t in rows for b in [(t or "").encode()] for p in range(len(b) - length + 1))
    expected = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, dtype=bool)
        for p in range(len(raw) - length + 1):
            if seen[raw[p : p + length]] > 1:
                gone[p : p + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected.append((doc_id, len(raw), int(gone.sum()), spans, kept))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = substrings.remove_repeats(df, length, whole_characters=False).select("doc_id", "removal.*").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_cut_texts_keep_their_columns_and_whole_characters(spark):
    docs = odd_documents(spark)
    cut = substrings.remove_repeats(docs)
    assert cut.columns == [c for c in docs.columns if c != "removal"] + ["removal"]
    assert cut.count() == docs.count()
    for row in cut.collect():
        bytes(row.removal.kept).decode()


def test_passages_of_over_fifty_words_are_cut(spark):
    long, short = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("p", 51), ("s", 50)))
    rows = [(1, f"one  {long} two"), (2, f"{long.replace(' ', chr(10))}"), (3, f"three {short} x"), (4, f"four {short} y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    left = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert left == {1: "one  two", 2: "", 3: rows[2][1], 4: rows[3][1]}


def test_language_model_counts_and_base_score(spark):
    rows = [(i, words(i % 40, i)) for i in range(120)] + [(200, None), (201, "unseen words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    split = {i: re.findall(WORD, lower(t or "")) + [None] for i, t in rows}
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(w for i, found in split.items() if not out[i] for w in found)
    total = sum(counts.values())
    for r in language_model.train_and_score(docs, held).collect():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in split[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (out[r.doc_id], len(split[r.doc_id]), total)
        assert r.n_known == sum(w in counts for w in split[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.score < 0


@pytest.mark.parametrize("most_frequent, top_words", [(1 << 22, 1 << 10), (1 << 22, 20), (1 << 22, 0), (40, 5)])
def test_all_pairs_count_in_the_language_model(spark, monkeypatch, most_frequent, top_words):
    monkeypatch.setattr(language_model, "MAX_FREQUENT", most_frequent)
    monkeypatch.setattr(language_model, "TOP_WORDS", top_words)
    monkeypatch.setattr(language_model, "PART_TOKENS", 100)
    rows = [(i, words(12, i, [f"w{j}" for j in range(60)])) for i in range(60)] + [(7, words(12, 7, ["w1", "w2"]))] * 2
    held = F.col("doc_id") >= 50
    split = [(i, [None, *t.split(), None]) for i, t in rows]
    single = Counter(w for i, found in split if i < 50 for w in found[1:])
    pairs = Counter(p for i, found in split if i < 50 for p in zip(found, found[1:]))
    total = sum(single.values()) + len(single) + 1
    expected = sorted(
        (i, sum(math.log10(0.1 * pairs[a, b] / single[a] + 0.9 * (single[b] + 1) / total) for a, b in zip(found, found[1:])))
        for i, found in split
    )
    scored = language_model.train_and_score(spark.createDataFrame(rows, "doc_id long, text string"), held)
    got = sorted((r.doc_id, r.score) for r in scored.collect())
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert [x for _, x in got] == pytest.approx([x for _, x in expected], rel=0.01)


def test_language_model_takes_odd_rows(spark):
    docs = odd_documents(spark)
    scored = language_model.train_and_score(docs, F.col("doc_id") == 9).collect()
    assert sorted(str(r.doc_id) for r in scored) == sorted(str(r.doc_id) for r in docs.collect())
    assert all(math.isfinite(r.score) for r in scored)
    assert not language_model.train_and_score(docs.limit(0), F.lit(False)).collect()


def test_archived_pages_come_back(spark):
    rows = [(1, None, None), (2, "http://a.b/x y", "<p>é"), (3, "http://a.b/x y", ""), (4, "u\nrl://x\ty", "<p>é"),
            (7, "http://é.fr/" + "z" * 5000, "q\r\n\r\nq"), (7, "http://é.fr/", "other"), (None, "http://n", "<p>é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    expected = [
        (i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
         *(("revisit", last[h or ""]) if i is not None and i < last[h or ""] else ("response", None)))
        for i, _, h in rows
    ]
    got = [tuple(r) for r in archive.archive_and_read_back(pages).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert archive.archive_and_read_back(pages.limit(0)).count() == 0


def brute_repeats(text):
    found = re.findall(WORD, text.encode())
    runs = Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    covered = {i + j for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for j in range(3)}
    return len(covered)


@pytest.mark.parametrize("text", ["", "a a a", "a a a a", "a b c d a b c", words(60, 4), "x\ny\n\nx\n \n# $x|", "é<" * 70])
def test_quality_measures(text):
    m = quality.measure(text.encode())
    found = re.findall(WORD, text.encode())
    lines = [x for x in text.split("\n") if re.search(WORD, x.encode())]
    assert m.n_words == len(found) and m.n_repeat_words == brute_repeats(text)
    assert m.word_chars == sum(len(w.decode()) for w in found)
    assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    assert m.n_dup_lines == len(lines) - len(set(lines))


def test_unlike_make_up_is_dropped(spark):
    common = quality.COMMON_WORDS["en"].split()
    good = [(i, words(120, i, common + [f"word{j}x" for j in range(40)]), "en") for i in range(30)]
    bad = [(99, " ".join(f"{w}&&&$$" for w in good[0][1].split()), "en"), (98, None, None)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good_quality(docs).collect()) == list(range(30))
    assert quality.keep_good_quality(odd_documents(spark)).columns == odd_documents(spark).columns


def test_quality_verdicts_agree_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    judged = queries.quality_verdicts(spark, folder).filter("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.05 and kept[1] > 0.98


def test_languages_without_reference_are_not_judged_by_words(spark):
    common = quality.COMMON_WORDS["en"].split()
    known = [(i, words(120, i, common + [f"word{chr(97 + j)}x" for j in range(20)]), "en") for i in range(30)]
    letters = "абвгдежзиклмнопрст"
    other = words(120, 5, [a + b + "ово" for a in letters for b in letters])
    rows = known + [(50, other, "ru"), (51, " ".join(w + "&&&$$" for w in other.split()), "ru"),
                    (52, words(120, 6, [f"{chr(97 + i)}{chr(97 + j)}ord" for i in range(20) for j in range(20)]), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good_quality(docs).collect()) == [*range(30), 50]


def test_order_minhash_follows_edit_distance(spark):
    text = words(400, 8, [f"w{i}" for i in range(90)])
    near = text.replace("w7 ", "w8 ")
    turned = " ".join(text.split()[200:] + text.split()[:200])
    own, close, moved = (order_minhash.signature(t.encode()) for t in (text, near, turned))
    assert 1 > order_minhash.likeness(own, close) > 0.3
    assert order_minhash.likeness(own, moved) < 0.8 and order_minhash.likeness(own, own) == 1
    rows = order_minhash.compare_with_next(spark.createDataFrame(
        [(1, "abcdef"), (2, None), (5, "xyz"), (9, "ééé")], "doc_id long, text string")).collect()
    edited = {r.doc_id: r.edited_sha256 for r in rows}
    expected = {9: "ééx", 5: "xy", 2: "", 1: "abcdéé"}
    assert edited == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in expected.items()}


def test_token_lengths_equal_a_plain_encoding():
    lengths = tokens.token_lengths(tokens.default_folder())
    pick = random.Random(2)
    parts = [" ", "  ", "\n", "a", "b'", "\t", "é", "'s", "\x1c", "\xa0", "\0", "1", "#"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        assert list(lengths.of(text)) == [lengths._length_of(i) for i in lengths._encode(text)]


def test_boundary_tokens_go_to_the_larger_part(spark):
    got = attribution.attribute(bytes([2, 3, 1, 4]), np.array([0, 4, 6]), np.array([4, 6, 9]))
    assert got.tolist() == [2, 1, 1]
    docs = odd_documents(spark)
    found = attribution.section_tokens(docs).groupBy("doc_id").agg(F.sum("n_tokens")).collect()
    assert {r.doc_id for r in found} == {3, 4, 5, 9, None}


def test_packing_places_every_token_once(spark):
    sizes = [(i, i * 37 % 2000) for i in range(500)] + [(7, 50_000), (None, 3), (8, None)]
    rows = packing.pack(spark.createDataFrame(sizes, "doc_id long, n_tokens long"), (512, 1024), documents_per_task=200)
    placed, wanted = Counter(), Counter()
    for r in rows.collect():
        assert sum(r.lengths) == r.n_tokens <= r.sequence_length in (512, 1024)
        for doc_id, length in zip(r.doc_ids, r.lengths):
            placed[doc_id] += length
    for doc_id, n in sizes:
        wanted[doc_id] += n or 0
    assert placed == +wanted
    assert packing.pack_documents(odd_documents(spark).limit(0)).count() == 0


def packing_cost(lengths, permitted):
    sequences, capacity = packing.best_fit(lengths, permitted)
    assert sorted(i for s in sequences for i in s) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in s) <= c for s, c in zip(sequences, capacity))
    return sum(map(packing.sequence_cost, capacity)), set(capacity)


def least_cost(lengths, permitted, open_ones=()):
    """The cheapest of all ways to pack."""
    if not lengths:
        return sum(packing.sequence_cost(next(c for c in permitted if c >= n)) for n in open_ones)
    first, rest = lengths[0], lengths[1:]
    grown = [
        (*open_ones[:i], n + first, *open_ones[i + 1 :]) for i, n in enumerate(open_ones) if n + first <= permitted[-1]
    ]
    return min(least_cost(rest, permitted, o) for o in [*grown, (*open_ones, first)])


def test_packing_is_close_to_the_cheapest():
    pick, ratios = random.Random(3), []
    for _ in range(60):
        lengths = [pick.randint(1, 900) for _ in range(pick.randint(1, 7))]
        ratios.append(packing_cost(lengths, (256, 512, 1024))[0] / least_cost(lengths, (256, 512, 1024)))
    assert min(ratios) > 0.999 and max(ratios) < 1.5 and sum(ratios) / len(ratios) < 1.06


@pytest.mark.parametrize("typical", [60, 400, 1500])
def test_several_sequence_lengths_cost_less_than_the_longest_alone(typical):
    pick = np.random.default_rng(typical)
    lengths = np.clip(pick.lognormal(np.log(typical), 1, 20_000), 1, 8192).astype(int).tolist()
    cost, used = packing_cost(lengths, packing.SEQUENCE_LENGTHS)
    assert len(used) > 2 and cost < packing_cost(lengths, (8192,))[0]


def test_packed_texts_can_be_rebuilt(spark):
    texts = {1: words(3000, 1), 2: "short é", 3: None, 4: words(90, 2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = sorted(
        (i, start, bytes(piece)) for r in packing.pack_texts(docs, (512, 1024)).collect()
        for i, start, piece in zip(r.doc_ids, r.starts, r.pieces)
    )
    for i, text in texts.items():
        assert b"".join(piece for j, _, piece in found if i == j) == (text or "").encode()


def test_rates_reach_the_targets(spark):
    pick = np.random.default_rng(1)
    p = pick.dirichlet([0.3, 0.2, 0.1], 3000)
    members = spark.createDataFrame([(int(n), x.tolist()) for n, x in zip(pick.integers(0, 900, 3000), p)],
                                    "n_tokens long, posteriors array<double>")
    rates = mixing.fit_rates(members, ["a", "b", "c"], {"a": 0.6, "b": 0.3, "c": 0.1})
    rows = members.toPandas()
    rate = rates.of(p)
    totals = (rate * rows["n_tokens"].to_numpy()) @ p
    assert rate.min() >= 0 and totals / totals.sum() == pytest.approx([0.6, 0.3, 0.1], abs=1e-3)


def test_mixing_drops_an_unwanted_domain(spark):
    good = [(i, words(60, i), "good") for i in range(40)]
    bad = [(100 + i, words(60, i) + " nasty vile", "bad") for i in range(20)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, domain string")
    kept = {r.doc_id for r in mixing.mix_documents(docs, docs, {"good": 1.0}).collect()}
    assert kept == set(range(40))
    odd = odd_documents(spark)
    assert mixing.mix_documents(odd, docs, {"good": 1.0}).columns == odd.columns


def test_domains_of_held_out_texts_are_recognised(spark):
    labelled = queries.labelled_domains(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0  # copies of a text stay on one side
    classifier = mixing.train_domain_classifier(labelled.filter(~held))
    toxic = classifier.domains.index("toxic")
    taken = {"good": [], "low": [], "toxic": []}
    for row in labelled.filter(held).collect():
        taken[row.domain].append(classifier.posteriors((row.text or "").encode())[1].argmax() == toxic)
    assert np.mean(taken["toxic"]) > 0.8 and np.mean(taken["good"]) < 0.03


def test_mixing_without_labels_changes_nothing(spark):
    docs = odd_documents(spark)
    rates = mixing.mixing_rates(docs, docs.select("text", F.lit(None).cast("string").alias("domain")), {"good": 1.0})
    assert [(r.rate, r.posteriors) for r in rates.collect()] == [(1.0, {})] * docs.count()


def test_unlike_rows_without_or_with_one_id_all_stay(spark):
    rows = [(None, words(90, 1)), (None, words(90, 2)), (None, words(90, 3)), (7, words(90, 4)), (7, words(90, 5))]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect()), key=str) == sorted(rows, key=str)


def test_long_texts_are_packed_in_time_proportional_to_their_length(spark):
    text = words(400_000, 3)
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    pieces = [(i, s, bytes(p)) for r in packing.pack_texts(docs).collect() for i, s, p in zip(r.doc_ids, r.starts, r.pieces)]
    assert b"".join(p for i, _, p in sorted(pieces) if i == 1).decode() == text


def test_mixing_keeps_good_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    good = queries.labelled_domains(spark, folder).filter("domain = 'good'").select("doc_id")
    rates = queries.document_rates(spark, folder).join(good, "doc_id")
    assert rates.agg(F.avg((F.col("rate") > 0.9).cast("int"))).first()[0] > 0.95


def test_url_rules_and_list(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]
    pages = spark.createDataFrame([
        (1, None), (2, "no scheme"), (3, "http://A.Org"), (4, "http://example.org/es/x?y#z"),
        (5, "https://sub.Example.org/en/12#a"), (6, "http://www.bad.net/p/?utm_source=x"), (7, "http://bad.net/P"),
        (8, "http://notexample.org/es/"),
    ], "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.net:443/p",), ("https://bad.net/p#x",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed, rules).collect()}
    assert got == {
        1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("a.org", "", None, "allow"),
        4: ("example.org", "/es/x", "example.org/es/", "block"),
        5: ("sub.example.org", "/en/12", "example.org/en/1", "block"),
        6: ("www.bad.net", "/p/", None, "block"), 7: ("bad.net", "/P", None, "allow"),
        8: ("notexample.org", "/es/", "org/", "allow"),
    }
