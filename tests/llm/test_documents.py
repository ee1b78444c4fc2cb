"""Document operators against brute force and held-out rows; all texts are made up.

Credentials in these texts are invented for the tests.
"""

from __future__ import annotations

import itertools
import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorlake.llm import (chosen_path, cover_tree, gated_lm, jobs, language_id, line_frequency,
                            mixing, secret_scan, toxicity)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label int, count string"


def frame(spark, texts, langs=None, sources=None):
    """Documents with two columns whose names the operators also use."""
    rows = [(i, x, langs[i] if langs else None, sources[i] if sources else None, None, i, "x")
            for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentences(seed: int, count: int, words: list[str], size: int = 40) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, size)) for _ in range(count)]


ENGLISH = "the cat and dog went with their friends over this water thing that was good".split()
GERMAN = "der hund und die katze gingen mit ihren freunden über das wasser welches schön war".split()
ODD = [None, "", " \n\t", "one", "a b c d e f g", "a b c d e f g", "word " * 20_000]


def linked(texts):
    sets = []
    for text in texts:
        words = re.findall(WORD, (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links, label = Counter(), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and shared >= 0.8 * len(sets[a] | sets[b]):
            links.update([a, b])
            low, high = sorted([label[a], label[b]])
            label = [low if x == high else x for x in label]
    return {i: (label[i], links[i]) for i in range(len(texts))}


@pytest.mark.parametrize("small", [400, 3])
def test_near_duplicates_equal_brute_force(spark, small):
    base = sentences(1, 12, [f"w{i}" for i in range(500)], 120)
    texts = [*ODD, *base, *base[:3]]
    for i in range(30):  # copies with a word changed or left out
        words = base[i % 4].split()
        words[i] = "changed"
        texts.append(" ".join(words[:-1] if i % 2 else words))
    found = chosen_path.near_duplicates(spark, frame(spark, texts), chosen_path.Settings(small=small))
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == linked(texts)


def test_near_duplicates_of_texts_that_share_passages(spark):
    # Each text has 4 of 12 passages, so buckets shrink to about a third at each split.
    passages, rng = sentences(12, 12, [f"w{i}" for i in range(900)], 30), np.random.default_rng(13)
    texts = [" ".join(passages[i] for i in rng.permutation(12)[:4]) for _ in range(300)]
    texts += [f"{x} changed" for x in texts[:20]]
    found = chosen_path.near_duplicates(spark, frame(spark, texts), chosen_path.Settings(small=3))
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == linked(texts)


def test_near_duplicates_of_rows_without_an_own_id(spark):
    one, two, three = sentences(14, 3, [f"w{i}" for i in range(500)], 60)
    rows = [(None, one), (5, one), (5, one), (3, f"{one} more"), (None, two), (None, two), (8, three), (8, three), (None, "")]
    found = chosen_path.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter(
        [(None, 3, 3), (5, 3, 3), (5, 3, 3), (3, 3, 3), (None, None, 1), (None, None, 1), (8, 8, 1), (8, 8, 1), (None, None, 0)])


def test_texts_that_only_share_a_passage_are_not_compared(spark, monkeypatch):
    moved, compared = [], chosen_path.compared
    monkeypatch.setattr(chosen_path, "compared", lambda docs, buckets, settings: (
        moved.extend(r.row_key for r in buckets.collect()) or compared(docs, buckets, settings)))
    passage, *own = sentences(17, 201, [f"w{i}" for i in range(900)], 60)
    passage = passage[:60]
    texts = [f"{passage} {x}" for x in own] + [f"{passage} {own[0]} changed"]
    found = chosen_path.near_duplicates(spark, frame(spark, texts))
    assert {r.doc_id: (r.class_id, r.n_links) for r in found.collect()} == linked(texts)
    assert 2 <= len(moved) < 20


@pytest.mark.parametrize("rows", [1, 7, 1000])
def test_pairs_of_a_bucket_are_found_in_batches_of_any_size(spark, rows):
    settings = chosen_path.Settings()
    same, other = bytes(settings.tokens), bytes([1] * settings.tokens)
    near = bytes(settings.tokens - settings.least_shared).replace(b"\0", b"\2") + bytes(settings.least_shared)
    far = b"\2" + near[:-1]
    data = [(1, 1, 5, 10, same), (1, 2, 5, 9, other), (1, 3, 5, 10, near), (1, 4, 5, 7, same),
            (2, 5, 2, 10, same), (2, 6, 2, 10, far), (3, 7, 2, 8, same), (3, 8, 2, 10, same), (4, 9, 1, 10, same)]
    table = spark.createDataFrame(data, "node long, row_key long, members long, size int, sketch binary")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    try:
        found = chosen_path.promising(table.coalesce(1), settings).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((r.row_key, r.members) for r in found) == [(1, 5), (3, 5), (7, 2), (8, 2)]
    node = {r.row_key: r.node for r in found}
    assert node[1] == node[3] != node[7] == node[8]


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(0, 40, (600, 6))).astype(int).tolist()
    vectors[100:160] = [vectors[5]] * 60  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [1.0, None]), (920, [float("nan")] * 6), (930, [float("inf")] * 6), (940, [])]
    data = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = cover_tree.top_products(data, data.where("vec_id % 10 = 0"), k=4, block=150).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    table = np.array(vectors)
    for query in range(0, 600, 10):
        scores = table @ table[query]
        best = sorted((i for i in range(600) if i != query), key=lambda i: (-scores[i], i))[:4]
        assert [got[query, k + 1] for k in range(4)] == [(i, scores[i]) for i in best]
    assert len(got) == 240


def test_top_products_keep_large_ids_and_prune(spark, monkeypatch):
    ids = [2**60 + i for i in (3, 1, 2)] + [None]
    data = spark.createDataFrame([(i, [1.0, 2.0]) for i in ids], "vec_id long, vector array<double>")
    found = cover_tree.top_products(data, data.where(F.col("vec_id") == ids[0]))
    assert [(r["rank"], r.vec_id, r.score) for r in found.collect()] == [(1, ids[1], 5), (2, ids[2], 5)]

    compared, products = [], cover_tree.products
    monkeypatch.setattr(cover_tree, "products", lambda *x: compared.append(products(*x)) or compared[-1])
    rng = np.random.default_rng(16)
    for spread, most in ((1, 0.2), (1000, 1)):  # groups far apart, and none
        compared.clear()
        vectors = np.round(np.repeat(rng.normal(0, 1000, (40, 24)), 100, axis=0) + rng.normal(0, spread, (4000, 24)))
        best = cover_tree.search(vectors, np.arange(4000), vectors, np.arange(4000), 5)
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        assert sorted(best[:, 1]) == sorted(np.sort(scores, axis=1)[:, -5:].ravel())
        assert len(compared) > 1 and sum(x.size for x in compared) <= most * scores.size


def test_secrets_equal_plain_search(spark):
    texts = [*ODD, "é password = 'abcdefgh1' and TOKEN:short api_key=token: abcdefghij",
             "AKIA" + "A1" * 8 + " AKIAshort " + "0af" * 12, "xoxb-1234567890ab secret=" + "f0" * 20]
    assign = re.compile(r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    found = secret_scan.scan(spark, frame(spark, texts))
    rows = found.select("doc_id", "text", "secrets", secret_scan.masked(F.col("text"), F.col("secrets")).alias("masked"))
    got = {r.doc_id: r for r in rows.collect()}
    for i, text in enumerate(texts):
        spans = [("assign", m) for m in assign.finditer(text or "") if len(m[1]) >= 8]
        spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        base = {(x.kind, x.start, x.end) for x in got[i].secrets if x.kind in ("assign", "access", "hex")}
        assert base == {(kind, m.start(), m.end()) for kind, m in spans}
        assert not spans or spans[0][1][0] not in got[i].masked
    assert "slack" in {x.kind for x in got[len(texts) - 1].secrets}


def test_secrets_of_rows_without_an_own_id(spark):
    rows = [(None, "password=abcdefgh1"), (None, "nothing"), (4, "AKIA" + "A1" * 8), (4, "AKIA" + "A1" * 8), (4, "none")]
    found = secret_scan.scan(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    got = Counter((r.doc_id, r.text, tuple(x.kind for x in r.secrets)) for r in found.collect())
    kinds = [("assign",), (), ("access",), ("access",), ()]
    assert got == Counter((*row, kind) for row, kind in zip(rows, kinds, strict=True))


def test_private_keys_are_masked_whole(spark):
    # Invented for the test; none of these is a key.
    line = "MIIabc+/" * 8
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = [f"{begin}\n{line}\n{line}\nab3=\n{end}", f"{begin}\r\n{line}\r\nab3=\r\n{end}",
            f"{begin}\n{headers}{line}\nab3=\n{end}", f"{begin}\\n{line}\\nab3=\\n{end}", f"{begin} {line} ab3= {end}",
            f"{begin}\n{line}\n{line}\nab3=", f"{begin}\n{headers}{line}\nab3=", f"{begin}\\n{line}\\nab3=",
            f"{begin}\nshort1\nab3=", begin, f"{begin}\n" + f"{line}\n" * 20_000 + end]
    texts = [f"before {key}\nand after it" for key in keys] + [f"{keys[0]}\nbetween them\n{keys[5]}", keys[5]]
    found = secret_scan.scan(spark, frame(spark, texts))
    masked = secret_scan.masked(F.col("text"), F.col("secrets"))
    got = {r.doc_id: r.masked for r in found.select("doc_id", masked.alias("masked")).collect()}
    assert [got[i] for i in range(len(texts))] == ["before [secret]\nand after it"] * len(keys) + [
        "[secret]\nbetween them\n[secret]", "[secret]"]


def test_required_strings():
    assert secret_scan.required("ab(cd|ef)g?h+") == [{"abcd", "abef", "abcdg", "abefg"}]
    assert secret_scan.required("[0-9a-f]{32,}") == []


def test_text_measures(spark):
    texts = [*ODD, "a b c x a b c\na b c x a b c\n\n#tag $5 <b>", "x y\nx y\n \n \nx  y"]
    rows = frame(spark, texts).select("doc_id", line_frequency.text_measures(F.col("text")).alias("m")).collect()
    for doc_id, m in rows:
        text = texts[doc_id] or ""
        words = re.findall(WORD, text)
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        held = {i + j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (m.of_words.n_words, m.of_words.n_repeat_words) == (len(words), len(held))
        assert (m.word_chars, m.n_symbols) == (sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert m.n_dup_lines == len(lines) - len(set(lines))


def test_frequent_lines_deplete_documents(spark):
    texts = [f"Home  | About\nown text {i} of this page" for i in range(30)] + ["Home | about\nhome | ABOUT\nx"] + ODD
    sources = ["a"] * 31 + [None] * len(ODD)
    docs = frame(spark, texts, sources=sources)
    found = {r.doc_id: r for r in line_frequency.line_verdicts(spark, docs).collect()}
    assert set(found) == set(range(31))
    assert [i for i, r in found.items() if r.depleted] == [30]
    cleaned = docs.where("doc_id = 3").select(
        line_frequency.without_lines(F.col("text"), F.lit(found[3].removed_lines))).first()[0]
    assert cleaned == "own text 3 of this page"
    without_id = docs.where("doc_id < 31").withColumn("doc_id", F.when(F.col("doc_id") < 30, 5))
    verdicts = line_frequency.line_verdicts(spark, without_id).collect()
    assert len(verdicts) == 31 and [r.doc_id for r in verdicts if r.depleted] == [None]
    joined = without_id.select(line_frequency.document_key().alias("document")).join(
        spark.createDataFrame(verdicts), "document")
    assert joined.count() == 31


def test_mixing_keeps_every_document_and_the_weights(spark):
    texts = sentences(4, 400, ENGLISH) + ODD[:6]
    sources = ["big"] * 300 + ["small"] * 60 + ["tiny"] * 40 + [None] * 6
    rows = mixing.mix(spark, frame(spark, texts, sources=sources), mixing.Settings(most_passes=3)).collect()
    uses = Counter(r.doc_id for r in rows)
    assert set(uses) == set(range(len(texts)))
    assert max(uses.values()) <= 3
    assert {uses[i] for i in range(300)} == {1}
    # The limit holds for the smallest source, that of the six odd texts; others are between.
    assert sum(uses[i] for i in range(400, 406)) > 2 * 6
    assert 1.2 * 40 < sum(uses[i] for i in range(360, 400)) < 2 * 40


def test_mixing_entropy(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    exponent = mixing.find_exponent(totals, mixing.Settings(most_passes=1e9, entropy=1.0))
    weights = np.array([0.9, 0.09, 0.01]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log2(weights)).sum() == pytest.approx(1.0, abs=1e-3)


def test_toxicity_on_held_out_texts(spark):
    clean, toxic = sentences(5, 300, ENGLISH), sentences(6, 100, [*ENGLISH, "vile", "nasty"])
    texts = clean + toxic + ODD
    docs = frame(spark, texts)
    labels = docs.where(F.col("doc_id") % 3 != 0).select("doc_id", (F.col("doc_id") >= 300).cast("int").alias("label"))
    model = toxicity.fit(spark, docs, labels.where("doc_id < 400"))
    rows = docs.select("doc_id", toxicity.score(spark, model, "text").alias("score")).where("doc_id % 3 = 0").collect()
    right = [(r.score >= 0.5) == (r.doc_id >= 300) for r in rows if r.doc_id < 400]
    assert np.mean(right) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)
    assert toxicity.fit(spark, docs, labels.limit(0)).bias == 0


def test_memory_of_the_toxicity_fit():
    every = np.random.default_rng(18).permutation(1 << 22).astype(np.int32)
    examples = [(x, i % 2) for i, x in enumerate(np.split(every, 1 << 10))] * 4
    tracemalloc.start()
    model = toxicity.fit_ftrl(examples, toxicity.Settings(passes=1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.examples == 1 << 12 and peak < 150e6


def test_language_on_held_out_texts(spark):
    texts = sentences(7, 60, ENGLISH, 12) + sentences(8, 60, GERMAN, 12) + [*ODD, "123 !?", "ЖЩЪ ЪЫЭ"]
    langs = ["en"] * 60 + ["de"] * 60 + [None] * (len(ODD) + 2)
    docs = frame(spark, texts, langs)
    models = language_id.fit(docs.where("doc_id % 4 != 2"))
    got = {r.doc_id: r for r in language_id.identify(spark, docs, models).collect()}
    assert np.mean([got[i].lang_pred == langs[i] for i in range(2, 120, 4)]) > 0.95
    assert [got[i].lang_pred for i in (120, 121, 122, 127)] == ["und"] * 4
    signs = language_id.identify(spark, frame(spark, ["½ ² 12", "x²"]), models).orderBy("doc_id").collect()
    assert signs[0].lang_pred == "und" and signs[1].lang_pred != "und"
    assert not set(language_id.grams(["聡聢聣聤"])[0]) & set(language_id.grams(["abcd"])[0])
    assert got[128].lang_pred in ("de", "en") and not got[128].accepted
    none = language_id.identify(spark, docs, language_id.fit(docs.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_kneser_ney_chances_sum_to_one():
    gram, _ = language_id.grams(sentences(9, 20, ENGLISH))
    gram, count = np.unique(gram, return_counts=True)
    model = language_id.kneser_ney(gram, count)
    context = gram[5] >> language_id.BITS << language_id.BITS
    every = context | np.arange(1 << language_id.BITS)
    assert np.exp2(-language_id.surprise(model, every)).sum() == pytest.approx(1.0)


SMALL = gated_lm.Settings(words=24, shared=8, classes=4, hidden=8, lanes=16, window=8, lookup=30, start_documents=200)


def test_language_model_scores(spark):
    texts = ["one two three four five six " * 8] * 40 + sentences(10, 60, [f"w{i}" for i in range(50)]) + ODD[:6]
    docs = frame(spark, texts)
    rows = gated_lm.score_documents(spark, docs, docs.where("doc_id % 5 != 1"), SMALL).collect()
    tokens = {i: [*re.findall(WORD, (x or "").lower()), "\n"] for i, x in enumerate(texts)}
    seen = Counter(w for i, x in tokens.items() if i % 5 != 1 for w in x)
    every, kinds = sum(seen.values()), len(seen)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (every + 0.5 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), every)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    same = spark.createDataFrame([(i, "w1 unseen two") for i in (None, None, 7, 7, 8)], "doc_id long, text string")
    again = gated_lm.score_documents(spark, same, docs.where("doc_id % 5 != 1"), SMALL).collect()
    assert len(again) == 5 and len({(r.n_tokens, r.n_known, round(r.base_score, 9)) for r in again}) == 1
    cyclic = [r for r in rows if r.doc_id < 40]
    assert sum(r.score for r in cyclic) > 0.7 * sum(r.base_score for r in cyclic)


def test_memory_of_a_long_text_among_short_ones():
    settings = gated_lm.Settings(words=24, shared=8, classes=4, hidden=8, lanes=512, window=32)
    sizes = np.array([20_000, *[5] * 600])
    units = np.random.default_rng(15).integers(0, 32, sizes.sum()).astype(np.int16)
    tracemalloc.start()
    scores = gated_lm.run(gated_lm.Network(settings), units, sizes, learn=False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
    alone = gated_lm.run(gated_lm.Network(settings), units[-5:], sizes[-1:], learn=False)
    assert scores[-1] == pytest.approx(alone[0], rel=1e-4)


def test_slopes_equal_differences():
    rng = np.random.default_rng(11)
    network = gated_lm.Network(SMALL)
    last, wanted = rng.integers(0, 32, (5, 3)), rng.integers(0, 32, (5, 3))
    begins, state = rng.random((5, 3)) < 0.3, rng.normal(size=(3, 8)).astype(np.float32)
    network.window(last, begins, wanted, state, learn=True)
    slopes = network.slopes.copy()
    for at in rng.permutation(np.flatnonzero(np.abs(slopes) > 0.05))[:25]:
        losses = []
        for move in (0.02, -0.02):
            network.weights[at] += np.float32(move)
            losses.append(-network.window(last, begins, wanted, state, learn=False)[0].sum(dtype=float))
            network.weights[at] -= np.float32(move)
        assert slopes[at] == pytest.approx((losses[0] - losses[1]) / 0.04, rel=0.05, abs=0.01)


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    assert chosen_path.near_duplicates(spark, docs).count() == 0
    assert secret_scan.scan(spark, docs).count() == 0
    assert mixing.mix(spark, docs).count() == 0
    assert line_frequency.line_verdicts(spark, docs).count() == 0
    assert gated_lm.score_documents(spark, docs, docs, SMALL).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert cover_tree.top_products(vectors, vectors).count() == 0


def test_jobs_on_odd_tables(spark, odd_dir):
    rows = jobs.document_quality(spark, odd_dir).collect()
    folds = jobs.table(spark, odd_dir, "documents").select("doc_id", jobs.fold(5).alias("f")).collect()
    assert len(rows) >= len({r.doc_id for r in folds})
    assert all(r.f == zlib.crc32(str(r.doc_id).encode()) % 5 for r in folds)
