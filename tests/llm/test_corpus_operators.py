"""Corpus operators against brute force, exact round trips and held-out labels, odd rows included.

All texts, pages and labels here are made up for the tests.
"""

import base64
import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from innkeep.llm import (
    language_centroids, ngram_join, robust_rules, shard_tree, source_mixing, string_tiling, substring_dedup,
    subword_quality, warc, weak_toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, key string, size bigint, id string"


def _words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def _corpus():
    rng = random.Random(5)
    base, passage = _words(rng, 300), _words(rng, 60)
    texts = [" ".join(_words(rng, rng.randrange(40, 200))) for _ in range(40)]
    for i in range(25):  # near copies, some beyond the threshold
        near = list(base)
        for _ in range(i // 3):
            near[rng.randrange(300)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(near))
    texts += [" ".join(_words(rng, 50) + passage + _words(rng, 50)) for _ in range(12)]
    texts += [texts[0]] * 3 + ["Two Words", "two words", "one", "", " \t\n", None, None, "a " * 500, "é ß  ü\x0bö", "a b a b a b " * 9]
    texts.append(" ".join(_words(rng, 30_000)))
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "k", 1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _grams(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 100)])
def test_ngram_groups_equal_all_pairs(docs, rows, n, percent):
    sets = {r[0]: _grams(r[1], n) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r.id: (r.n_grams, r.group) for r in ngram_join.ngram_groups(docs, n=n, percent=percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = {r.doc_id for r in ngram_join.keep_one_per_group(docs, n=n, percent=percent).collect()}
    assert kept == {i for i in sets if group[i] == i}


def test_one_row_per_group_stays_when_ids_repeat_or_lack(spark):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(_words(rng, 60)) for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (None, e), (4, e), (5, ""), (5, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = Counter(map(tuple, ngram_join.keep_one_per_group(docs).collect()))
    assert kept == Counter([(1, a), (2, b), (3, c), (None, d), (4, e), (5, ""), (5, ""), (None, None)])


def test_tiles_of_a_large_block_find_the_same_groups(docs, monkeypatch):
    whole = sorted(map(tuple, ngram_join.ngram_groups(docs, n=3, percent=90).collect()))
    monkeypatch.setattr(ngram_join, "TILE_DOCS", 6)
    assert sorted(map(tuple, ngram_join.ngram_groups(docs, n=3, percent=90).collect())) == whole


def test_repeated_passages_equal_a_count_of_all_windows(docs, rows):
    window = 35
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    for r in substring_dedup.remove_repeated_passages(docs, window=window).collect():
        own = words[r.doc_id]
        cut = {j for i in range(len(own) - window + 1) if seen[tuple(own[i : i + window])] > 1 for j in range(i, i + window)}
        assert (r.n_words, r.n_removed) == (len(own), len(cut))
        assert r.kept_text == " ".join(w for i, w in enumerate(own) if i not in cut)


def test_very_frequent_passages_are_cut_too(docs, monkeypatch):
    expected = sorted(map(tuple, substring_dedup.remove_repeated_passages(docs).collect()))
    packed = substring_dedup._packed_windows
    everything_frequent = lambda texts, *rest: packed(
        texts.withColumns({"frequent": F.concat("frequent", "shared"), "shared": F.array().cast("array<bigint>")}), *rest)
    monkeypatch.setattr(substring_dedup, "_packed_windows", everything_frequent)
    assert sorted(map(tuple, substring_dedup.remove_repeated_passages(docs).collect())) == expected


def test_passages_travel_with_short_text_keys(docs, monkeypatch):
    packed, sizes = substring_dedup._packed_windows, set()

    def measured(*args):
        out = packed(*args)
        sizes.update(r[0] for r in out.select(F.octet_length("key")).distinct().collect())
        return out

    monkeypatch.setattr(substring_dedup, "_packed_windows", measured)
    substring_dedup.remove_repeated_passages(docs)
    assert sizes == {16}


def test_no_bucket_gets_many_strings_for_one_phrase(spark, monkeypatch):
    rng = random.Random(12)
    phrase = " ".join(_words(rng, 20))
    texts = [" ".join(_words(rng, 40) + [phrase] + _words(rng, 40)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:2])), "doc_id bigint, text string")
    packed, largest = substring_dedup._packed_windows, []

    def measured(*args):
        out = packed(*args[:-1], 2000)
        largest.append(out.groupBy("bucket").count().agg(F.max("count")).first()[0])
        return out

    monkeypatch.setattr(substring_dedup, "_packed_windows", measured)
    results = []
    for limit in (20, 10**6):
        monkeypatch.setattr(substring_dedup, "FREQUENT_PLACES", limit)
        results.append(sorted(map(tuple, substring_dedup.remove_repeated_passages(docs).collect())))
    assert results[0] == results[1]
    assert {r[0] for r in results[0] if r[2]} == {0, 1, 150, 151}
    assert largest[0] < 20 < 90 <= largest[1]


def test_text_statistics_equal_plain_counting(docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    for r in robust_rules.judge_quality(docs, prior_rows=5).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, g in enumerate(zip(words, words[1:], words[2:])) if seen[g] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)


def test_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(2)
    good = [(i, " ".join(_words(rng, 120))) for i in range(300)]
    odd = [(1000 + i, " | ".join(_words(rng, 120))) for i in range(20)]
    df = spark.createDataFrame(good + odd, "doc_id bigint, text string").withColumns({"lang": F.lit("en"), "source": F.lit("s")})
    assert {r.doc_id for r in robust_rules.judge_quality(df).collect() if r.kept} == {i for i, _ in good}


def test_copies_that_fill_a_third_of_a_group_do_not_hide_themselves(spark):
    rng = random.Random(3)
    good = [(i, " ".join(_words(rng, rng.randrange(60, 200)))) for i in range(400)]
    for text, is_good in ((" | ".join(_words(rng, 120)), False), (good[0][1], True)):
        df = spark.createDataFrame(good + [(1000 + i, text) for i in range(200)], "doc_id bigint, text string")
        df = df.withColumns({"lang": F.lit("en"), "source": F.lit("s")})
        kept = {r.doc_id for r in robust_rules.judge_quality(df).collect() if r.kept}
        assert kept == {i for i, _ in good} | (set(range(1000, 1200)) if is_good else set())


def test_verdicts_do_not_jump_when_a_source_grows(spark):
    rng = random.Random(7)
    texts = [" ".join(_words(rng, rng.randrange(60, 200))) for _ in range(900)]
    marked = [" | ".join(_words(rng, 60)) + " " + " ".join(_words(rng, 20 + 20 * i)) for i in range(12)]
    distance = {}
    for size in (199, 200):
        rows = [(i, t, "small" if i < size else "large") for i, t in enumerate(texts)] + [(-1 - i, t, "small") for i, t in enumerate(marked)]
        df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("lang", F.lit("en"))
        distance[size] = {r.doc_id: r.d2 for r in robust_rules.judge_quality(df).collect() if r.doc_id < 0}
    for doc, d2 in distance[199].items():
        assert distance[200][doc] == pytest.approx(d2, rel=0.05)


def test_moved_and_recased_sentences_are_found(spark):
    rng = random.Random(9)
    items = [(i, " ".join(_words(rng, 30, 10**6))) for i in range(5)] + [(7, "too short"), (8, None), (9, "")]
    item = items[2][1].split()
    moved = " ".join(_words(rng, 40) + item[15:] + ["and"] + [w.upper() + "," for w in item[:15]] + _words(rng, 40))
    part = " ".join(_words(rng, 40) + items[3][1].split()[:9] + _words(rng, 40))
    docs = spark.createDataFrame([(1, moved), (2, part), (3, None), (4, ""), (5, items[0][1])], "doc_id bigint, text string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in string_tiling.find_benchmark_items(docs, bench).collect()}
    assert got == {(1, 2): (1.0, 2), (5, 0): (1.0, 1)}
    assert {r.doc_id for r in string_tiling.drop_contaminated(docs, bench).collect()} == {2, 3, 4}
    assert string_tiling.find_benchmark_items(docs, bench.limit(0)).count() == 0


def test_short_items_are_found_whole(spark):
    items = [(1, "Too short"), (2, "too short!"), (3, "short"), (4, "one two three four"), (5, "..."), (6, "w1 w2 w3 w4 w5 w6")]
    texts = ["this is too, short", "short too", "one two three", "one two three four five one two three four", "too", None, "", "w1 w2 w3 w4 w5 w6 short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = sorted((r.doc_id, r.item_id, r.coverage) for r in string_tiling.find_benchmark_items(docs, bench).collect())
    assert got == [(0, 1, 1.0), (0, 2, 1.0), (0, 3, 1.0), (1, 3, 1.0), (3, 4, 1.0), (7, 3, 1.0), (7, 6, 1.0)]
    assert {r.doc_id for r in string_tiling.drop_contaminated(docs, bench).collect()} == set(range(7))


def test_mix_meets_its_targets(docs, rows):
    out = source_mixing.mix_sources(docs).collect()
    assert len(out) == len(rows) and all(r.taken in (0, r.size, 2 * r.size) for r in out)
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    source = {r[0]: r[3] for r in rows}
    assert all(r.size == size[r.doc_id] for r in out)
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    low, high = 0.0, 3.0 * sum(size.values())
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * total[s], level * weight[s]) for s in names) < 1.5 * sum(size.values()) else (low, level)
    taken = Counter()
    for r in out:
        taken[source[r.doc_id]] += r.taken
        assert r.target == pytest.approx(min(2 * total[source[r.doc_id]], low * weight[source[r.doc_id]]), rel=1e-6)
    for s in names:
        assert abs(taken[s] - min(2 * total[s], low * weight[s])) <= max(n for i, n in size.items() if source[i] == s) / 2 + 1
    assert source_mixing.take_mix(docs).columns == docs.columns


def test_a_new_region_takes_rows_only_into_itself(spark):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id")).union(spark.createDataFrame([(None,), (5,)], "doc_id bigint"))
    placed = shard_tree.shard_of(shard_tree.shard_of(ids, "doc_id", shard_tree.even_tree(24)), "doc_id", shard_tree.even_tree(25), "grown")
    out = shard_tree.number_in_shards(placed, "shard", ["doc_id"]).collect()
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(24)) and max(sizes.values()) < 1.25 * min(sizes.values())
    assert {r.grown for r in out if r.grown != r.shard} == {24}
    assert sorted((r.shard, r.slot) for r in out) == sorted((s, i) for s, n in sizes.items() for i in range(n))


def test_weights_move_rows_only_between_changed_subtrees(spark):
    ids = spark.range(5000).select(F.col("id").alias("doc_id"))
    before, after = [[[1, 1], [1, 1]], [[2, 2]]], [[[1, 1], [2, 0]], [[2, 2]]]
    both = shard_tree.shard_of(shard_tree.shard_of(ids, "doc_id", before, "a"), "doc_id", after, "b").collect()
    assert {(r.a, r.b) for r in both if r.a != r.b} == {(3, 2)}


def test_archives_give_back_every_page(spark, scratch):
    pages = [(1, "http://a/1", "<p>é</p>" * 900), (2, "http://a/2\r\nX: y", "same"), (3, None, "same"), (9, "u", "same"),
             (4, "u", None), (5, "u", ""), (6, "u", "\r\n\r\nWARC/1.1\r\n"), (7, "u", "x" * 300_000)]
    path = f"file://{scratch}/archive"
    warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3), path)
    got = {r.page_id: r for r in warc.page_records(spark, path).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {2: 9, 3: 9, 4: 5}
    read = spark.read.format("warc").load(path)
    found = {r.record_id: r.payload for r in read.where("record_type = 'response'").collect()}
    assert found == {f"<urn:page:{p}>": h or "" for p, _, h in pages if p in (1, 5, 6, 7, 9)}
    assert read.where("target_uri LIKE 'http://a/%'").count() == 2


def test_appending_keeps_earlier_archives_and_overwriting_hides_them(spark, scratch):
    page = lambda i: spark.createDataFrame([(i, "u", f"page {i}")], "page_id bigint, url string, html string")
    held = lambda: {r.page_id for r in warc.page_records(spark, scratch).collect()}
    for i in (1, 2, 3):
        warc.archive_pages(page(i), scratch)
        assert held() == set(range(1, i + 1))
    with open(f"{scratch}/part-{'0' * 32}.warc.gz", "wb") as file:  # left behind by a write that failed, made up for the test
        file.write(b"half an archi")
    assert held() == {1, 2, 3}
    records = spark.read.format("warc").load(scratch).where("record_id = '<urn:page:2>'").cache()
    assert records.count() == 1
    records.write.format("warc").mode("overwrite").save(scratch)
    assert held() == {2}


def test_filters_return_columns_of_any_name(spark):
    rng = random.Random(12)
    names = ["_row", "_place", "_mark", "_text", "_id", "row", "name", "place", "own_id", "repeats", "below", "col"]
    texts = [" ".join(_words(rng, 80)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "s", *range(len(names))) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{n}` int" for n in names))
    bench = spark.createDataFrame([(1, texts[0])], "item_id bigint, text string")
    rows = {tuple(r) for r in docs.collect()}
    for out, n in ((ngram_join.keep_one_per_group(docs), 30), (robust_rules.keep_good(docs), 30), (string_tiling.drop_contaminated(docs, bench), 29),
                   (source_mixing.take_mix(docs, budget=1.0), None)):
        assert out.columns == docs.columns
        found = [tuple(r) for r in out.collect()]
        assert set(found) <= rows and (n is None or len(found) == n)


def test_archives_of_other_writers_are_read(spark, scratch):
    import gzip

    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    for name, data in (("a.warc", record * 3), ("b.warc.gz", gzip.compress(record) * 2)):
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
    warc.register_warc(spark)
    out = spark.read.format("warc").load(scratch)
    assert [r.payload for r in out.collect()] == ["hello"] * 5
    assert out.where("record_type = 'response'").count() == 0


def test_damaged_payloads_show_in_the_records(spark, scratch):
    page = {"record_id": "<urn:page:1>", "record_type": "response", "target_uri": "u", "date": "d", "refers_to": None,
            "payload_digest": hashlib.sha1(b"hello").hexdigest(), "payload_bytes": 5, "payload": "hello"}
    with open(f"{scratch}/a.warc", "wb") as file:  # the damage is made up for the test
        file.write(warc._record(page).replace(b"hello", b"jello"))
    assert warc.page_records(spark, scratch).first().payload_digest == base64.b32encode(hashlib.sha1(b"jello").digest()).decode()


def _labelled(spark, texts, name):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] + [(-1, None), (-2, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts) if i % 4] + [(None, 1), (0, None)], f"doc_id bigint, {name} int")
    return docs, labels


def test_classifiers_generalise_to_held_out_texts(spark):
    rng = random.Random(4)
    junk = [(" ".join(w + rng.choice(["***", "###"]) for w in _words(rng, 80)), 0) for _ in range(200)]
    docs, labels = _labelled(spark, junk + [(" ".join(_words(rng, 80)), 1) for _ in range(300)], "quality")
    scores = {r.doc_id: r.score for r in subword_quality.score_quality(docs, labels).collect()}
    assert len(scores) == 502 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i >= 200) for i in range(0, 500, 4))
    insults = ["idiot", "moron", "scum", "trash", "zurgling", "zurglich"]
    toxic = [(" ".join(_words(rng, 80) + rng.sample(insults, 3)), 1) for _ in range(100)]
    docs, labels = _labelled(spark, toxic + [(" ".join(_words(rng, 80)), 0) for _ in range(400)], "toxic")
    scores = {r.doc_id: r.score for r in weak_toxicity.score_toxicity(docs, labels).collect()}
    assert sum((scores[i] >= 0.3) == (i < 100) for i in range(0, 500, 4)) >= 123
    for score, column in ((subword_quality.score_quality, "quality"), (weak_toxicity.score_toxicity, "toxic")):
        assert score(docs, spark.createDataFrame([], f"doc_id bigint, {column} int")).count() == 502


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    parts = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["sch", "ung", "keit", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(parts[l], k=3)) for _ in range(30)), l) for i, l in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows + [(500, None, "aa"), (501, "12 !?", "bb"), (502, "", None)], "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in language_centroids.identify_language(docs, docs.where("doc_id % 3 != 0")).collect()}
    assert all(got[i].lang_pred == l for i, _, l in rows) and all(0 <= r.score <= 1 for r in got.values())
    assert {got[i].lang_pred for i in (500, 501, 502)} == {"und"}
    assert {r.lang_pred for r in language_centroids.identify_language(docs, docs.limit(0)).collect()} == {"und"}


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["no", "no way", "way", "", "é", "a", "no", None, "abc abc", "abc", "xyz"]
    counts = language_centroids.ngram_counts(pa.array(texts))
    together = list(subword_quality.features(pa.array(texts)))
    for i, text in enumerate(texts):
        alone = pa.array([text], pa.string())
        assert (counts[i] == language_centroids.ngram_counts(alone)[0]).all()
        for (rows, first), (own, ends) in zip(together, subword_quality.features(alone), strict=True):
            assert rows[first[i] : first[i + 1]].tolist() == own[ends[0] : ends[1]].tolist()


def test_rare_languages_are_learned_from_large_tables(spark):
    rng = random.Random(9)
    parts = {"aa": ["ka", "lo", "mi", "ne"], "bb": ["sch", "ung", "keit", "ver"], "cc": ["xo", "qui", "zu", "pla"]}
    rows = [(i, " ".join("".join(rng.choices(parts[l], k=3)) for _ in range(30)), l)
            for i, l in enumerate(["aa", "bb"] * 600 + ["cc"] * 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_centroids.identify_language(docs, docs, sample_docs=40).collect()}
    assert got == {i: l for i, _, l in rows}


def test_empty_tables_give_empty_results(spark, nothing, scratch):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    bench = spark.createDataFrame([(1, "a b c d e f g")], "item_id bigint, text string")
    for out in (ngram_join.ngram_groups(nothing), ngram_join.keep_one_per_group(nothing), robust_rules.judge_quality(nothing),
                robust_rules.keep_good(nothing), substring_dedup.remove_repeated_passages(nothing), source_mixing.mix_sources(nothing),
                source_mixing.take_mix(nothing), string_tiling.drop_contaminated(nothing, bench),
                subword_quality.score_quality(nothing, labels), weak_toxicity.score_toxicity(nothing, labels),
                language_centroids.identify_language(nothing, nothing), shard_tree.shard_of(nothing, "doc_id", shard_tree.even_tree(24))):
        assert out.count() == 0
    warc.archive_pages(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/none")
    assert warc.page_records(spark, f"{scratch}/none").count() == 0


def test_pipeline_stages_take_odd_rows(spark, docs):
    import corpus_pipeline

    kept = docs
    folder = __import__("tempfile").mkdtemp(prefix="innkeep-bench-")
    spark.createDataFrame([(1, "a b c d e f g")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns + (["shard"] if name == "sharding" else [])
    assert kept.count() > 0
