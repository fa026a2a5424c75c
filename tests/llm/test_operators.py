"""Each operator against a plain computation on small made-up rows, odd ones included."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, marks string, size int"


def words(seed, n):
    rng = np.random.default_rng(seed)
    parts = ["ka", "lo", "mi", "tur", "ven", "sha", "rok", "del", "un", "pé"]
    return " ".join("".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = words(1, 70)
    texts = [
        words(2, 200), words(3, 30) + " " + shared + "\n" + words(4, 20), shared + "  " + words(5, 90), words(2, 200),
        words(2, 199) + " changed", None, "", "   \n ", "a", "ab " * 3000, words(6, 5000), "#### $$$ %%% " * 30, shared, shared[:-3], "12 34",
        words(7, 300).upper(),
    ]
    # extra columns have names that the operators use themselves
    made = [(3 * i + 1, t, None if i % 7 == 3 else "xy"[i % 2], None if i % 5 == 4 else f"s{i % 3}", None, "m", i) for i, t in enumerate(texts)]
    return [*made, made[0], (None, texts[0], "x", "s0", 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(units, length, first, doc_id):
    gone = [False] * len(units)
    for p in range(len(units) - length + 1):
        if first[tuple(units[p : p + length])] < doc_id:
            gone[p : p + length] = [True] * length
    return gone


def first_seen(rows, split, length):
    first = {}
    for doc_id, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        units = split(text)
        for p in range(len(units) - length + 1):
            first.setdefault(tuple(units[p : p + length]), doc_id)
    return first


def test_repeated_strings(docs, rows, nothing):
    from segdrivers.llm import suffixes

    split = lambda t: (t or "").encode()
    first = first_seen(rows, split, 50)
    texts = Counter((r[0], split(r[1])) for r in rows)
    expected = Counter()
    for (doc_id, data), n in texts.items():
        gone = covered(data, 50, first, doc_id) if doc_id is not None else [False] * len(data)
        expected[doc_id, bytes(b for b, g in zip(data, gone) if not g)] += n
    assert Counter((r.doc_id, bytes(r.kept)) for r in suffixes.cut_repeated_strings(docs).collect()) == expected
    kept = suffixes.drop_repeated_strings(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, t in expected if t} | {r[0] for r in rows if not r[1]}
    assert suffixes.cut_repeated_strings(nothing).count() == 0


def test_passage_of_very_many_documents(spark):
    from segdrivers.llm import repeats, suffixes

    shared = words(1, 40)
    texts = {i: f"{words(2 * i + 10, 12)} {shared} {words(2 * i + 11, 12)}" for i in range(3000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    tagged = repeats.tagged(docs)
    near = repeats.marked(tagged, repeats.ask(tagged, repeats.propose_seeds(50, 20, False), repeats.in_several, 4))

    def most_runs_that_meet(crowded):
        met = suffixes.meeting_runs(near, crowded, 4).filter("spans is null").select("key").collect()
        return max(Counter(k for r in met for k in np.frombuffer(r.key, "<u4").tolist()).values())

    assert most_runs_that_meet(np.empty(0, np.uint64)) > suffixes.CROWD
    assert most_runs_that_meet(suffixes.crowded_seeds(docs)) < suffixes.CROWD
    first = first_seen(list(texts.items()), str.encode, 50)
    for r in suffixes.cut_repeated_strings(docs).collect():
        data = texts[r.doc_id].encode()
        assert bytes(r.kept) == bytes(b for b, g in zip(data, covered(data, 50, first, r.doc_id)) if not g)


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    from segdrivers.llm import passages, suffixes

    shared = words(1, 70)
    rows = [(1, shared), (2, words(2, 40) + " " + shared), (2, words(3, 300)), (2, shared + " " + words(3, 60)), (3, words(3, 300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    first = first_seen(rows, str.encode, 50)
    expected = [(i, bytes(b for b, g in zip(t.encode(), covered(t.encode(), 50, first, i)) if not g)) for i, t in rows]
    assert sorted((r.doc_id, bytes(r.kept)) for r in suffixes.cut_repeated_strings(docs).collect()) == sorted(expected)
    first = first_seen(rows, str.split, 50)
    expected = [(i, " ".join(w for w, g in zip(t.split(), covered(t.split(), 50, first, i)) if not g)) for i, t in rows]
    assert sorted((r.doc_id, r.text) for r in passages.drop_repeated_passages(docs).collect()) == sorted(expected)


def test_long_text_that_repeats_itself_has_few_stretches():
    import pandas as pd

    from segdrivers.llm import repeats

    key, _, pos, _ = repeats.propose_seeds(50, 20, False)(pd.DataFrame({"text": ["a" * 3_000_000]}))
    assert len(key) <= 3_000_000 / 31 + 100 and len(np.unique(key)) == 1 and np.diff(pos).max() == 31


def test_repeated_passages(docs, rows, nothing):
    from segdrivers.llm import passages

    split = lambda t: (t or "").encode().split()
    first = first_seen(rows, split, 50)
    expected = Counter()
    for doc_id, text, *_ in rows:
        found = split(text)
        gone = covered(found, 50, first, doc_id) if doc_id is not None else [False] * len(found)
        expected[doc_id, len(found), sum(gone), b" ".join(w for w, g in zip(found, gone) if not g).decode()] += 1
    assert Counter(tuple(r) for r in passages.drop_repeated_passages(docs).collect()) == expected
    assert passages.drop_repeated_passages(nothing).count() == 0


def test_near_duplicates(docs, rows, nothing):
    from segdrivers.llm import simhash

    prints = {}
    for doc_id, text, *_ in rows:
        prints.setdefault(simhash.fingerprint(text) & (1 << 64) - 1, set()).add(doc_id)
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    for a, ids in prints.items():
        reached, todo = set(), [a]
        while todo:
            x = todo.pop()
            reached.add(x)
            todo += [y for y in prints if y not in reached and (x ^ y).bit_count() <= 2]
        least = min(i for x in reached for i in prints[x] if i is not None)
        assert all(found[i] == (a, least) for i in ids if i is not None)
    assert simhash.near_duplicates(nothing).count() == 0


def test_links_of_a_dense_group(spark):
    from segdrivers.llm import simhash
    from segdrivers.llm.components import connected_components

    rng = np.random.default_rng(4)
    near = {int(x) for x in rng.integers(0, 1 << 11, 1500)} | {1 << 40, 1 << 50 | 3 << 60}
    distinct = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in near], "fp long")
    found = connected_components(simhash.linked(distinct)).groupBy("component").count().collect()
    parts, left = [], set(near)
    while left:
        todo, size = [left.pop()], 0
        while todo:
            x = todo.pop()
            size += 1
            next_to = {y for y in left if (x ^ y).bit_count() <= 2}
            left -= next_to
            todo += next_to
        parts.append(size)
    assert sorted(r["count"] for r in found) == sorted(p for p in parts if p > 1)


def test_packing(docs, rows, nothing):
    from tokenizers import Tokenizer

    from segdrivers.llm import packing, tokens

    encode = Tokenizer.from_str(tokens.read_vocabulary()).encode
    found = packing.pack_documents(docs).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        cut = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for k, (a, b) in enumerate(zip(cut, cut[1:])):
            expected[doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in found) == expected
    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))] and sum(n for _, n in held) <= 1024
    together = np.sort([r.length for r in found])[::-1]  # what one task would need for all pieces
    assert len(places) <= packing.best_fit_decreasing(together, 1024)[0].max() + 1
    assert packing.pack_documents(nothing).count() == 0


def test_lower_bound_never_exceeds_best_packing():
    from segdrivers.llm.packing import best_fit_decreasing, least_sequences

    rng = np.random.default_rng(0)
    for _ in range(200):
        lengths = np.sort(rng.integers(1, 101, rng.integers(1, 40)))[::-1]
        place, offset = best_fit_decreasing(lengths, 100)
        assert max(offset + lengths) <= 100
        assert -(-lengths.sum() // 100) <= least_sequences(lengths, 100) <= place.max() + 1


def test_mixing(docs, nothing):
    from segdrivers.llm import mixing

    found = mixing.mix(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix(docs).collect()), key=str)
    total = sum(r["size"] for r in found)
    assert abs(sum({r.source: r.target for r in found}.values()) - total) < 1e-6 * total
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
        assert all(r.taken <= 3 * r["size"] for r in own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts = {r.text for r in docs.collect()}
    taken = [r.text for r in mixed.collect()]
    assert set(taken) <= texts
    # each source is one shard here, whose quota may end within one document
    assert abs(sum(len(t.encode().split()) for t in taken) - sum(r.taken for r in found)) <= len({r.source for r in found}) * 2500
    assert mixing.mix(nothing).count() == 0


def test_token_lengths(docs, rows, nothing):
    from tokenizers import Tokenizer

    from segdrivers.llm import lengths, tokens

    encode = Tokenizer.from_str(tokens.read_vocabulary()).encode
    n = [len(encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    found = lengths.length_histogram(docs)
    for r in found.collect():
        assert (r.n_docs, r.docs_longer) == (n.count(r.n_tokens), sum(x > r.n_tokens for x in n))
        assert r.truncated_total == sum(min(x, r.n_tokens) for x in n)
    assert {r.context_limit: r.tokens for r in lengths.truncated_totals(found, [7, 900]).collect()} == {
        limit: sum(min(x, limit) for x in n) for limit in (7, 900)}
    assert lengths.length_histogram(nothing).count() == 0


def test_quality_rules(docs, rows, nothing):
    from segdrivers.llm import quality_rules

    def repeated(text):
        found = (text or "").encode().split()
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        seen, gone = Counter(windows), set()
        for i, w in enumerate(windows):
            if seen[w] > 1:
                gone |= set(range(i, i + 8))
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        return len(found), len(gone), len(lines) - len(set(lines)), sum(len(w.decode()) for w in found)

    found = quality_rules.judge(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_repeat_words, r.n_dup_lines, r.word_chars) for r in found) == Counter(
        (r[0], *repeated(r[1])) for r in rows)
    assert all(not r.kept for r in found if r.base_failed)
    assert {r.doc_id: r.kept for r in found}[1] and not {r.doc_id: r.kept for r in found}[34]  # plain prose, symbols
    assert quality_rules.judge(nothing).count() == 0


def test_small_sources_are_judged_by_their_own_measure(spark):
    from segdrivers.llm import quality_rules

    table = lambda i: " ".join(w[:7].ljust(7, "a") + "|" for w in words(i, 40).split())  # an eighth are symbols
    rows = [(i, table(i) if i < 150 else words(i, 40), "x", "tables" if i < 150 else "prose") for i in range(1000)]
    rows.append((1000, table(1000), "x", "prose"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.judge(docs).filter("kept").collect()}
    assert kept >= set(range(150)) and 1000 not in kept


def test_digests(docs, rows, nothing):
    from segdrivers.llm import digests

    found = digests.compare_with_next(docs).collect()
    ordered = sorted(((r[0] if r[0] is not None else -(1 << 63), r[1] or "") for r in rows))
    expected = Counter()
    for (_, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]]):
        n = len(text) // 4
        expected[hashlib.sha256((text[: len(text) - n] + after[:n]).encode()).hexdigest()] += 1
    assert Counter(r.edited_sha256 for r in found) == expected
    by_text = {}
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        assert by_text.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= min(r.near_edited, r.near_next) and max(r.near_edited, r.near_next) <= 1
    assert digests.compare_with_next(nothing).count() == 0


def test_quality_is_learned_from_all_passages(spark, monkeypatch):
    from segdrivers.llm import document_quality

    text = words(1, 20_000)
    monkeypatch.setattr(document_quality, "fit", lambda x, row, y: len(x))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert document_quality.fit_on(docs, labels) == len(document_quality.measure([text.encode()])[0]) > 128


def made_up_text(lang, seed, n):
    rng = np.random.default_rng(seed)
    parts = {"x": ["ka", "lo", "mi"], "y": ["tur", "ven", "gro"], "z": ["sha", "pé", "wid"]}[lang]
    return " ".join("".join(rng.choice(parts, rng.integers(2, 5))) for _ in range(n))


def test_texts_in_several_languages_stay(spark):
    from segdrivers.llm import languages

    labelled = [(i, made_up_text("xyz"[i % 3], i, 60), "xyz"[i % 3]) for i in range(90)]
    mixed = " ".join(made_up_text(lang, 100, n) for lang, n in (("x", 90), ("y", 70), ("z", 40)))
    docs = spark.createDataFrame([*labelled, (100, mixed, None), (101, "12 34", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in languages.keep_known_languages(docs).collect()} == {*range(90), 100}


def test_rare_languages_are_learned(spark):
    from segdrivers.llm import languages

    rows = [(i, made_up_text("y" if i in (7, 1900) else "x", i, 20), "y" if i in (7, 1900) else "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert languages.fit_on(docs, 100)[0] == ["x", "y"]
    assert languages._shared_out({"a": 2, "b": 900, "c": 5000}, 1000) == {"a": 2, "b": 499, "c": 499}


def test_languages_and_quality_on_held_out_documents(spark, data_dir, docs, nothing):
    from segdrivers.llm import document_quality, languages, queries

    folder = f"{data_dir}/sf0.01"
    table = queries.documents(spark, folder)
    found = queries.document_languages(spark, folder).join(table, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = queries.quality_scores(spark, folder).join(labels, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    kept = languages.keep_known_languages(docs)
    assert kept.columns == docs.columns and not {16, 19, 22, 43} & {r.doc_id for r in kept.collect()}
    assert languages.keep_known_languages(nothing).count() == 0
    model = document_quality.fit_on(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in document_quality.score(docs, model).collect()} == {0.5}
