"""Filter audit, spelling groups and license notices against plain computations on made-up rows."""

import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, part string"


def cover(rows):
    """Rows with columns whose names the operators use themselves."""
    return [(i, t, None, s, 1, "w", "p") for i, t, s in rows]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_filter_audit(spark, nothing):
    from segdrivers.llm import filter_audit

    rng = np.random.default_rng(0)
    prose = lambda n, kinds: " ".join(f"w{k}" for k in rng.integers(0, kinds, n))
    texts = [prose(60, 1000), prose(60, 5), prose(10, 3), "A B C " + prose(60, 900), "$ " + prose(70, 999), "", None, "É" * 9, "AB#"]
    rows = [(i, texts[int(rng.integers(0, len(texts)))], [None, "", "a", "b"][i % 4]) for i in range(120)]
    rows += [rows[5], rows[5], (None, texts[0], "a"), (None, texts[1], None)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 100, 3)] + [(3, 0, None), (None, 1, 1)]
    docs = spark.createDataFrame(cover(rows), SCHEMA).repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(first.get(t or "", i), i)
    failed = []
    for i, t, s in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and first[t] < i}
        label = lambda k: i is not None and any(x[0] == i and x[k] == 1 for x in labels)
        failed.append((s or "", {f for f, x in fails.items() if x}, label(1), label(2)))
    expected = set()
    for part in {"", "a", "b"}:
        own = [x for x in failed if x[0] == part]
        shapley = Counter()
        steps = []
        for order in permutations("ABCDE"):
            for k, f in enumerate(order):
                before = set(order[:k])
                removed = [x for x in own if f in x[1] and not before & x[1]]
                shapley[f] += len(removed)
                steps.append((part, "".join(order), k + 1, sum(not (before | {f}) & x[1] for x in own), len(removed),
                              sum(f in x[1] and bool(before & x[1]) for x in own), sum(x[1] == {f} for x in own),
                              sum(x[2] for x in removed), sum(x[3] for x in removed)))
        expected |= {(*s, shapley[s[1][s[2] - 1]]) for s in steps}
    found = filter_audit.audit(docs, marks).collect()
    assert len(found) == 3 * 600 and {tuple(r) for r in found} == expected
    assert filter_audit.audit(nothing, marks).count() == 0


def apart(a, b):
    """Whether one letter was put in, left out or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spelled(rows):
    count = Counter()
    for i, t, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{w}".encode())
            if h % 31 == 0:
                w = w[: h % len(w)] + w[h % len(w) + 1 :]
            count[w] += len(w) >= 7
    words = {w: n for w, n in count.items() if n >= 2}
    near = {w: [x for x in words if apart(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def test_spelling_groups(spark, nothing, monkeypatch):
    from segdrivers.llm import spellings

    rng = np.random.default_rng(1)
    base = ["".join(rng.choice(list("abÉxé"), rng.integers(6, 12))) for _ in range(60)] + ["abababab", "aaaaaaaa", "aaaaaaa", "x" * 900]
    chain = ["governmentt"] * 2 + ["government"] * 25 + ["governments"] * 260
    some = [w if rng.random() < 0.6 else w[: (k := int(rng.integers(0, len(w))))] + "b" * int(rng.integers(0, 2)) + w[k + 1 :]
            for w in rng.choice(base, 6000)]
    words = [*some, *chain]
    rows = [(i, " ".join(words[i::40]) + " 12,x", "a") for i in range(40)] + [(None, " ".join(words[:50]), "a"), (50, None, "a"), (51, "", None)]
    rows += [rows[3]]
    monkeypatch.setattr(spellings, "SCANNED", 3000)  # several scans for each task
    found = spellings.spelling_groups(spark.createDataFrame(cover(rows), SCHEMA).repartition(3))
    expected = spelled(rows)
    assert len(expected) > 300 and {tuple(r) for r in found.collect()} == expected
    assert ("governmentt", "governments") in {(r.word, r.root) for r in found.collect()}
    assert spellings.spelling_groups(nothing).count() == 0


def test_pairs_one_edit_apart():
    from segdrivers.llm.spellings import one_edit_apart

    rng = np.random.default_rng(2)
    for _ in range(200):
        groups = [sorted({"".join(rng.choice(list("ab"), rng.integers(1, 6))) for _ in range(rng.integers(1, 12))}) for _ in range(3)]
        words, group = [w for g in groups for w in g], np.repeat([0, 1, 2], [len(g) for g in groups])
        table = np.array([w.encode() for w in words], "S7").view(np.uint8).reshape(-1, 7)
        found = list(zip(*(x.tolist() for x in one_edit_apart(table, np.array([len(w) for w in words]), group))))
        expected = {(a, b) for a in range(len(words)) for b in range(len(words)) if group[a] == group[b] and apart(words[a], words[b])}
        assert len(found) == len(expected) and set(found) == expected


def test_license_notices(spark, nothing):
    from segdrivers.llm import licenses

    rng = np.random.default_rng(3)
    prose = lambda n: " ".join(rng.choice(["the", "of", "to", "is", "this", "ka", "lo", "work", "license", "public"], n))
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this SOFTWARE"
    texts = [
        prose(300), "Released under the MIT License.", prose(90) + " mit-license, MIT  LICENSE " + prose(40) + " Apache License", "mit licenses",
        "the GNU General Public License, version 3", prose(77) + "\n" + mit.replace("hereby ", "") + prose(50), mit.replace("granted, free of charge", ""),
        "Licensed under CC BY-NC 4.0.", None, "", "#!?", "general public licenKe", prose(5000) + " mit license",
    ]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(1, texts[1], "a"), (1, texts[4], None), (None, texts[1], None)]

    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        named = {(label, i) for label, p in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()}
        half = max(len(n.split()) for _, n in licenses.TEMPLATES)
        alike = {}
        for a in range(0, max(len(words), 1), half):
            held = set(words[a : a + 2 * half])
            for label, notice in licenses.TEMPLATES:
                own = set(notice.split())
                if len(held & own) >= licenses.CONTAINMENT * len(own) - 1e-9:
                    alike[label] = max(alike.get(label, 0), len(held & own) / len(own))
        score = 1.0 if named else max(alike.values(), default=0.0)
        return len(words), tuple(sorted(named)), tuple(sorted({x for x, _ in named} | set(alike))), round(score, 9)

    found = licenses.license_notices(spark.createDataFrame(cover(rows), SCHEMA).repartition(3)).collect()
    assert Counter((r.doc_id, r.n_words, tuple(sorted(map(tuple, r.phrases))), tuple(r.labels), round(r.score, 9)) for r in found) == Counter(
        (i, *plain(t)) for i, t, _ in rows)
    of = {r.doc_id: r.labels for r in found if r.doc_id not in (1, None)}
    assert of[5] == ["mit"] and of[7] == ["cc"] and of[3] == [] and of[2] == ["apache", "mit"]
    assert licenses.license_notices(nothing).count() == 0
