"""Periodic runs, spelling groups and url rules against brute force."""

import hashlib
import random

from ledgerline.llm import jobs, periodic_runs, spelling, url_rules


def slow_runs(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, alike in enumerate(same):
            if alike and start is None:
                start = i
            elif not alike and start is not None:
                end = i + q
                if end - start >= max(24, 3 * q) and not any(q % p == 0 and a <= start and end <= a + n for a, n, p in found):
                    found.append((start, end - start, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_texts(seed, texts):
    rng = random.Random(seed)
    for _ in range(texts):
        words = []
        for _ in range(rng.randrange(6)):
            base = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.randrange(1, 60))]
            nested = ((base[:3] * 20)[:rng.randrange(60)] + base[3:9]) * 9
            words += rng.choice([base, (base * 60)[:rng.randrange(200)], nested[:rng.randrange(300)], words[:rng.randrange(len(words) + 1)]])
        yield words


def test_runs_equal_brute_force(spark, odd_docs):
    texts = [*repetitive_texts(5, 400)]
    for words, runs in zip(texts, periodic_runs.find_runs([[w.encode() for w in t] for t in texts])):
        assert [tuple(r) for r in runs.tolist()] == slow_runs(words)
    docs = spark.createDataFrame([(i, " \n".join(t), i) for i, t in enumerate(texts[:80])], "doc_id long, text string, runs long")
    for r in periodic_runs.collapse_runs(docs, ["doc_id", "runs"]).collect():
        words, runs = texts[r.doc_id], slow_runs(texts[r.doc_id])
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert ([tuple(x) for x in r.runs], r.collapsed) == (runs, " ".join(w for i, w in enumerate(words) if i not in gone))
    for r in jobs.repetition_table(docs).collect():
        runs = slow_runs(texts[r.doc_id])
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, (r.start, r.length, r.period)) == (len(runs), best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
    odd = periodic_runs.collapse_runs(odd_docs, ["doc_id", "score"]).collect()
    assert len(odd) == odd_docs.count() and {len(r.runs) for r in odd if r.doc_id == 70} == {1}
    assert {r.collapsed for r in odd if r.doc_id in (60, 61, 70)} == {"", "word"}
    assert periodic_runs.collapse_runs(odd_docs.limit(0), ["doc_id"]).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return b[i + 1:] == (a[i + 1:] if len(a) == len(b) else a[i:])


def test_spelling_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    roots = ["".join(rng.choice("abcé") for _ in range(rng.randrange(6, 10))) for _ in range(25)] + ["x" * 400]
    counts = {}
    for root in roots:
        word, n = root, rng.choice([700, 5000])
        while n >= 3:
            counts[word] = counts.get(word, 0) + n
            at = rng.randrange(len(word))
            word, n = word[:at] + rng.choice(["", "b", "ab"]) + word[at + 1:], n // rng.choice([4, 5, 6])
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    docs = spark.createDataFrame([(" 7-".join([w.upper() if "é" not in w and n % 2 else w] * n),) for w, n in counts.items()] +
                                 [(None,), ("",), ("short words 12345678",)], "text string")
    expected = {}
    for w, n in words.items():
        near = [x for x in words if one_edit(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        expected[w] = (best if best and words[best] >= 5 * n else None, n, len(near))
    for together in (20_000, 7):  # small parts: those with many words alike become grids
        monkeypatch.setattr(spelling, "TOGETHER", together)
        found = {r.word: r for r in spelling.group_spellings(docs).collect()}
        assert {w: (r.form, r.n, r.n_near) for w, r in found.items()} == expected
        for w, r in found.items():
            root = w
            while expected[root][0]:
                root = expected[root][0]
            assert r.root == root and r.form_n == (words[r.form] if r.form else None)
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def test_url_rules_equal_brute_force(spark):
    rng = random.Random(3)
    labels, steps = ["a", "b", "ab", "net"], ["/", "/x", "/x/", "/x/y", "", "/é"]
    host = lambda: ".".join(rng.choice(labels) for _ in range(rng.randrange(1, 5)))
    rules = {(host(), rng.choice(steps) + rng.choice(steps)): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"http{'s' * (i % 2)}://{host().upper()}{rng.choice(steps)}{rng.choice(steps)}{rng.choice(['', '?q=/x', '#a://b'])}" for i in range(700)]
    urls += [None, "", "no address", "://", "http://", "http://a.net"] + urls[:1] * 300
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string").repartition(7)

    def slow(url):
        rest = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
        name, slash, path = rest.partition("/")
        name, path = name.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if f".{name}".endswith(f".{h}") and path.startswith(p)]
        return (name, path, *(max(fits)[2:] if fits else (None, "allow")))

    table = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, table).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == slow(urls[r.page_id]), urls[r.page_id]
    everywhere = spark.createDataFrame([(None, None, "block"), ("", "", "allow")], table.schema)
    assert {r.verdict for r in url_rules.judge_urls(pages, everywhere).collect()} == {"block"}
    assert {(r.rule, r.verdict) for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {(None, "allow")}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
