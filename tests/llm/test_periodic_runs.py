"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random

from songlytics.llm import periodic_runs


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(1), [None, "", " \n", "a a a", "a a a a a a", "word " * 30_000]
    for n in range(150):
        words = rng.choices("abcdé"[:rng.randrange(1, 6)], k=rng.randrange(1, 130))
        start, period = rng.randrange(len(words)), rng.randrange(1, 20)
        looped = [words[i if i < start else start + (i - start) % period] if i < start + period else None for i in range(len(words))]
        for i in range(start, len(words)):
            looped[i] = words[start + (i - start) % period] if start + period <= len(words) else words[i]
        texts.append(rng.choice(["\n", "  ", "\t"]) + " ".join(looped if n % 2 else words))
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, runs int").repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    digests = {r["doc_id"]: r for r in periodic_runs.run_digest(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = [(0, 30_000, 1)] if i == 5 else runs_of(words)
        assert [tuple(r) for r in got[i]["runs"]] == expected
        dropped = {w for start, length, period in expected for w in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i]["n_words"] == len(words) and digests[i]["n_runs"] == len(expected)
        top = max(expected, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        assert (digests[i]["start"], digests[i]["length"], digests[i]["period"]) == top
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in expected)
        assert digests[i]["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert periodic_runs.run_digest(docs.limit(0)).count() == 0
