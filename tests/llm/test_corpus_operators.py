"""Corpus operators against plain Python on small texts, odd rows included.

All texts, card numbers and credentials here are made up for the tests.
"""

import gzip
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from songlytics.llm import (decontamination, near_duplicates, packing, personal_data, quality, repeated_passages, secrets,
                            sharding, textscan, url_rules, warc)
from songlytics.session import new_work_dir

DOCS = "doc_id bigint, text string, body string, spans string"


def docs(spark, texts):
    """Documents whose other columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "b", None) for i, t in enumerate(texts)], DOCS).repartition(3)


def prose(seed, n):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(300)}" for _ in range(n)]


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_near_duplicates_link_copies_and_leave_others(spark):
    base = prose(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    far = base[:60] + prose(2, 140)
    texts = [" ".join(base), " \n".join(base).upper(), " ".join(near), " ".join(far), None, "", "one two", "one two", " "]
    got = by_id(near_duplicates.near_duplicate_components(spark, docs(spark, texts)))
    assert [got[i]["component_id"] for i in range(9)] == [0, 0, 0, 3, 4, 5, 6, 6, 8]
    assert [got[i]["n_shingles"] for i in (0, 4, 5, 6)] == [196, 0, 0, 1]
    kept = near_duplicates.keep_one_of_each(spark, docs(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 6, 8]
    assert kept.columns == ["doc_id", "text", "body", "spans"]


def test_near_duplicate_components_equal_brute_force(spark):
    """Copies edited to different degrees: some are alike only to copies other than the least edited one."""
    rng = random.Random(6)
    base, texts = prose(106, 120), []
    for _ in range(25):
        words = list(base)
        for _ in range(rng.randrange(2, 6)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(8)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if component[i] != component[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = by_id(near_duplicates.near_duplicate_components(spark, docs(spark, texts)))
    assert [got[i]["component_id"] for i in range(len(texts))] == component


@pytest.mark.parametrize("per_task", [1000, 7])
def test_every_member_of_a_crowded_bucket_is_compared(spark, per_task, monkeypatch):
    """The only two alike of 60 texts in one bucket are those of least reach."""
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_TASK", per_task)
    rng = np.random.default_rng(8)
    sets = [np.unique(rng.integers(0, 2**63, 40, np.uint64)) for _ in range(60)]
    sets[59] = np.unique(np.append(sets[58][:-3], sets[59][:3]))
    rows = [(1, bytes([i]), len(s), 1000 - i, near_duplicates.parity_sketch(s).view(np.int64).tolist()) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "bucket bigint, set_id binary, n_shingles bigint, reach bigint, sketch array<bigint>")
    shingles = spark.createDataFrame([(bytes([i]), s.tolist()) for i, s in enumerate(sets)], "set_id binary, shingles array<bigint>")
    groups = near_duplicates.linked_groups(spark, members, near_duplicates.star_pairs(spark, members), shingles)
    assert {(bytes(r["node"])[0], bytes(r["component"])[0]) for r in groups.collect()} == {(58, 58), (59, 58)}


@pytest.mark.parametrize("crowded", [30_000, 1])
def test_repeated_passages_equal_brute_force(spark, crowded, monkeypatch):
    rng = random.Random(3)
    shared = "".join(rng.choices("abcé ", k=700))
    texts = [None, "", "short", shared, shared, "x" * 900]
    for _ in range(12):
        a, b = rng.randrange(300), rng.randrange(200, 400)
        texts.append("".join(rng.choices("abc ", k=150)) + shared[a:a + b] + "".join(rng.choices("abc ", k=90)))
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    monkeypatch.setattr(repeated_passages.repeated_spans, "__defaults__", ("text", crowded))
    got = by_id(repeated_passages.without_repeats(spark, docs(spark, texts)))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert bytes(got[i]["kept"]) == bytes(np.frombuffer(d, np.uint8)[~gone])


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_only_contexts_that_may_repeat_are_transformed(shard_bytes, monkeypatch):
    rng = random.Random(5)
    shared, lone = "".join(rng.choices("abc ", k=320)).encode(), ["".join(rng.choices("abc ", k=300)).encode() for _ in range(20)]
    mixed = lone[0][:150] + lone[1][:150]  # all its symbols repeat, but no passage does
    contexts = [*lone[:9], shared[:250], b"x" * 260, shared[30:], *lone[9:], shared[60:290], mixed]
    starts = {}
    for i, c in enumerate(contexts):
        for k in range(len(c) - 199):
            starts.setdefault(c[k:k + 200], []).append((i, k))
    found = [[k for same in starts.values() if len(same) > 1 for j, k in same if j == i] for i in range(len(contexts))]
    merge, sizes = repeated_passages.merged_intervals, []
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeated_passages, "merged_intervals", lambda shards: sizes.append(sum(len(s[0]) for s in shards)) or merge(shards))
    first, last = repeated_passages.repeated_places(contexts)
    assert list(zip(first, last)) == [(min(f), max(f)) if f else (-1, -1) for f in found]
    assert sizes == [sum(len(c) + 1 for c, f in zip(contexts, found) if f or c == mixed)]
    assert all((places == -1).all() for places in repeated_passages.repeated_places(lone))


def test_benchmark_passages_equal_brute_force(spark):
    items = [("a", " ".join(prose(5, 30))), ("b", "Tiny item here"), ("c", None), (None, " ".join(prose(6, 14))), ("b", "Tiny item here")]
    texts = [" ".join(prose(7, 40) + prose(5, 30)[4:20] + prose(8, 5)), "so a TINY, item; here it is", "tiny item", None, "",
             " ".join(prose(5, 30)[:12]), " ".join(prose(9, 900) + ["tiny item here"]), " ".join(prose(6, 14) * 3)]
    table = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(decontamination.contamination_report(docs(spark, texts), table))
    assert [got[i]["n_hit"] for i in range(8)] == [16, 3, 0, 0, 0, 0, 3, 42]
    assert [got[i]["n_items"] for i in range(8)] == [1, 1, 0, 0, 0, 0, 1, 1]
    assert [got[i]["contaminated"] for i in range(8)] == [True, True, False, False, False, False, False, True]
    assert got[0]["items_sha256"] == hashlib.sha256(b"a").hexdigest()
    left = decontamination.remove_contamination(docs(spark, texts), table)
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4, 5, 6]


def test_long_passages_are_cut_from_documents_that_stay(spark):
    item = " ".join(prose(1, 100))
    texts = [" ".join(prose(2, 1500)) + ", " + item.upper() + "; " + " ".join(prose(3, 900)), "is (two words) " + " ".join(prose(4, 90)), None]
    items = spark.createDataFrame([("a", item), ("b", "two words")], "item_id string, text string")
    left = by_id(decontamination.remove_contamination(docs(spark, texts), items))
    assert left[0]["text"] == " ".join(prose(2, 1500)) + ", ; " + " ".join(prose(3, 900))
    assert left[1]["text"] == texts[1] and left[2]["text"] is None


def test_benchmark_passages_are_found_and_cut_by_one_python_process_per_task(spark):
    items = spark.createDataFrame([("a", " ".join(prose(1, 100)))], "item_id string, text string")
    left = decontamination.remove_contamination(docs(spark, ["one text"]), items)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("MapInArrow|ArrowEvalPython|BatchEvalPython|MapInPandas", plan)) == 1


def test_small_blocks_of_items_find_the_same(spark, monkeypatch):
    table = spark.createDataFrame([(str(i), " ".join(prose(i, 20))) for i in range(6)], "item_id string, text string")
    texts = docs(spark, [" ".join(prose(1, 20) + prose(4, 20)), "nothing here"])
    whole = by_id(decontamination.contamination_report(texts, table))
    monkeypatch.setattr(decontamination.item_blocks, "__defaults__", (25,))
    assert by_id(decontamination.contamination_report(texts, table)) == whole
    assert whole[0]["n_items"] == 2 and whole[0]["n_hit"] == 40


def test_personal_data_spans(spark):
    texts = ["mail é me.x@mail.example.org, 10.0.0.256 10.0.0.7.", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +44 (20) 7946-0958 now", "iban GB82 WEST 1234 5698 7654 32", None, "a.b" * 20_000, "1 " * 6000]
    got = {i: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
           for i, r in by_id(personal_data.personal_data(docs(spark, texts))).items()}
    assert got[0] == [("email", 7, 28), ("ip", 41, 49)]
    assert got[1] == [("card", 5, 24)]
    assert got[2] == [("phone", 5, 23)]
    assert got[3] == [("account", 5, 32)]
    assert got[4] == got[5] == got[6] == []


def test_account_numbers_end_where_their_country_says(spark):
    """Made-up and sample numbers before capitalised words, other numbers and each other."""
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{german} Thanks", f"{german} BIC", f"{german} 2024", f"{german} {british} A", "DE89 3704 0044 0532 0130 01 Thanks", f"{german}X"]
    got = by_id(personal_data.personal_data(docs(spark, texts)))
    found = [[s["value"] for s in got[i]["spans"] if s["kind"] == "account"] for i in range(6)]
    assert found == [[german], [german], [german], [german, british], [], []]


def test_a_ledger_written_by_two_runs_repeats_no_row(spark):
    """The credential is made up for the test."""
    ledger, table = new_work_dir(spark, "ledger"), docs(spark, ["token = abcdef0123456789", "token = abcdef0123456789", "none", None])
    first = secrets.scan_secrets(spark, table, ledger).collect()
    spark.read.parquet(ledger).write.mode("append").parquet(ledger)  # as if another run had scanned the same texts
    size = spark.read.parquet(ledger).count()
    again = secrets.scan_secrets(spark, table.union(docs(spark, ["secret: 'abcdefabcdef99'"])), ledger).collect()
    assert len(first) == 4 and len(again) == 5 and spark.read.parquet(ledger).count() == size + 1
    assert [len(r["secret_spans"]) for r in sorted(again, key=lambda r: str(r["text"]))] == [0, 0, 1, 2, 2]


def test_private_keys_are_masked_with_their_body(spark):
    """The keys are made up for the test."""
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(["MIIEmadeUp+/" * 5 + "Test"] * 20 + ["shortEnd"])
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    texts = [f"a {begin}\n{body}\n{end} b", f"a {begin}\n{fields}{body}\n{end} b", f"a {begin}\n{body}\nand so on",
             f"a {begin}\n{fields}{body}", f"a {begin} is a first line", 'a "' + f"{begin}\n{body}\n{end}".replace("\n", "\\n") + '" b',
             f"a {begin}\n{body}\n{begin}\n{body}\n{end} b", f"a {begin}\n" + "x-y " * 50_000]
    got = by_id(secrets.mask_secrets(spark, docs(spark, texts), new_work_dir(spark, "ledger")))
    mask = secrets.MASK
    assert [got[i]["text"] for i in range(7)] == [
        f"a {mask} b", f"a {mask} b", f"a {mask}\nand so on", f"a {mask}", f"a {mask} is a first line", f'a "{mask}" b', f"a {mask}\n{mask} b"]
    assert got[7]["text"] == f"a {mask}\n" + "x-y " * 50_000


def test_secrets_are_scanned_once_and_masked(spark):
    text = 'x password: "abcdefgh12345" y 0123456789abcdef0 token=short'
    ledger = new_work_dir(spark, "ledger")
    rows = docs(spark, [text, text, None, "plain"])
    first = by_id(secrets.scan_secrets(spark, rows, ledger))
    assert [(s["kind"], s["start"]) for s in first[0]["secret_spans"]] == [("assign", 2), ("hex", 30)]
    assert first[0]["secret_spans"] == first[1]["secret_spans"] and first[2]["secret_spans"] == []
    assert spark.read.parquet(ledger).count() == 3
    masked = by_id(secrets.mask_secrets(spark, docs(spark, [text, "new"]), ledger))
    assert spark.read.parquet(ledger).count() == 4
    assert masked[0]["text"] == f'x {secrets.MASK}" y {secrets.MASK} token=short'


def test_quality_measures_and_cascade(spark):
    good = " ".join(prose(11, 60))
    texts = [good, good + "\n" + good, "few words", None, " ".join(w + "###" for w in prose(12, 60)), "same " * 60,
             " ".join(w.upper() + "!!" for w in prose(13, 60))]
    got = by_id(quality.quality_report(docs(spark, texts)))
    assert [got[i]["kept"] for i in range(7)] == [True, False, False, False, False, False, False]
    assert got[1]["n_dup_lines"] == 1 and got[1]["n_repeat_words"] == 120
    assert got[4]["n_symbols"] == 180 and not got[4]["base_failed"]
    assert [r["doc_id"] for r in quality.keep_good(docs(spark, texts)).collect()] == [0]


def test_best_fit_plan_fills_sequences():
    rng = random.Random(4)
    lengths = [rng.randrange(1, 101) for _ in range(3000)]
    plan = packing.best_fit_plan({n: lengths.count(n) for n in set(lengths)}, 100)
    used, ends = {}, {}
    for n in sorted(set(lengths), reverse=True):
        own = plan[plan[:, 0] == n]
        for rank in range(lengths.count(n)):
            _, first, sequence, offset = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
            used.setdefault(sequence + rank - first, []).append((offset, n))
    for parts in used.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= 100
    assert len(used) <= sum(lengths) / 100 * 1.01 + 1


def test_shards_are_gapless_and_growth_takes_into_the_new_one_only(spark):
    rows = docs(spark, [f"t{i}" for i in range(3000)] + [None])
    got = sharding.shard_documents(spark, rows).collect()
    for shard in range(8):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 200
    assert {r["grown_shard"] for r in got if r["grown_shard"] != r["shard"]} == {8}


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/fr/1", "HTTP://X.EXAMPLE.COM/de/?q", "http://example.com/en/",
            "https://notnet/x", "http://net", None, "no scheme", "http://b.org/fr/#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = by_id(url_rules.judge_urls(spark, pages, url_rules.rule_table(spark, url_rules.RULES)), "page_id")
    assert [got[i]["rule"] for i in range(9)] == ["example.net/en/", "net/", "example.com/de/", None, None, None, None, None, "org/fr/"]
    assert [got[i]["verdict"] for i in range(9)] == ["allow", "block", "block"] + ["allow"] * 6
    assert (got[2]["host"], got[2]["path"], got[7]["host"]) == ("x.example.com", "/de/", "")


def test_archives_round_trip_and_share_payloads(spark):
    big = "é" * 600
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", "x")]
    path = new_work_dir(spark, "archive")
    warc.write_archives(spark, spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    got = by_id(warc.read_archives(spark, path), "page_id")
    assert (got[1]["record_type"], got[1]["refers_to"], got[2]["record_type"]) == ("revisit", 2, "response")
    assert got[1]["payload_bytes"] == 1200 and got[1]["payload_digest"] == hashlib.sha1(big.encode()).hexdigest()
    assert bytes(got[2]["payload"]).decode() == big and got[4]["record_type"] == "response"
    assert len(got) == 6 and all(r["problem"] is None for r in got.values())


def plain_record(kind, payload, content_type="text/plain", line="WARC/1.1"):
    return f"{line}\r\nWARC-Type: {kind}\r\nContent-Type: {content_type}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_damaged_first_line_costs_one_record():
    """Payloads that are gzip files do not make the archive a packed one."""
    records = [plain_record("resource", gzip.compress(f"file {i}".encode() * 30)) for i in range(5)]
    data = records[0].replace(b"WARC/1.1", b"WXRC/1.1") + b"".join(records[1:])  # deliberately corrupted
    found = list(warc.salvage(data))
    assert [gzip.decompress(r.payload) for r in found if not r.problem] == [f"file {i}".encode() * 30 for i in range(1, 5)]
    assert sum(r.size for r in found) == len(data)


def test_members_with_several_records_give_them_all():
    records = [plain_record("conversion", f"text {i} ".encode() * 9000) for i in range(40)]
    http = plain_record("response", b"HTTP/1.1 200 OK\r\n\r\nbody", "application/http; msgtype=response")
    one = gzip.compress(b"".join(records) + http)
    found = list(warc.salvage(one + one))
    assert [r.payload for r in found] == 2 * ([f"text {i} ".encode() * 9000 for i in range(40)] + [b"body"])
    damaged = bytearray(gzip.compress(b"".join(records), 0))
    damaged[len(damaged) // 2] ^= 0xFF  # deliberately corrupted
    found = list(warc.salvage(bytes(damaged[:-3000]) + one))
    saved = [r for r in found if not r.problem]
    assert len(saved) > 15 + 41 and saved[0].payload == b"text 0 " * 9000
    assert [r.problem is None for r in found].count(False) >= 1


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_skips_damage_and_reports_gaps(packed):
    parts = []
    for i in range(5):
        payload = f"page {i} ".encode() * 50
        parts.append(warc.record_bytes("response", i, None, "u", payload, hashlib.sha1(payload).hexdigest()))
    if not packed:
        parts = [gzip.decompress(p) for p in parts]
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 0xFF  # deliberately corrupted
    data = b"".join([parts[0], parts[1], bytes(broken), parts[3], parts[4][:-20]])
    found = list(warc.salvage(data))
    assert [r.problem is None for r in found] == [True, True, False, True, False]
    assert sum(r.size for r in found) == len(data)
    assert re.search(b"page 3", found[3].payload)


def test_empty_tables_and_clashing_columns(spark):
    """Stages return the columns they were given, whatever their names, and accept tables without rows."""
    names = ["kept_id", "kept", "found", "row", "blob", "secret_spans", "removed", "component"]
    text = " ".join(prose(20, 60))
    wide = docs(spark, [text, text, None]).select("*", *[F.lit("own").alias(n) for n in names])
    items = spark.createDataFrame([("a", "no such words here")], "item_id string, text string")
    stages = [quality.keep_good, lambda d: near_duplicates.keep_one_of_each(spark, d),
              lambda d: decontamination.remove_contamination(d, items),
              lambda d: secrets.mask_secrets(spark, d, new_work_dir(spark, "ledger"))]
    for stage, left in zip(stages, [2, 2, 3, 3]):
        got = stage(wide)
        rows = got.collect()
        assert got.columns == wide.columns and len(rows) == left
        assert all(r[n] == "own" for r in rows for n in names)
        assert stage(wide.where("false")).collect() == []


def test_texts_around_one_template_meet_only_where_alike(spark):
    """Texts share 80% of their shingles with all others, too few to be alike; one has a near copy."""
    rng = np.random.default_rng(9)
    template = rng.integers(0, 2**63, 160, np.uint64)
    sets = [np.unique(np.append(template, rng.integers(0, 2**63, 40, np.uint64))) for _ in range(80)]
    sets.append(np.unique(np.append(sets[7][:-12], rng.integers(0, 2**63, 8, np.uint64))))
    rows = [(1, bytes([i]), len(s), 1, near_duplicates.parity_sketch(s).view(np.int64).tolist(), bytes([i]), 1) for i, s in enumerate(sets)]
    still_open = spark.createDataFrame(rows, "bucket bigint, set_id binary, n_shingles bigint, reach bigint, sketch array<bigint>, "
                                             "component binary, parts bigint")
    shingles = spark.createDataFrame([(bytes([i]), s.tolist()) for i, s in enumerate(sets)], "set_id binary, shingles array<bigint>")
    pairs = {tuple(sorted((r["a"][0], r["b"][0]))) for r in near_duplicates.rare_shingle_pairs(spark, still_open, shingles).collect()}
    assert (7, 80) in pairs and len(pairs) < 100


def test_url_rules_equal_brute_force(spark):
    """Nested rules over many ranges; one host has a third of the urls."""
    rng = random.Random(14)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "org", "ba.org", "x.net", "net"]
    paths = ["/", "/p", "/p/", "/p/q", "/pq", "/z/"]
    rules = sorted({(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(25)}.items())
    urls = [f"http://{rng.choice(hosts + ['hot.a.org'] * 4)}{rng.choice(paths + [''])}{rng.choice(['', 'q', '/r', '?p'])}" for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    table = url_rules.rule_table(spark, [(h, p, v) for (h, p), v in rules])
    got = by_id(url_rules.judge_urls(spark, pages, table), "page_id")
    for i, url in enumerate(urls):
        host, path = re.fullmatch(r"http://([^/?#]*)([^?#]*).*", url).groups()
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        expected = max(fits)[2:] if fits else (None, "allow")
        assert (got[i]["rule"], got[i]["verdict"]) == expected, url
    assert len(got) == 400 and url_rules.judge_urls(spark, pages.where("false"), table).collect() == []


def test_quality_rules_take_little_memory_besides_the_texts():
    # Made-up texts of 6 MB in all.
    column = pa.array([" ".join(f"w{i * j % 977}" for j in range(400)) for i in range(3000)])
    tracemalloc.start()
    for _, _, texts in textscan.text_chunks(column):
        quality.passes(quality.Measures(texts), quality.BASE_RULES + quality.STYLE_RULES)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
