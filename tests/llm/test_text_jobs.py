"""Each text operator against a plain version of itself, on small rows made up for the test."""

import bisect
import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordprep.llm import range_coding, warc
from recordprep.llm.decontamination import benchmark_overlaps, without_contaminated
from recordprep.llm.fm_index import FmIndex
from recordprep.llm.language_id import identify_languages, in_known_language, train_language_model
from recordprep.llm.language_model import score, token_chances, train
from recordprep.llm.license_scan import LICENSES, canonical, known_licenses, scan_licenses
from recordprep.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from recordprep.llm.nearest_vectors import nearest
from recordprep.llm.packing import pack, plan_sequences
from recordprep.llm.token_archive import read_archive, write_archive
from recordprep.llm.tokens import encode, tokenizer_json
from recordprep.llm.url_filters import judge_urls

DOCS = "doc_id long, text string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefgh", k=4)) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_warc_round_trip(spark, tmp_dir):
    page = "<p>é</p>" * 40
    rows = [(3, "http://a", page), (1, "http://b\n", page), (2, None, "short"), (4, "x", "short"), (5, "y", None), (None, "z", page), (6, "w", ""), (1, "http://b", page)]
    path = os.path.join(tmp_dir, "warc")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first", F.lit(1)), path)
    found = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_warc(spark, path).collect())
    want = Counter()
    for page_id, _, html in rows:
        body = (html or "").encode()
        again = html == page and page_id != 1
        want[page_id, "revisit" if again else "response", 1 if again else None, len(body), hashlib.sha256(body).hexdigest()] += 1
    assert found == want


@pytest.mark.parametrize("record", [b"", b"HTTP/1.1 200\r\n\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nab\r\n\r\n", b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"])
def test_damaged_warc_records_are_refused(record):
    with pytest.raises(ValueError):
        warc.parse_record(record)


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 12))
    x[700:760] = x[40]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 12), (9003, [float("nan")] * 12), (9004, [None] * 12), (None, [1.0] * 12)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        s = x @ x[q]
        want = [i for i in np.lexsort((np.arange(1500), -np.round(s, 9))) if i != q][:20]
        hits += len(set(want) & set(got[q]))
    assert hits / (75 * 20) >= 0.9 and set(got) == set(range(0, 1500, 20))
    if {40, *range(700, 719)} <= set(got[720]):
        assert got[720] == [40, *range(700, 719)]


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 4, 600)
    text[-1] = 0
    index = FmIndex(text.astype(np.int32))
    for phrase in itertools.product((1, 2, 3), repeat=3):
        low, high = index.search(np.array([phrase], np.int32))
        want = [i for i in range(len(text) - 2) if tuple(text[i:i + 3]) == phrase]
        assert sorted(index.locate(np.arange(low[0], high[0]))) == want


def test_benchmark_overlaps(spark, monkeypatch):
    passage = prose(20, 1)
    docs = [(1, f"Some words. {passage.upper()}! end"), (2, prose(50, 2)), (3, None), (4, ""), (5, passage), (5, passage), (6, "so tiny item here"), (7, prose(2000, 3) + " " + passage)]
    items = spark.createDataFrame([(1, passage), (2, "tiny item"), (3, None), (4, "..."), (1, passage)], "item_id long, text string")
    frame = spark.createDataFrame(docs, DOCS).withColumn("n_hit", F.lit("own"))
    want = {1: ([(2, 22)], ["1"]), 2: ([], []), 3: ([], []), 4: ([], []), 5: ([(0, 20)], ["1"]), 6: ([(1, 3)], ["2"]), 7: ([(2000, 2020)], ["1"])}
    for most in (1 << 20, 1):  # all items at once, then in turns
        monkeypatch.setattr("recordprep.llm.decontamination.PHRASE_BYTES", most)
        found = benchmark_overlaps(frame, items).collect()
        assert len(found) == len(docs)
        assert {r.doc_id: ([tuple(s) for s in r.spans], r["items"]) for r in found} == want
    kept = without_contaminated(frame, items)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 7] and kept.columns == frame.columns
    assert benchmark_overlaps(frame, items.limit(0)).where("size(spans) > 0").count() == 0


def test_urls(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("b.com", "/x/y", "allow"), ("net", "/es/", "block"), ("", "/", "block")]
    urls = ["http://a.B.com/x/1?q", "http://b.com/x/yz", "http://bb.com/x/", "http://q.net/es/#t", "http://q.net/e", "com/", None, "", "s://b.com", "s://b.com?/x/", "http://b.com/x/1", "http://" + "a." * 3000 + "com/"]
    rows = [(i, u) for i, u in enumerate(urls)] + [(0, urls[0])]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    got = Counter((r.page_id, r.rule, r.verdict) for r in found)
    want = [(0, "b.com/x/", "block")] * 2 + [(1, "b.com/x/y", "allow"), (2, "com/", "allow"), (3, "net/es/", "block"), *((i, None, "allow") for i in range(4, 10)), (10, "b.com/x/", "block"), (11, "com/", "allow")]
    assert got == Counter(want)


def test_near_duplicates_match_all_pairs(spark):
    rng, docs = random.Random(3), []
    for family in range(12):
        words = prose(120, family).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(8)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            docs.append((len(docs), " ".join(copy)))
    docs += [(900, None), (901, ""), (902, "one two"), (903, "One  two"), (904, "one"), (5, docs[5][1])]
    sets = {}
    for i, text in docs:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and group[a] != group[b] and 100 * both >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    frame = spark.createDataFrame(docs, DOCS)
    found = near_duplicate_groups(frame, 3, 85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter((i, len(sets[i]), group[i]) for i, _ in docs)
    kept = [r.doc_id for r in without_near_duplicates(frame, 3, 85).collect()]
    assert sorted(kept) == sorted(i for i in sets if group[i] == i)


def test_crowded_regions_lose_no_near_duplicate(spark, monkeypatch):
    monkeypatch.setattr("recordprep.llm.near_duplicates.REGION", 8)
    words = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join([*words[:i], "x", *words[i + 1:]])) for i in range(60)]
    # 297 of 367 shingles, 81 %, are shared with each of the first sixty texts at most
    docs += [(100 + i, " ".join([*words, *(f"own{i}_{k}" for k in range(66))])) for i in range(40)]
    found = near_duplicate_groups(spark.createDataFrame(docs, DOCS), 3, 80).collect()
    assert {r.component_id for r in found} == {0}


def test_languages(spark):
    rows = [(i, prose(30, i) if i % 2 else prose(30, i).translate(str.maketrans("abcdefgh", "stuvwxyz")), "one" if i % 2 else "two") for i in range(300)]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string")
    model = train_language_model(docs.where("doc_id < 200"))
    found = identify_languages(docs.where("doc_id >= 200"), model)
    assert found.where("lang = lang_pred").count() >= 98
    odd = spark.createDataFrame([(1, None, None), (2, "", "one"), (3, "12 !", "two"), (4, "abcd " * 50_000, None)], docs.schema)
    assert [r.lang_pred for r in identify_languages(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "one"]
    assert {r.lang_pred for r in identify_languages(odd, train_language_model(docs.limit(0))).collect()} == {"und"}
    assert in_known_language(docs.union(odd)).count() == 301


ODD_TEXTS = [None, "", " ", "a  b ", " a\n\nb, c.", "don't 's", "<|endoftext|> a<|endoftext|>", "ΣΑΣ Σ, x\u3000y \u0301z", "1,2. x|y", "\u00a0 é, été. "]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_whole_texts(name):
    tokenizer = tokenizer_json(name)
    ids, ends = encode(pa.array(ODD_TEXTS), tokenizer)
    whole = Tokenizer.from_str(tokenizer)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]


@pytest.mark.parametrize("n", [0, 1, 64, 100, 300_000])
def test_range_coding_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.5, n), 50_000)
    table = range_coding.Table(*np.unique(np.append(ids, 3), return_counts=True))
    block = range_coding.encode_block(ids, np.array([7]), np.array([n]), 11, table)
    head, doc_ids, sizes, back = range_coding.decode_block(memoryview(block), table)
    assert (head["first"], doc_ids.tolist(), sizes.tolist()) == (11, [7], [n]) and np.array_equal(back, ids)
    with pytest.raises(ValueError):
        range_coding.decode_block(memoryview(block[:-1] + bytes([block[-1] ^ 1])), table)


def test_token_archive(spark, tmp_dir):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    rows = list(enumerate(ODD_TEXTS))[::-1]
    write_archive(spark.createDataFrame(rows, DOCS), os.path.join(tmp_dir, "ids"), tokenizer)
    start, whole = 0, Tokenizer.from_str(tokenizer)
    for r in read_archive(spark, os.path.join(tmp_dir, "ids")).orderBy("doc_id").collect():
        ids = whole.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    write_archive(spark.createDataFrame([], DOCS), os.path.join(tmp_dir, "none"), tokenizer)


def test_language_model_is_a_distribution(spark, tmp_dir):
    texts = ["a b a c", "a b", "b c c a b", None, "A d"]
    model = train(spark.createDataFrame(list(enumerate(texts)), DOCS), os.path.join(tmp_dir, "lm"))
    # one word and its end, over all known words and one unknown, and the end at once: all probability after a boundary
    asked = spark.createDataFrame([(i, w) for i, w in enumerate(["a a", "a b", "a c", "a d", "a zz", "a"])], DOCS)
    one = {r.text: r for r in score(asked, model).collect()}
    ends = {r.text: r.score for r in score(spark.createDataFrame([(0, "a"), (0, "")], DOCS), model).collect()}
    assert model.tokens == 18 and one["a zz"].n_known == 2 and one["a zz"].n_tokens == 3
    assert math.isclose(one["a zz"].base_score, sum(math.log10((c + 1) / (18 + 5 + 1)) for c in (5, 0, 5)))
    assert all(v < 0 for v in ends.values())
    empty = train(spark.createDataFrame([], DOCS), os.path.join(tmp_dir, "none"))
    assert {r.score for r in score(asked, empty).collect()} == {0.0}


def test_packing(spark):
    rng = np.random.default_rng(4)
    lengths = np.append(rng.integers(1, 65, 900), [64] * 20).tolist()
    plan = plan_sequences(np.bincount(lengths, minlength=65))
    assert sum((Counter({n: c * times for n, c in Counter(p).items()}) for p, times in plan), Counter()) == Counter(lengths)
    found = pack(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long"), 64).toPandas().sort_values(["sequence_id", "offset"])
    ends = found.groupby("sequence_id").length.cumsum()
    assert len(found) == len(lengths) and (ends - found.length == found.offset).all() and ends.max() <= 64
    # no more sequences than filling each gap with the longest piece that fits
    left, plain = sorted(lengths), 0
    while left:
        gap, plain = 64 - left.pop(), plain + 1
        while fits := bisect.bisect_right(left, gap):
            gap -= left.pop(fits - 1)
    assert found.sequence_id.nunique() <= plain + 1


def test_licenses(spark):
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + LICENSES["MIT"].upper()), (2, "text\nReleased under the  MIT Licence!"), (3, None), (4, ""), (4, ""), (5, LICENSES["ISC"] + " more")]
    found = scan_licenses(spark.createDataFrame(rows, DOCS), known_licenses(spark)).collect()
    assert Counter((r.doc_id, r.text_license, tuple(r.notices)) for r in found) == Counter([(1, "MIT", ()), (2, None, ("MIT",)), (3, None, ()), (4, None, ()), (4, None, ()), (5, None, ())])


def test_whole_license_files(spark):
    claim = "Copyright (c) 2020 A. Person"
    files = {"MIT": f"MIT License\n\n{claim}\n\n{LICENSES['MIT']}", "BSD-3-Clause": f"BSD 3-Clause License\n\n{claim}\nAll rights reserved.\n\n{LICENSES['BSD-3-Clause']}",
             "Apache-2.0": "Apache License\nVersion 2.0, January 2004\nhttps://www.apache.org/licenses/\n" + LICENSES["Apache-2.0"].split("APPENDIX")[0],
             "GPL-3.0-only": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n" + LICENSES["GPL-3.0-only"], "MPL-2.0": LICENSES["MPL-2.0"]}
    found = scan_licenses(spark.createDataFrame(list(enumerate(files.values())), DOCS), known_licenses(spark)).collect()
    assert {r.doc_id: r.text_license for r in found} == dict(enumerate(files))


@pytest.mark.parametrize("text, left", [
    ("Copyright (c) 2020 A. Person", ""), ("Copyright (c) 2013-2026, Kim Day and contributors.", ""), ("(C) 1999, 2001 The Regents of the University of X. All rights reserved.", ""),
    ("Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>", ""), ("Copyright (c) someone", ""), ("© 2020 Acme Inc. The quick fox, it ran.", "the quick fox it ran"),
    ("Copyright (c) 2020 Ann Person my cat sat here", "my cat sat here"), ("COPYRIGHT 2020 ANN PERSON PERMISSION IS GRANTED", "permission is granted"), ("The copyright holder", "the copyright holder")])
def test_only_the_claim_of_copyright_goes(spark, text, left):
    assert spark.range(1).select(canonical(F.lit(text))).first()[0] == left


@pytest.mark.parametrize("claim", ["© " + "2001 " * 100_000, "Copyright (c) 2020 " + ", ".join(f"Holder{i} Person" for i in range(40)), "© " + "2001, " * 50_000 + "Holder Person " * 50_000])
def test_claims_of_any_length_go(spark, claim):
    rows = [(1, claim + "\n" + LICENSES["MIT"])]
    assert scan_licenses(spark.createDataFrame(rows, DOCS), known_licenses(spark)).first().text_license == "MIT"


def test_license_in_one_line(spark):
    text = " ".join(LICENSES["MIT"].split())
    docs = [(1, "Copyright (c) 2020 A. Person " + text), (2, "MIT License Copyright (c) 2020 Acme Inc. " + text)]
    assert [r.text_license for r in scan_licenses(spark.createDataFrame(docs, DOCS), known_licenses(spark)).collect()] == ["MIT", "MIT"]


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "été", None), (3, "12 !", None), (4, None, None)], f"{DOCS}, lang string")
    assert sorted(r.doc_id for r in in_known_language(docs).collect()) == [1, 2]


def test_rows_of_one_id_are_dropped_by_their_own_text(spark):
    copy, other = prose(60, 1), prose(60, 2)
    kept = without_near_duplicates(spark.createDataFrame([(1, copy), (2, copy + " end"), (2, other)], DOCS))
    assert sorted(map(tuple, kept.collect())) == [(1, copy), (2, other)]


def test_copies_take_one_place_in_the_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("recordprep.llm.language_id.SAMPLE_TEXTS", 20)
    monkeypatch.setattr("recordprep.llm.byte_network.train", lambda windows, *_: seen.extend(map(bytes, windows)))
    train_language_model(spark.createDataFrame([(i, prose(5, i % 30), "one") for i in range(150)], f"{DOCS}, lang string"))
    assert len(seen) == len(set(seen)) == 20


def test_language_model_heeds_two_words(spark, tmp_dir):
    texts = ["a b c", "a b c", "d b e", "d b e", "f b", "c a"]
    model = train(spark.createDataFrame(list(enumerate(texts)), DOCS), os.path.join(tmp_dir, "lm"))
    got = {r.text: r.score for r in score(spark.createDataFrame([(0, "a b c"), (1, "a b e"), (2, "d b e"), (3, "d b c")], DOCS), model).collect()}
    assert got["a b c"] > got["a b e"] + 0.3 and got["d b e"] > got["d b c"] + 0.3
    # after any two words, the chances of all known words, the end and one unknown word make one
    words = pa.array([f"a b {w}".strip() for w in ["a", "b", "c", "d", "e", "f", "zz", ""]])
    distinct_ends = {}
    for text in words.to_pylist():
        distinct_ends[text] = token_chances(pa.array([text]), model)[2]
    assert math.isclose(sum(distinct_ends.values()), 1, rel_tol=1e-9)


def test_columns_of_any_name(spark):
    pieces = spark.createDataFrame([(i, 3 + i, "a", "b", 1) for i in range(9)], "doc_id long, length long, group string, Number string, offset int")
    found = pack(pieces, 16)
    assert found.columns == ["doc_id", "length", "group", "Number", "sequence_id", "offset"] and found.where("group = 'a' and Number = 'b'").count() == 9
    docs = spark.createDataFrame([(1, "some words", "x", 2)], f"{DOCS}, lettered string, Lettered_ int")
    assert [tuple(r)[:4] for r in identify_languages(docs, ([], None)).collect()] == [(1, "some words", "x", 2)]
