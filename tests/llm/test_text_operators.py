"""Operators on document texts against plain restatements of their rules, with odd rows."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
import xxhash

from termclick.llm import decontamination as D
from termclick.llm import near_duplicates as N
from termclick.llm import personal_data as P
from termclick.llm import quality as Q
from termclick.llm import repeated_lines as L
from termclick.llm import secrets as S
from termclick.llm import token_counts as C

SCHEMA = "doc_id bigint, text string, source string, fp string, score string, hits string, rank int"


def table(spark, texts, source=None):
    """Documents with ids from 0 and extra columns whose names the operators use themselves."""
    rows = [(i, t, source(i) if source else "a", "x", "y", "z", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    return [None, "", " \n\t", "one", "Ünï cödé ß 漢字 😀", "a b c " * 20_000]


def invented_texts(n, seed=3):
    """Made-up prose from few words, with copies and small edits."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(n):
        if texts and r.random() < 0.4:
            w = r.choice(texts).split(" ")
            for _ in range(r.randrange(3)):
                w[r.randrange(len(w))] = r.choice(words)
            texts.append(" ".join(w))
        else:
            texts.append(" ".join(r.choice(words) + r.choice(["", "", ".", ".\n"]) for _ in range(r.randrange(5, 200))))
    return texts


# Near duplicates


def test_near_duplicates_send_no_table_to_every_task(spark, stored_plans):
    N.near_duplicates(table(spark, invented_texts(60))).collect()
    assert len(stored_plans) > 5 and not [p for p in stored_plans if "BroadcastHashJoin" in p]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_small_difference():
    masks = N.covering_masks(4)
    r = random.Random(1)
    for _ in range(3000):
        bits = sum(1 << b for b in r.sample(range(64), 4))
        assert any(m & bits == 0 for m in masks)


def test_near_duplicates_match_all_pairs(spark):
    texts = [*invented_texts(120), *odd_texts(), "one"]
    fps = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (fps[a] ^ fps[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r[0]: (r[1], r[2]) for r in N.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (f"{fps[i]:016x}", group[i]) for i in range(len(texts))}


def test_chains_of_fingerprints_form_one_group(spark):
    # Each number differs from the next in four bits, the ends in many more.
    chain, value = [0], 0
    for i in range(0, 60, 4):
        value |= 0b1111 << i
        chain.append(value)
    found = N.fingerprint_components(spark.createDataFrame([(v,) for v in chain], "fp bigint"))
    assert {r["fp"] for r in found.collect()} == set(chain)
    assert found.select("group").distinct().count() == 1


# Token counts


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return C.read_model()


TRICKY = ["  two  spaces \n\n x", " ", "\n", "▁a ▁▁b", "<s> </s> <unk>", "a\x00b\tc", "é é", "1234567 89", " end "]


def test_token_counts_equal_the_encoder(spark, model):
    texts = [*invented_texts(30), *odd_texts(), *TRICKY]
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r[0]: tuple(r)[1:] for r in C.token_counts(table(spark, texts), model).collect()}
    n = [len(sp.encode(t or "")) for t in texts]
    assert got == {i: (len((t or "").encode()), n[i], n[i] > 4096) for i, t in enumerate(texts)}


def test_every_prefix_count_equals_the_encoder(model):
    counter, sp = C.PrefixCounter(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for segment in (" international", " Wörterbücher漢字", "\nunbelievable", "   indented", " aaaaaaaaaaaa", " ...!!!"):
        text = segment[segment[0] == " " :]
        counts = [len(sp.encode(text[:i])) for i in range(1, len(text) + 1)]
        assert counter.inside(segment)[2:] == counts if segment[0] == " " else [
            n + 1 for n in counter.inside(segment)[1:]
        ] == counts


def test_truncation_keeps_the_longest_prefix(spark, model):
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["international understanding of words", "a\n\nb cde fghij", *TRICKY, None]
    for r in C.truncated(table(spark, texts), model, 4).collect():
        text = texts[r["doc_id"]] or ""
        fits = [i for i in range(len(text) + 1) if len(sp.encode(text[:i])) <= 4]
        assert r["text"] == text[: fits[-1]]


def test_prefix_tables_end_with_the_whole_text(spark, model):
    row = C.prefix_tables(table(spark, ["one two\nthree"]), model).first()
    assert row["ends"] == [3, 7, 13] and row["tokens"][-1] == C.PrefixCounter(model).count("one two\nthree")


# Benchmark passages


def plain_hits(text, items, width=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            window = w[i : i + width]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(name)
    return len(own), len(hit), sorted(str(n) for n in names - {None})


def test_benchmark_hits_match_a_plain_search(spark, monkeypatch):
    texts = invented_texts(60)
    items = [(1, texts[0]), (2, "w1 w2"), (2, texts[5][:80]), (None, texts[7]), (10, None), (11, "..."), (12, texts[9].upper())]
    texts += [f"x {texts[0]} y {texts[0]}", "w1 w2 w1, w2. W1-w2", *odd_texts()]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = {i: plain_hits(t, items) for i, t in enumerate(texts)}
    whole = D.benchmark_hits(table(spark, texts), benchmark)
    monkeypatch.setattr(D, "item_blocks", lambda b, f=D.item_blocks: f(b, 100))
    for found in (whole, D.benchmark_hits(table(spark, texts), benchmark)):
        rows = found.collect()
        assert {r["doc_id"]: (r["n_words"], sum(e - s for s, e in r["hits"]), r["items"]) for r in rows} == expected


def test_passages_are_cut_from_texts(spark):
    phrase = "the quick brown fox jumps over the lazy dog today"
    docs = table(spark, [f"Before, {phrase.title()}! After.", "nothing here", None])
    benchmark = spark.createDataFrame([(1, phrase)], "item_id bigint, text string")
    cut = {r["doc_id"]: r["text"] for r in D.benchmark_hits(docs, benchmark, cut=True).collect()}
    assert cut == {0: "Before, ! After.", 1: "nothing here", 2: None}
    none = D.benchmark_hits(docs, benchmark.limit(0)).collect()
    assert [r["hits"] for r in none] == [[], [], []]


def test_text_index_finds_all_places():
    r = random.Random(5)
    text = [r.randrange(1, 4) for _ in range(500)]
    index = D.TextIndex(D.np.array(text), 3)
    for n in (1, 3, 6):
        phrase = text[40 : 40 + n]
        low, high = index.search(D.np.array([phrase]))
        places = sorted(index.locate(D.np.arange(low[0], high[0])).tolist())
        assert places == [i for i in range(501 - n) if text[i : i + n] == phrase]


# Repeated lines


def plain_lines(text):
    """Lines end at line breaks, after sentences and after words whose last letters have a small hash."""
    lines, line = [], ""
    for m in re.finditer(r"\s*(\S+)(\s*)", text):
        line += m[0]
        a, b, c = (ord(m[1][-min(i, len(m[1]))]) for i in (1, 2, 3))
        small = (a * 0x9E3779B1 + b * 0x85EBCA77 + c * 0xC2B2AE3D) % 2**32 < 2**30
        if small or chr(a) in ".!?" or "\n" in m[2]:
            lines.append(line)
            line = ""
    return [*lines, line] if line else lines


def plain_removed(texts, least):
    lines = {i: plain_lines(t) or [t] for i, t in enumerate(texts) if t}
    seen, removed = set(), {i: set() for i in lines}
    for i, own in lines.items():
        own = [x.strip() for x in own]
        sizes = [len(x.split()) for x in own]
        for at in range(len(own)):
            words, end = 0, at
            while end < len(own) and words - sizes[at] < least:
                words += sizes[end]
                end += 1
                if words >= least and min(words - sizes[at], words - sizes[end - 1]) < least:
                    run = tuple(own[at:end])
                    if run in seen:
                        removed[i].update(range(at, end))
                    seen.add(run)
    return {i: "".join(x for n, x in enumerate(own) if n not in removed[i]) for i, own in lines.items()}


def test_repeated_runs_match_a_plain_search(spark):
    texts = invented_texts(100)
    passage = "First things come first. Then the second thing follows! After that, nobody knows what there will be.\nSo it ends."
    texts += [f"Start here. {passage} More.", f"{passage}", "Short. Short. Short.", "Is so. " * 60, *odd_texts()]
    got = {r["doc_id"]: r["text"] for r in L.without_repeated_runs(table(spark, texts), 15).collect()}
    assert got == plain_removed(texts, 15) | {i: t for i, t in enumerate(texts) if not t}
    assert got[100].startswith("Start here. First") and got[101] == ""


def test_passages_that_start_and_end_in_mid_sentence_are_removed(spark):
    # Made-up words.
    r = random.Random(5)
    prose = [" ".join("".join(r.choices("abcdefghijklmnop", k=r.randrange(2, 9))) for _ in range(60)) for _ in range(9)]
    passage = prose[0]
    texts = [f"{a} {passage} {b}." for a, b in zip(prose[1:5], prose[5:])]
    got = {r["doc_id"]: r["text"] for r in L.without_repeated_runs(table(spark, texts)).collect()}
    assert got[0] == texts[0]
    for i in (1, 2, 3):  # a few words at the seams may stay
        assert got[i].startswith(prose[1 + i]) and got[i].endswith(f"{prose[5 + i]}.")
        assert len(got[i].split()) <= 120 + 20


def test_words_between_tabs_are_counted(spark):
    text = "\t".join(f"w{i}" for i in range(40))
    got = L.without_repeated_runs(table(spark, [text, text])).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [text, ""]


def test_rows_repeated_as_a_whole_are_one_document(spark):
    text = "A line that has a good many words in it, so that it counts. " * 1 + "And one more that is long as well, to be sure."
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id bigint, text string")
    got = sorted(L.without_repeated_runs(docs, 10).select("doc_id", "text", "n_removed").collect())
    assert [tuple(r) for r in got] == [(1, text, 0), (1, text, 0), (2, "", len(L.split_lines(text)))]


# Secrets and personal data. All credentials and identifiers below are made up for the tests.


def test_secrets_are_found_and_told_from_copied_examples(spark):
    copied, own = "AKIA" + "EXAMPLE0" * 2, "password = 'hunter2hunter2'"
    texts = [f"é😀 key {copied} {copied}", f"key {copied}", own, "secret: abc token=abcdef", "f" * 24 + "g " + "f" * 23, None, ""]
    rows = {r["doc_id"]: r["spans"] for r in S.secrets(table(spark, texts, lambda i: f"s{i}")).collect()}
    spans = {i: [(s["kind"], s["start"], s["end"], s["live"]) for s in x] for i, x in rows.items()}
    assert spans[0] == [("access", 7, 27, False), ("access", 28, 48, False)]
    assert spans[2] == [("assign", 0, len(own) - 1, True)]
    assert spans[3] == [("assign", 12, 24, True)]
    assert spans[4] == [("hex", 0, 24, True)]
    assert spans[5] == spans[6] == []
    assert rows[1][0]["documents"] == rows[1][0]["owners"] == 2


def test_tokens_without_form_are_reported_when_live(spark):
    token = "Zk3-Qp9xLm2Vt7Rb5Nc8Wd4"
    alone = S.secrets(table(spark, [f"use {token} here", "no"], lambda i: f"s{i}")).collect()
    spread = S.secrets(table(spark, [f"use {token} here", token], lambda i: f"s{i}")).collect()
    assert [len(r["spans"]) for r in alone] == [1, 0] and all(not r["spans"] for r in spread)


def test_secrets_equal_plain_patterns(spark):
    r = random.Random(3)
    parts = ["token", "=", ": ", "'", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "abcdef", "é😀", " ", "Zk3-Qp9xLm2Vt7Rb5Nc8Wd4", "api_KEY", "-"]
    texts = ["".join(r.choices(parts, k=r.randrange(30))) for _ in range(400)]
    got = {x["doc_id"]: [(s["start"], s["order"], s["end"]) for s in x["spans"]] for x in S.secrets(table(spark, texts), 400, 400).collect()}
    for i, text in enumerate(texts):
        base = [
            (m.start(), order, m.end())
            for order, (pattern, least) in enumerate(S.KINDS.values())
            for m in re.finditer(pattern, text)
            if len(m[1] if least else m[0]) >= least
        ]
        mixed = [(m.start(), 3, m.end()) for m in re.finditer(S.MIXED, text)]
        apart = [m for m in mixed if not any(b[0] < m[2] and m[0] < b[2] for b in base)]
        assert got[i] == sorted(base + apart), text


def test_very_many_secrets_in_one_text(spark):
    n = 100_000
    text = " ".join(f"{i:024x}" for i in range(n))
    started = time.perf_counter()
    found = S.secrets(table(spark, [text])).selectExpr("size(spans) n", "spans[size(spans) - 1].end last").first()
    assert tuple(found) == (n, len(text)) and time.perf_counter() - started < 60


def test_examples_copied_within_one_source_are_not_live(spark):
    texts = ["AKIA" + "EXAMPLE0" * 2] * 11 + ["AKIA" + "EXAMPLE1" * 2]
    live = {r["doc_id"]: r["spans"][0]["live"] for r in S.secrets(table(spark, texts, lambda i: "s")).collect()}
    assert [live[i] for i in range(12)] == [False] * 11 + [True]


@pytest.mark.parametrize(
    "text, spans",
    [
        ("é a.b@c.d@e.f @x.yz u@host v@w.x.", [("email", 2, 9), ("email", 27, 32)]),
        ("@b.c@d.e", [("email", 1, 8)]),
        ("1.2.3.4.5 1.2.3.256 0001.2.3.4", [("ip", 0, 7), ("ip", 20, 30)]),
        ("4111 1111-1111 1111 4111111111111112", []),
        ("4111 1111-1111 1111, 1", [("card", 0, 19)]),
        ("+1 (555) 010-9999. +1 23", [("phone", 0, 17)]),
        ("+12345678901234567", []),
    ],
)
def test_known_forms(text, spans):
    assert P.known_spans(text) == spans


def test_contexts_lead_to_unknown_identifiers(spark):
    texts = [f"please call number +1 555 010 {1000 + i}" for i in range(8)]
    texts += ["please call number X-77-41", "chapter of verse 12", None, ""]
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in P.personal_data(table(spark, texts)).collect()}
    assert got[0] == [("phone", 19, 34)] and got[8] == [("context", 19, 26)]
    assert got[9] == got[10] == got[11] == []


def test_contexts_reach_over_wide_spacing_and_long_words(spark):
    gap, name = " " * 300, "u" * 60 + "7"
    texts = [f"please call{gap}number +1 555 010 {1000 + i}" for i in range(8)] + [f"{'x' * 500}please call number {name}", f"call number {name}", f"please  call\tnumber {name}"]
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in P.personal_data(table(spark, texts)).collect()}
    assert [got[i][-1][0] for i in (8, 9, 10)] == ["context"] * 3 and got[10] == [("context", 20, 20 + len(name))]


def test_long_runs_of_digits_are_read_once():
    text = "1" * 1_000_000 + " 10.1.2.3 x1.2.3.4.5"
    started = time.perf_counter()
    spans = [s for s in P.known_spans(text) if s[0] == "ip"]
    assert [text[s:e] for _, s, e in spans] == ["10.1.2.3", "1.2.3.4"]
    assert time.perf_counter() - started < 20


# Quality


def test_quality_is_learnt_for_held_out_documents(spark):
    r = random.Random(2)
    good = lambda: " ".join(r.choice(["river", "stone", "quiet", "walked", "the"]) for _ in range(40))
    texts = [good().upper() + "!!" if i % 3 == 0 else good() for i in range(240)] + odd_texts()
    labels = spark.createDataFrame(
        [(i, int(i % 3 != 0)) for i in range(240)] + [(3, None), (999, 1)], "doc_id bigint, quality int"
    )
    scored = Q.quality_scores(table(spark, texts), labels).withColumn("held", Q.held_out()).collect()
    assert len(scored) == len(texts) and all(0 <= x["score"] <= 1 for x in scored)
    held = [(x["score"] >= 0.5) == (x["doc_id"] % 3 != 0) for x in scored if x["held"] and x["doc_id"] < 240]
    assert len(held) > 50 and sum(held) / len(held) > 0.95


def test_quality_without_labels_is_undecided(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r["score"] for r in Q.quality_scores(table(spark, ["a"]), none).collect()] == [0.5]


@pytest.mark.parametrize(
    "run",
    [
        N.near_duplicates,
        L.without_repeated_runs,
        S.secrets,
        P.personal_data,
        lambda d: D.benchmark_hits(d, d.selectExpr("doc_id as item_id", "text")),
        lambda d: Q.quality_scores(d, d.selectExpr("doc_id", "1 as quality")),
    ],
)
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).collect() == []


def test_line_hashes_depend_on_the_line_alone():
    long = "x" * 70_000  # longer than the stored powers
    lines = ["a b", "a c", "b a", "a", "a\0", "\0a", long, long + "y", "a b", long]
    text = " ".join(lines)
    ends = np.cumsum([len(x) + 1 for x in lines]) - 1
    hashes = L.line_hashes(np.array([ord(c) for c in text], np.uint32), ends - [len(x) for x in lines], ends)
    assert len(set(hashes.tolist())) == len(set(lines))
    assert hashes[0] == hashes[8] and hashes[6] == hashes[9]
