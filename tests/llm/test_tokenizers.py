"""Token alignment and pair merges against plain restatements and the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from termclick.llm import alignment as A
from termclick.llm import pair_merges as M

SCHEMA = "doc_id bigint, text string, ids string, n_a string, groups string, pairs int"
PARTS = [
    *["a", "b", " ", "  ", "\n", "\r", "\r\n", "\t", "\xa0", " ", "　", "é", "é", "漢", "😀", "가", "K", "ﬁ", "İ", "Σ", "ς"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</s>", "<0x0A>", "▁", "</w>", "'s", "'S", "The", "ing", ";", "}", "\x00", "\x1c"],
    *["\x85", "1", "23", "_", "​", ")", "//", " the", "aaaa", "hello", "١", "Ⅷ"],
]


def odd_texts(n, seed):
    """Made-up texts of odd characters, special token names and ordinary words; some null, empty, long or repeated."""
    r = random.Random(seed)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randrange(25))) for _ in range(n)]
    return [*texts, None, "", " ", "a b c " * 20_000, "x" * 5_000, texts[0], texts[0]]


def table(spark, texts):
    """Documents with ids from 0 (one without) and extra columns whose names the operators use themselves."""
    rows = [(i or None, t, "x", "y", "z", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def token_ends(names, ids):
    return np.cumsum([len(names[i]) for i in ids]).tolist()


def plain_groups(pair, names_a, names_b, text):
    """Both token lists, cut at every byte where both have an end; nothing if a list does not spell the text."""
    a, b = pair.a.encode(" " + (text or ""), add_special_tokens=False).ids, pair.b.encode(text or "")
    if not text or not (b"".join(names_a[i] for i in a) == b"".join(names_b[i] for i in b) == (" " + text).encode()):
        return []
    ends_a, ends_b, last, groups = token_ends(names_a, a), token_ends(names_b, b), 0, []
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(tuple([i for i, e in zip(ids, ends) if last < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))))
        last = end
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def test_token_links_equal_a_plain_count(spark):
    models = A.read_models()
    pair = A.TokenizerPair(*models)
    names_a, names_b = pair.a_bytes.to_pylist(), pair.b_bytes.to_pylist()
    texts = [t for t in odd_texts(400, 1) if not t or len(t) < 10_000]
    docs = table(spark, texts).repartition(3)
    groups = [plain_groups(pair, names_a, names_b, t) for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = []
    for i, g in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in g]
        digest = hashlib.sha256(written(g).encode()).hexdigest() if g else ""
        tokens = [sum(len(side[k]) for side in g) for k in (0, 1)]
        best = sum(counts[x] == most[x[1]] for x in links)
        expected.append((i or None, *tokens, len(g), len(g), best, sum(counts[x] for x in links), digest))
    assert sorted(map(tuple, A.token_links(docs, *models).collect()), key=str) == sorted(expected, key=str)
    found = A.aligned(docs, *models).collect()
    assert sorted((str(r["doc_id"]), r["groups"]) for r in found) == sorted((str(i or None), written(g)) for i, g in enumerate(groups))


def test_pair_merges_equal_the_library(spark):
    model = M.read_model()
    library = Tokenizer.from_buffer(model)
    texts = odd_texts(1500, 2)
    tokens = M.encoded(table(spark, texts), model)
    found = {r["doc_id"]: (np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in M.decoded(tokens, model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i or None] == (ids, library.decode(ids, skip_special_tokens=False))


def test_every_character_is_split_as_the_library_does():
    model = M.read_model()
    library, encoder = Tokenizer.from_buffer(model), M.PairEncoder(model)
    texts = [f"a{chr(c)}b{chr(c)}" for c in range(0, 0x11000) if not 0xD800 <= c < 0xE000]
    found = encoder.encode(texts)
    expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert found == expected


def test_stored_documents_are_encoded_as_the_library_does(spark, odd):
    library = Tokenizer.from_buffer(M.read_model())
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in M.documents_encoded(spark, odd).collect():
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        hashes = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), text.encode())]
        assert tuple(row)[1:] == (len(ids), *hashes)


@pytest.mark.parametrize("run", [lambda d: A.token_links(d, *A.read_models()), lambda d: M.encoded(d, M.read_model())])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).collect() == []
