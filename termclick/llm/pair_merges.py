"""Byte-pair encoding of many texts at once, and decoding, for vocabularies that mark word ends."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

WORD = re.compile(r"[^ \t-\r]+")  # no token reaches over white space
CACHED_WORDS = 500_000  # distinct words whose tokens a Python process remembers
TEXT_AT_ONCE = 1_000_000  # characters whose new words are encoded together; a longer text is encoded alone
BORDER, GONE = -1, -2  # in place of a token id: between two words; joined to the token before


class PairEncoder:
    """Token ids of a model file with ranked merges (``tokenizers`` JSON format), found for many words together.

    An index maps every pair of neighbouring tokens that may be merged to all its places.  Pairs are
    merged in the order of their ranks, each at all its places, and the
    pairs that this brings about join the index.  No merge uses a token that a later one makes, so
    the result is that of merging word by word.
    """

    def __init__(self, model: bytes):
        parts = json.loads(model)
        bpe, added = parts["model"], parts["added_tokens"]
        if bpe["end_of_word_suffix"] is None or parts["decoder"] or parts["post_processor"]:
            raise ValueError("the model does not mark word ends, or changes tokens after merging")
        if any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("the model has special tokens that depend on the text around them")
        ids, suffix = bpe["vocab"], bpe["end_of_word_suffix"]
        splitter = Tokenizer.from_buffer(model)
        self.normalizer, self.splitter = splitter.normalizer, splitter.pre_tokenizer
        self.inner = {name: i for name, i in ids.items() if len(name) == 1}
        self.last = {name: ids[name + suffix] for name in self.inner if name + suffix in ids}
        self.special = {t["content"]: t["id"] for t in added}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.names = {i: name for name, i in (ids | self.special).items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in bpe["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.rank = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}
        made = {made: rank for rank, (_, _, made) in enumerate(self.merges)}
        if any(made.get(part, -1) >= rank for rank, merge in enumerate(self.merges) for part in merge[:2]):
            raise ValueError("the model has merges of tokens that only later merges make")
        # The split rule for plain ASCII, which needs no Unicode tables.
        rule = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.plain = re.compile(rule.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.piece_ids = {name: np.array([i], "<u4").tobytes() for name, i in self.special.items()}

    def merged(self, tokens: list[int]) -> list[int]:
        """The tokens after all merges, for words that ``BORDER`` keeps apart (also first and last)."""
        rank, merges = self.rank, self.merges
        before, after = list(range(-1, len(tokens) - 1)), list(range(1, len(tokens) + 1))
        places: dict[int, list[int]] = defaultdict(list)
        for i, pair in enumerate(zip(tokens, tokens[1:])):
            if pair in rank:
                places[rank[pair]].append(i)
        active = list(places)
        heapify(active)
        while active:
            now = heappop(active)
            first, second, new = merges[now]
            for i in sorted(places.pop(now)):
                j = after[i]
                if tokens[i] != first or tokens[j] != second:  # another merge took one of them
                    continue
                tokens[i], tokens[j] = new, GONE
                h, k = before[i], after[j]
                after[i], before[k] = k, i
                for place, pair in ((h, (tokens[h], new)), (i, (new, tokens[k]))):
                    if pair in rank:
                        found = rank[pair]
                        if found not in places:
                            heappush(active, found)
                        places[found].append(place)
        return tokens

    def _pieces(self, word: str) -> list[str]:
        """The parts of a word within which tokens are merged, in byte-level symbols; special tokens by name."""
        pieces: list[str] = []
        for part in self.specials.split(word):
            if part in self.special:
                pieces.append(part)
            elif part.isascii() and part.isprintable():
                pieces += self.plain.findall(part.lower())
            else:
                pieces += [p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))]
        return pieces

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not known yet, all their new pieces at once."""
        pieces = list(map(self._pieces, words))
        new = list({p: None for word in pieces for p in word if p not in self.piece_ids})
        tokens = [BORDER]
        for piece in new:
            tokens += map(self.inner.__getitem__, piece[:-1])
            tokens += (self.last[piece[-1]], BORDER)
        found = np.array(self.merged(tokens), np.int64)
        found = found[found != GONE]
        border = found == BORDER
        ids, upto = found[~border].astype("<u4").tobytes(), (4 * np.cumsum(~border)[border]).tolist()
        self.piece_ids.update((p, ids[s:e]) for p, s, e in zip(new, upto, upto[1:]))
        self.known.update((w, b"".join(map(self.piece_ids.__getitem__, word))) for w, word in zip(words, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        words = [WORD.findall(text) for text in texts]
        new = {w: None for text in words for w in text if w not in self.known}
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, text)) for text in words]

    def decode(self, ids: bytes) -> str:
        """The names of the tokens, with spaces between."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)  # kept for a process's next tasks
def pair_encoder(model: bytes) -> PairEncoder:
    return PairEncoder(model)


def encoded(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, as packed little-endian unsigned 32-bit numbers.

    With ``decode`` also ``text``, what the ids stand for.  No tokens are added; the names of special
    tokens in a text become these tokens.  A null or empty text has none.  Repeated rows and null ids each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(model)

        def done(keys: pa.Array, texts: list[str]) -> pa.RecordBatch:
            ids = encoder.encode(texts)
            columns = [keys, pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array(map(encoder.decode, ids), pa.string()))
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            texts, first, size = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > TEXT_AT_ONCE:
                    yield done(batch.column(0)[first : i + 1], texts)
                    texts, first, size = [], i + 1, 0
            yield done(batch.column(0)[first:], texts)

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.BinaryType())])
    if decode:
        schema.add("text", T.StringType())
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decoded(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` (``doc_id, ids``) with ``text``, the text that the ids stand for; null ids stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(model)
        for batch in batches:
            texts = [ids.as_py() if ids.as_py() is None else encoder.decode(ids.as_py()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    kept = tokens.select("doc_id", "ids")
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())]))


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; ``path`` defaults to the 49k word model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


def documents_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of tokens and hashes of the token ids and of the decoded texts for the stored ``documents``."""
    return encoded(spark.read.parquet(f"{folder}/documents.parquet"), read_model(), decode=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
