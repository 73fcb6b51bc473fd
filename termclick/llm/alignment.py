"""Where the tokens of two tokenizers end together, and which token ids go together over a whole corpus.

Texts are aligned with Arrow's own functions, many at a time: token lists are
flattened, lengths summed up to token ends, and ends joined by text and place.
Spark adds up how often two ids end together.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from termclick.operators.components import saved

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
# A word with the white space before it. Some pieces end with a carriage return, so that alone starts no word.
WORD = re.compile(rf"[{SPACE}]+[^{SPACE}]*(?:\r[{SPACE}]*[^{SPACE}]*)*")
CACHED_WORDS = 500_000  # distinct words whose tokens a Python process remembers
WORDS_AT_ONCE = 100_000  # texts are aligned together up to so many words; a longer text is aligned alone


def byte_of_symbol() -> dict[str, int]:
    """The printable characters that stand for single bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(1)  # kept for a process's next tasks
def tokenizer_pair(byte_model: bytes, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(byte_model, piece_model)


class Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class TokenizerPair:
    """Tokens of a byte-level model (a) and of a piece model with byte fallback (b) for the same words."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        self.a = Tokenizer.from_buffer(byte_model)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        symbols = byte_of_symbol()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = pa.array([bytes(symbols.get(c, 0x3F) for c in name) for name in names])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        )
        crossing = re.compile(rf"[^{SPACE}](?!\r)[{SPACE}]|.\n")
        if any(crossing.search(p.replace("▁", " ")) for p in pieces):
            raise ValueError("the piece model has pieces that cross words or lines")
        self._forget()

    def _forget(self) -> None:
        self.known = Numbers()
        none = pa.array([], pa.list_(pa.int32()))
        self.a_ids, self.b_ids, self.whole = none, none, np.zeros(0, bool)

    def numbers(self, words: list[list[str]]) -> list[np.ndarray]:
        """For each text the places of its words in ``a_ids``, ``b_ids`` and ``whole``."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        found = [np.fromiter(map(self.known.__getitem__, text), np.int64, len(text)) for text in words]
        new = list(islice(self.known, len(self.whole), None))
        if new:
            a = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
            # The model puts a space before what it is given. A line break keeps that from joining the word.
            b = [ids[2:] for ids in self.b.encode(["\n" + w for w in new], num_threads=1)]
            a, b = pa.array(a, self.a_ids.type), pa.array(b, self.b_ids.type)
            self.whole = np.append(self.whole, _spelt(a, self.a_bytes, new) & _spelt(b, self.b_bytes, new))
            self.a_ids, self.b_ids = pa.concat_arrays([self.a_ids, a]), pa.concat_arrays([self.b_ids, b])
        return found


def _spelt(tokens: pa.ListArray, names: pa.Array, words: list[str]) -> np.ndarray:
    """Whether each word's tokens give back its bytes."""
    spelt = pa.ListArray.from_arrays(tokens.offsets, names.take(pc.list_flatten(tokens)))
    found = pc.binary_join(spelt, b"")
    return pc.equal(found, pa.array(words).cast(pa.binary())).to_numpy(zero_copy_only=False)


def _token_ends(words: pa.ListArray, lengths: pa.Array, word_text: pa.Array, texts: int) -> tuple[pa.Table, np.ndarray]:
    """``text, end, id, at`` for every token, and each text's number of tokens; ``end`` counts bytes from the text's start."""
    ids = pc.list_flatten(words)
    text = pc.take(word_text, pc.list_parent_indices(words))
    upto = pc.cumulative_sum(pc.take(lengths, ids))
    counts = np.bincount(text, minlength=texts)
    before = np.append(0, upto.to_numpy())[np.cumsum(counts) - counts]
    end = pc.subtract(upto, pc.take(pa.array(before), text))
    return pa.table({"text": text, "end": end, "id": ids, "at": np.arange(len(ids))}), counts


@lru_cache(1)
def _marked_numbers(size: int) -> pa.Array:
    """The numbers below ``size``, each followed by a comma, then each by a bar, then each by a semicolon."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)])


class Alignment:
    """The aligned tokens of some texts.

    ``links`` has ``text, end, a, b`` for every two tokens that end together.  Tokens have at
    least one byte, so each link also ends a group: the tokens of both sides since the last one.
    """

    def __init__(self, pair: TokenizerPair, texts: list[str | None]):
        words = pair.numbers([WORD.findall(" " + t) if t else [] for t in texts])
        words = [w if pair.whole[w].all() else w[:0] for w in words]
        at = pa.array(np.concatenate([np.zeros(0, np.int64), *words]))
        text = pa.array(np.repeat(np.arange(len(texts)), list(map(len, words))))
        a, self.n_a = _token_ends(pair.a_ids.take(at), pc.binary_length(pair.a_bytes).cast(pa.int64()), text, len(texts))
        b, self.n_b = _token_ends(pair.b_ids.take(at), pc.binary_length(pair.b_bytes).cast(pa.int64()), text, len(texts))
        self.links = a.join(b, ["text", "end"], join_type="inner", left_suffix="_a", right_suffix="_b", use_threads=False)
        self.n_links = np.bincount(self.links["text"], minlength=len(texts))
        self.a, self.b = a["id"].to_numpy(), b["id"].to_numpy()
        self.size = max(len(pair.a_bytes), len(pair.b_bytes))

    def groups(self) -> tuple[memoryview, np.ndarray]:
        """``a1,a2|b1;a3|b2,b3;`` for all texts in one buffer, and where each text ends in it."""
        last_a, last_b = (np.sort(self.links[c].to_numpy()) for c in ("at_a", "at_b"))
        names = _marked_numbers(self.size)
        # Tokens of b move behind their group's tokens of a, and those of a behind the groups before.
        group_a = np.searchsorted(last_a, np.arange(len(self.a)))
        group_b = np.searchsorted(last_b, np.arange(len(self.b)))
        place_a = np.arange(len(self.a)) + np.append(0, last_b + 1)[group_a]
        place_b = np.arange(len(self.b)) + last_a[group_b] + 1
        tokens = np.empty(len(self.a) + len(self.b), np.int64)
        tokens[place_a], tokens[place_b] = self.a, self.b
        tokens[place_a[last_a]] += self.size
        tokens[place_b[last_b]] += 2 * self.size
        text = pc.take(names, pa.array(tokens)).cast(pa.large_string())
        starts = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)
        return memoryview(text.buffers()[2] or b""), starts[np.cumsum(self.n_a + self.n_b)]

    def pairs(self) -> pa.Table:
        """``text, id_a, id_b, n``: how often two ids end together in each text, by text."""
        counted = self.links.group_by(["text", "id_a", "id_b"], use_threads=False).aggregate([([], "count_all")])
        counted = counted.rename_columns(["text", "id_a", "id_b", "n"])
        return counted.take(pa.array(np.argsort(counted["text"].to_numpy(), kind="stable"))).combine_chunks()


def _parts(pair: TokenizerPair, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Alignment]]:
    """The ids and aligned texts of a batch, about ``WORDS_AT_ONCE`` words at a time."""
    first, size, texts = 0, 0, batch.column(1)
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    for i, length in enumerate([*lengths, None]):
        if i > first and (length is None or size + length > 6 * WORDS_AT_ONCE):
            yield batch.column(0).slice(first, i - first), Alignment(pair, texts.slice(first, i - first).to_pylist())
            first, size = i, 0
        size += length or 0


PAIRS = "array<struct<id_a:int,id_b:int,n:bigint>>"
ARROW_PAIRS = pa.list_(pa.struct([("id_a", pa.int32()), ("id_b", pa.int32()), ("n", pa.int64())]))


def _as_lists(table: pa.Table, ends: np.ndarray) -> pa.Array:
    columns = [table[name].combine_chunks() if isinstance(table[name], pa.ChunkedArray) else table[name] for name in ("id_a", "id_b", "n")]
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.StructArray.from_arrays(columns, ["id_a", "id_b", "n"]))


def aligned(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """``doc_id, groups``: each text's token ids, cut where tokens of both models end: ``a1,a2|b1;a3|b2,b3``.

    The byte-level model reads a space and the text, the piece model adds that space itself.  Texts that are null,
    empty or not given back by both models' tokens have no groups.  Repeated rows and null ids each give a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_model, piece_model)
        for batch in batches:
            for ids, part in _parts(pair, batch):
                text, ends = part.groups()
                groups = [str(text[s : max(s, e - 1)], "ascii") for s, e in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(groups, pa.string())], names=["doc_id", "groups"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("groups", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def linked_tokens(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """Per row of ``docs`` its numbers of tokens, groups and links, the hash of its groups and its linked ids.

    ``pairs`` has the text's linked ids with their counts.  Some rows have ``counts`` too: these
    lists together hold the links of all texts, already added up for many texts at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_model, piece_model)
        for batch in batches:
            for ids, part in _parts(pair, batch):
                text, ends = part.groups()
                hashes = [hashlib.sha256(text[s : e - 1]).hexdigest() if e > s else "" for s, e in zip([0, *ends], ends)]
                pairs = part.pairs()
                sums = pairs.group_by(["id_a", "id_b"], use_threads=False).aggregate([("n", "sum")])
                sums = sums.rename_columns(["id_a", "id_b", "n"])
                own = np.searchsorted(pairs["text"].to_numpy(), np.arange(len(ids)), "right")
                together = np.full(len(ids), len(sums))
                numbers = [pa.array(x, pa.int64()) for x in (part.n_a, part.n_b, part.n_links, part.n_links)]
                columns = [ids, *numbers, pa.array(hashes, pa.string()), _as_lists(pairs, own), _as_lists(sums, together)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "counts"]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType)])
    for field in T.StructType.fromDDL(
        f"n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs {PAIRS}, counts {PAIRS}"
    ):
        schema.add(field)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def link_counts(linked: DataFrame) -> DataFrame:
    """``id_a, id_b, n, best``: how often two ids end together in all texts, and whether no other ``id_a`` does so more often.

    Of two tokens that end together one ends with the other.  So the rows are at
    most as many as both vocabularies have bytes, however large the corpus is.
    """
    counts = linked.select(F.inline("counts")).groupBy("id_a", "id_b").agg(F.sum("n").alias("n"))
    most = counts.groupBy("id_b").agg(F.max("n").alias("most"))
    return counts.join(most, "id_b").select("id_a", "id_b", "n", (F.col("n") == F.col("most")).alias("best"))


def token_links(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """How the tokens of two models align in each text, and how usual its links are in the corpus.

    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: a link is two tokens that end together.
    ``count_sum`` adds up how often each link's ids are linked in all texts.  ``n_best`` counts the links
    whose ids are linked at least as often as the same piece with any other byte-level id.  Texts without tokens
    (see :func:`aligned`) have zeros and an empty hash.  Repeated rows count each time.
    """
    linked = saved(linked_tokens(docs, byte_model, piece_model), "linked-tokens")
    counts = link_counts(linked).toArrow()  # bounded by the vocabularies
    key = counts["id_a"].to_numpy().astype(np.int64) << 32 | counts["id_b"].to_numpy()
    order = np.argsort(key)
    known = linked.sparkSession.sparkContext.broadcast(
        (key[order], counts["n"].to_numpy()[order], counts["best"].to_numpy()[order])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, best = known.value
        for batch in batches:
            pairs = batch.column(len(names))
            values = pairs.flatten()
            at = np.searchsorted(keys, values.field("id_a").to_numpy().astype(np.int64) << 32 | values.field("id_b").to_numpy())
            times = values.field("n").to_numpy()
            ends = np.cumsum(np.append(0, pairs.value_lengths().to_numpy()))
            sums = [np.diff(np.append(0, np.cumsum(times * x[at]))[ends]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, sums)], names=[*names, "n_best", "count_sum"])

    kept = linked.drop("pairs", "counts")
    names = kept.columns
    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL("n_best bigint, count_sum bigint")])
    result = linked.drop("counts").mapInArrow(run, schema)
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def read_models(folder: str | None = None) -> tuple[bytes, bytes]:
    """The byte-level and the piece model's files in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return found[0], found[1]


def documents_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the 50k byte-level and the 32k piece model align in the stored ``documents``."""
    return token_links(spark.read.parquet(f"{folder}/documents.parquet"), *read_models())
