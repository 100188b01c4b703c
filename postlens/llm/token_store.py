"""Token ids of documents on disk, compressed one document at a time with a shared dictionary.

Short documents compress badly on their own, so a zstandard dictionary is trained on the serialized ids of some of them
and used for all. The store is a folder with two Parquet tables:

* `dictionary`: its content and SHA-256, the bytes of an id and the end-of-document id;
* `packs`: runs of documents in ascending order of their ids. A pack holds the compressed documents back to back in
  `frames` and, as its index, the ids of the documents, where each one's frame begins and how many tokens it has. It names
  the dictionary by its hash. A reader takes single documents out of a pack without touching the others.

Packs are written by Spark's own committers, so a lost executor leaves no half-written files behind.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm.graph import saved

TOKENIZER_FILE = "word_bpe_49k.json"
#: A word that stays one word however a tokenizer normalizes it: unaccented and Western European letters.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
#: Where a word and its punctuation may be parted. Special tokens such as <|end|> hold no such place.
STOP_AFTER_WORD = "([0-9A-Za-z])([.,;:!?]+)"
#: The dictionary's size in bytes; documents it is trained on, about, and the characters that these have at most.
DICTIONARY_BYTES, TRAINING_DOCUMENTS, TRAINING_LENGTH = 1 << 15, 1000, 20_000
#: Documents and compressed bytes after which a pack is closed.
PACK_DOCUMENTS, PACK_BYTES = 4096, 1 << 20
#: Bytes of text tokenized at once; a longer text is tokenized alone.
_CHUNK = 1 << 23
_PACK = ("dictionary string, first_id long, last_id long, part int, part_start long, n_tokens_total long, "
         "doc_ids array<long>, starts array<int>, n_tokens array<int>, frames binary")


class TextTokenizer:
    """Ids of whole texts by the tokenizers library.

    A tokenizer that marks the end of words splits texts at white space, and between a word and the stop after it. For
    such a one each different word of a batch is encoded once. Words of letters only are encoded many at a time, as
    the marks tell them apart.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_str(definition)
        mark = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ending = None
        entries = self.tokenizer.get_vocab()
        self.largest = max(entries.values())
        if mark:
            self.ending = np.zeros(self.largest + 1, bool)
            self.ending[[i for token, i in entries.items() if token.endswith(mark)]] = True

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found))

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different words, and where each word's begin and how many it has."""
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        letters = words.filter(plain).to_pylist()
        ids, _ = self._each([" ".join(letters[i:i + 100]) for i in range(0, len(letters), 100)])
        more, counts = self._each(words.filter(pc.invert(plain)).to_pylist())
        plain = plain.to_numpy(zero_copy_only=False)
        sizes = np.empty(len(words), np.int64)
        sizes[plain], sizes[~plain] = np.diff(np.flatnonzero(self.ending[ids]) + 1, prepend=0), counts
        begin = np.empty(len(words), np.int64)
        begin[plain] = np.cumsum(sizes[plain]) - sizes[plain]
        begin[~plain] = np.cumsum(counts) - counts + len(ids)
        return np.concatenate([ids, more]), begin, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's number of ids. Null is empty."""
        texts = pc.fill_null(texts, "")
        if self.ending is None:
            return self._each(texts.to_pylist())
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, STOP_AFTER_WORD, r"\1 \2"))
        words = pc.list_flatten(lists)
        real = pc.greater(pc.binary_length(words), 0)
        rows = pc.list_parent_indices(lists).filter(real).to_numpy(zero_copy_only=False)
        coded = words.filter(real).dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        ids, begin, sizes = self._words(coded.dictionary)
        size = sizes[codes]
        total = np.cumsum(size)
        at = np.arange(total[-1] if len(total) else 0) + np.repeat(begin[codes] - (total - size), size)
        return ids[at], np.bincount(rows, size, len(texts)).astype(np.int64)


_TOKENIZERS: dict[str, TextTokenizer] = {}


def _tokenizer(definition: str) -> TextTokenizer:
    """One tokenizer for each definition in a worker."""
    key = sha256(definition.encode()).hexdigest()
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = TextTokenizer(definition)
    return _TOKENIZERS[key]


def _documents(texts: pa.Array, definition: str, end_id: int, kind: str) -> Iterator[np.ndarray]:
    """Each text's ids with the end id."""
    tokenizer = _tokenizer(definition)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + _CHUNK, side="right")))
        ids, counts = tokenizer.encode(texts.slice(row, stop - row))
        ends = np.cumsum(counts + 1)
        out = np.full(ends[-1], end_id, kind)
        inside = np.ones(len(out), bool)
        inside[ends - 1] = False
        out[inside] = ids
        yield from np.split(out, ends[:-1])
        row = stop


def read_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's definition. folder defaults to the environment variable TOKENIZER_DIR where the job is planned."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _serialized(text: Column, shared, end_id: int, kind: str) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((x.tobytes() for x in _documents(texts, shared.value, end_id, kind)), pa.binary(), size=len(texts))

    return F.arrow_udf(run, "binary")(text)


def trained_dictionary(docs: DataFrame, shared, end_id: int, kind: str) -> bytes:
    """A dictionary from about TRAINING_DOCUMENTS short documents, chosen by a hash of their ids; empty if there are too few."""
    share = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, docs.count() // TRAINING_DOCUMENTS))) == 0
    some = docs.where(share & (F.char_length("text") <= TRAINING_LENGTH)).limit(4 * TRAINING_DOCUMENTS)
    samples = sorted(bytes(x[0]) for x in some.select(_serialized(F.col("text"), shared, end_id, kind)).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(content: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}


def write_tokens(docs: DataFrame, path: str, end_id: int, folder: str | None = None) -> None:
    """Tokenize docs (doc_id, text) and write them to a new store at path.

    Every document ends with end_id; null and empty texts consist of it alone. Documents stand in ascending order of
    doc_id, null first, repeated ids by a hash of their tokens.
    """
    spark = docs.sparkSession
    definition = read_definition(folder)
    largest = max(_tokenizer(definition).largest, end_id)
    kind = "<u2" if largest < 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(definition)
    docs = docs.select("doc_id", "text")
    content = trained_dictionary(docs, shared, end_id, kind)
    name = sha256(content).hexdigest()
    spark.createDataFrame([(name, bytearray(content), int(kind[2]), end_id)],
                          "hash string, content binary, id_bytes int, end_id long").coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches):
        squeeze = zstandard.ZstdCompressor(**_dictionary(content), write_dict_id=False, write_checksum=True).compress
        for batch in batches:
            if len(batch):
                sizes, frames = [], []
                for ids in _documents(batch.column(1), shared.value, end_id, kind):
                    sizes.append(len(ids))
                    frames.append(squeeze(ids.tobytes()))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_tokens": pa.array(sizes, pa.int32()),
                                                  "frame": pa.array(frames, pa.binary())})

    def pack(batches):
        part, before, held, size = -1, 0, [], 0

        def closed() -> pa.RecordBatch:
            ids, counts, frames = zip(*held)
            known = [i for i in ids if i is not None]
            starts = np.cumsum([0, *map(len, frames[:-1])], dtype=np.int32)
            return pa.RecordBatch.from_pydict({
                "dictionary": [name], "first_id": pa.array([min(known, default=None)], pa.int64()),
                "last_id": pa.array([max(known, default=None)], pa.int64()), "part": pa.array([part], pa.int32()),
                "part_start": pa.array([before], pa.int64()), "n_tokens_total": pa.array([sum(counts)], pa.int64()),
                "doc_ids": pa.array([ids], pa.list_(pa.int64())), "starts": pa.array([starts], pa.list_(pa.int32())),
                "n_tokens": pa.array([counts], pa.list_(pa.int32())), "frames": pa.array([b"".join(frames)], pa.binary())})

        for batch in batches:
            for doc_id, count, frame, part in zip(*(c.to_pylist() for c in batch.columns)):
                held.append((doc_id, count, frame))
                size += len(frame)
                if len(held) >= PACK_DOCUMENTS or size >= PACK_BYTES:
                    yield closed()
                    before += sum(x[1] for x in held)
                    held, size = [], 0
        if held:
            yield closed()

    frames = saved(docs.mapInArrow(compress, "doc_id long, n_tokens int, frame binary"))
    order = ("doc_id", F.xxhash64("frame"))
    (frames.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
     .mapInArrow(pack, _PACK).write.option("compression", "none").parquet(f"{path}/packs"))


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and token_ids of a store's documents.

    token_ids are packed, 4 bytes an id, lowest byte first, the end id included. With doc_ids only these documents are
    returned: packs without one are skipped by their first and last id, and other documents are not decompressed.
    """
    head = spark.read.parquet(f"{path}/dictionary").first()
    name, content, kind = head["hash"], bytes(head["content"]), f"<u{head['id_bytes']}"
    wanted = None if doc_ids is None else set(doc_ids)

    def run(batches):
        expand = zstandard.ZstdDecompressor(**_dictionary(content)).decompress
        for batch in batches:
            for pack in batch.to_pylist():
                if pack["dictionary"] != name:
                    raise ValueError(f"documents need the dictionary {pack['dictionary']}, the store has {name}")
                frames, stops = memoryview(pack["frames"]), [*pack["starts"][1:], len(pack["frames"])]
                begin = pack["part_start"]
                rows = []
                for doc_id, start, stop, count in zip(pack["doc_ids"], pack["starts"], stops, pack["n_tokens"]):
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(expand(frames[start:stop]), kind)
                        rows.append((pack["part"], doc_id, begin, count, ids.astype("<u4").tobytes()))
                    begin += count
                for i in range(0, len(rows), 256):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows[i:i + 256]), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        ["part", "doc_id", "in_part", "n_tokens", "token_ids"])

    packs = spark.read.schema(_PACK).parquet(f"{path}/packs")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range of documents
    parts = (packs.groupBy("part").agg(F.sum("n_tokens_total").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start")))
    if doc_ids is not None:
        near = F.lit(False)
        for i in doc_ids:
            near = near | ((F.col("first_id") <= i) & (F.col("last_id") >= i))
        packs = packs.where(near)
    found = packs.mapInArrow(run, "part int, doc_id long, in_part long, n_tokens long, token_ids binary")
    return (found.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("part_start") + F.col("in_part")).alias("start"), "n_tokens", "token_ids"))
