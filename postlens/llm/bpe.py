"""Byte-level BPE: encoding of whole texts by a rank file, and decoding, in time linear in the text.

Rather than merging pairs again and again, a piece is covered by vocabulary entries from the left, longest
first. Two neighbours may stand side by side only if merging would never join across their border; where
no entry fits, the last one is taken back and a shorter one tried. The cover that this allows is the one that
merging gives. All entries of a piece are found in one automaton pass, with its bytes as Latin-1 letters.
"""

from __future__ import annotations

import base64
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts are split before encoding: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What it comes to in texts of ASCII characters only, for Python's own, faster engine.
ASCII_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"""
                 r"""|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces, and pairs of neighbours, that a worker remembers: about 50 MB.
REMEMBERED = 125_000
_NEVER = 1 << 62


def read_ranks(spark: SparkSession, folder: str | None = None, name: str = RANK_FILE) -> list[bytes]:
    """The entries of a rank file (a base64 entry and its rank a line), in the order of their ranks.

    folder defaults to the environment variable TOKENIZER_DIR, on the machine that plans the job.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(entry) for entry, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class BytePairEncoder:
    """Encodes and decodes with the entries of one vocabulary; an entry's id is its rank."""

    def __init__(self, entries: list[bytes], pattern: str = SPLIT_PATTERN):
        self.entries = entries
        self.ranks = {entry: i for i, entry in enumerate(entries)}
        self.lengths = [len(entry) for entry in entries]
        self.find = regex.compile(pattern).findall
        self.find_ascii = re.compile(ASCII_PATTERN).findall if pattern == SPLIT_PATTERN else self.find
        self.automaton = ahocorasick.Automaton()
        for i, entry in enumerate(entries):
            self.automaton.add_word(entry.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.borders: dict[int, tuple[tuple[int, ...], tuple[int, ...]]] = {}
        self.fitting: dict[int, bool] = {}
        self.pieces = _Pieces(self)

    def merged(self, data: bytes, parts: int = 1) -> list[bytes]:
        """Merge neighbours of the lowest rank, the leftmost first, until none is left or so many parts."""
        now = [data[i:i + 1] for i in range(len(data))]
        while len(now) > parts:
            rank, at = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(now, now[1:])))
            if rank == _NEVER:
                break
            now[at:at + 2] = [now[at] + now[at + 1]]
        return now

    def border(self, token: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
        """What has stood at the left and at the right border of the token while it was merged, from its byte to itself."""
        found = self.borders.get(token)
        if found is None:
            entry = self.entries[token]
            if len(entry) == 1:
                found = (token,), (token,)
            else:
                left, right = (self.ranks[x] for x in self.merged(entry, 2))
                found = (*self.border(left)[0], token), (*self.border(right)[1], token)
            self.borders[token] = found
        return found

    def fit(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours as they are. Replays the merges at their border."""
        key = left << 32 | right
        known = self.fitting.get(key)
        if known is None:
            a, b = self.border(left)[1], self.border(right)[0]
            i = j = 0
            known = True
            while known:
                next_a = a[i + 1] if i + 1 < len(a) else _NEVER
                next_b = b[j + 1] if j + 1 < len(b) else _NEVER
                across = self.ranks.get(self.entries[a[i]] + self.entries[b[j]], _NEVER)
                # Of equal ranks the leftmost merge comes first.
                if across < next_a and across <= next_b and across != _NEVER:
                    known = False
                elif next_a == next_b == _NEVER:
                    break
                elif next_a <= next_b:
                    i += 1
                else:
                    j += 1
            if len(self.fitting) >= REMEMBERED:
                self.fitting.clear()
            self.fitting[key] = known
        return known

    def piece_ids(self, piece: bytes) -> list[int]:
        """Ids of one piece of a text."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        lengths, fitting, n = self.lengths, self.fitting, len(piece)
        at: list[list[int]] = [[] for _ in range(n)]
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            at[end + 1 - lengths[token]].append(token)  # shorter ones come first
        ids: list[int] = []
        closed = bytearray(n + 1)  # no cover of the rest begins here
        place = 0
        while place < n:
            options = at[place]
            while options:
                token = options.pop()
                end = place + lengths[token]
                if closed[end]:
                    continue
                # Most neighbours have met before; looking them up here saves a call for each.
                fits = fitting.get(ids[-1] << 32 | token) if ids else True
                if fits or fits is None and self.fit(ids[-1], token):
                    ids.append(token)
                    place = end
                    break
            else:
                closed[place] = 1
                place -= lengths[ids.pop()]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, 4 bytes each, lowest byte first."""
        find = self.find_ascii if text.isascii() else self.find
        return b"".join(map(self.pieces.__getitem__, find(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pieces(dict):
    """Packed ids of pieces met before.

    When half of what may be remembered is full it becomes the older half; pieces met again are taken over from
    there, so frequent ones stay.
    """

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = np.array(self.encoder.piece_ids(piece.encode()), "<u4").tobytes()
        if len(piece) <= 64:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


_ENCODERS: dict[tuple[str, int], BytePairEncoder] = {}


def _encoder(shared, pattern: str) -> BytePairEncoder:
    """One encoder for each vocabulary in a worker."""
    entries = shared.value
    key = (pattern, hash(tuple(entries[::97])))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = BytePairEncoder(entries, pattern)
    return _ENCODERS[key]


def encoded(text: Column, shared, pattern: str = SPLIT_PATTERN) -> Column:
    """Ids of a text column as binary, 4 bytes an id, lowest byte first. Null and empty texts have none.

    shared is a broadcast of read_ranks(). Special tokens' names are ordinary text. The column is declared
    non-deterministic, though it isn't, so that Spark encodes each text once however often the ids are used.
    """
    def run(texts: pa.Array) -> pa.Array:
        encode = _encoder(shared, pattern).encode
        return pa.array((encode(x.as_py() or "") for x in texts), pa.binary(), size=len(texts))

    return F.arrow_udf(run, "binary").asNondeterministic()(text)


def decoded(ids: Column, shared, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that a column of packed ids stands for; null gives none."""
    def run(packed: pa.Array) -> pa.Array:
        decode = _encoder(shared, pattern).decode
        return pa.array((decode(x.as_py() or b"") for x in packed), pa.binary(), size=len(packed))

    return F.arrow_udf(run, "binary")(ids)


def with_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add token_ids (packed ids of the whole text) and n_tokens; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, folder))
    return (docs.withColumn("token_ids", encoded(F.col("text"), shared))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def with_decoded(tokens: DataFrame, folder: str | None = None) -> DataFrame:
    """Add decoded, the bytes of token_ids; a column of this name is replaced."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(tokens.sparkSession, folder))
    return tokens.withColumn("decoded", decoded(F.col("token_ids"), shared))
