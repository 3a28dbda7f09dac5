"""Pack tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed longest first, each into the open
sequence that it fills best under every capacity.  Pieces are dealt at random
into groups of bounded size which are packed independently, so a group wastes
at most about one sequence and the work is spread over the cluster.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.sources.sinks import materialize

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces packed by one task.
GROUP_PIECES = 10_000

PIECE_TYPE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
PIECE_ARROW = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class KnownIds(dict):
    """The ids of text parts, worked out on first use; the first ``limit`` parts, which hold the frequent ones, are kept."""

    def __init__(self, encode: Callable[[str], bytes], limit: int = 200_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(self) < self.limit:
            self[part] = ids
        return ids


class ChunkTokenizer:
    """Token ids of whole texts from the ids of their words.

    The tokenizer never merges across white space, so a text's ids are those
    of its blank-separated chunks in a row, and a chunk's are those of its
    parts, which recur with other case and punctuation.
    """

    # How the tokenizer cuts lower-case text into parts; for characters beyond LAST_PLAIN it is asked itself.
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    LAST_PLAIN = "\u036f"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.chunks, self.parts = KnownIds(self._chunk), KnownIds(self._part)
        # Printable stand-ins for single bytes, in which the vocabulary is written.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, as the tokenizer gives them if it adds no special tokens of its own."""
        if any(token in text for token in self.special):
            return id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        for blank in "\t\n\v\f\r":
            text = text.replace(blank, " ")
        return b"".join(map(self.chunks.__getitem__, text.split(" ")))

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isascii():
            if chunk.isalpha():
                return self.parts[chunk.lower()]
            if chunk[:-1].isalpha():
                return self.parts[chunk[:-1].lower()] + self.parts[chunk[-1]]
        if chunk and max(chunk) > self.LAST_PLAIN:
            return id_bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        return b"".join(map(self.parts.__getitem__, self.PARTS.findall(unicodedata.normalize("NFC", chunk).lower())))

    def _part(self, part: str) -> bytes:
        if not part.isascii() or not part.isprintable():
            part = "".join(map(self.letters.__getitem__, part.encode()))
        return id_bytes([token.id for token in self.tokenizer.model.tokenize(part)])


@cache
def worker_tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer per Python worker, which keeps what it has learnt from one task to the next."""
    return ChunkTokenizer(path)


def cut(ids: bytes, most: int) -> list[dict[str, int]]:
    """Pieces of at most ``most`` tokens of one document, in order, with a checksum of their ids."""
    return [{"piece": number, "start": start // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
            for number, start in enumerate(range(0, len(ids), 4 * most)) for part in (ids[start:start + 4 * most],)]


def token_pieces(text: Column, tokenizer_path: str, most: int = SEQUENCE_TOKENS) -> Column:
    """The pieces of ``text``: its token ids and an end token, cut only where they exceed ``most`` tokens."""

    @F.arrow_udf(returnType=PIECE_TYPE)
    def pieces(texts: pa.Array) -> pa.Array:
        encode, end = worker_tokenizer(tokenizer_path).encode, id_bytes([END_TOKEN])
        return pa.array([cut(encode(t.as_py() or "") + end, most) for t in texts], PIECE_ARROW)

    return pieces(text)


def best_fit(lengths: np.ndarray, capacities: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, longest first; returns each piece's sequence and its offset there.

    Of the sequences with room in every capacity the one is taken that the
    piece leaves fullest: the smallest weighted norm of what remains, as a
    share of each capacity.  A new sequence is opened only if none has room.
    """
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room = np.empty((0, len(capacities)))
    names = np.empty(0, dtype=np.int64)
    opened = 0
    smallest = np.array([lengths.min(initial=1), 1, lengths.min(initial=1) ** 2])
    for piece in order.tolist():
        length = int(lengths[piece])
        need = np.array([length, 1, length * length])
        after = room - need
        fits = (after >= 0).all(axis=1)
        if fits.any():
            norm = np.where(fits, ((after / capacities) ** 2) @ weights, np.inf)
            at = int(norm.argmin())
        else:
            at = len(room)
            room = np.concatenate([room, capacities[None, :].astype(np.float64)])
            names = np.append(names, opened)
            opened += 1
        sequence[piece], offset[piece] = names[at], capacities[0] - room[at, 0]
        room[at] -= need
        if (room[at] < smallest).any():
            # Nothing that is left to place can go here.
            room, names = np.delete(room, at, axis=0), np.delete(names, at)
    return sequence, offset


def pack(docs: DataFrame, tokenizer_path: str | None = None, most_tokens: int = SEQUENCE_TOKENS,
         most_documents: int | None = None, most_attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 0.0, 0.0), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    ``most_documents`` and ``most_attention`` bind only where given.
    ``tokenizer_path`` defaults to the word-level vocabulary in the folder
    that ``TOKENIZER_DIR`` names.  Null and empty texts become one end token;
    repeated rows are packed as often as they occur.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    capacities = np.array([most_tokens, most_documents or most_tokens, most_attention or most_tokens ** 2])
    if capacities[2] < most_tokens ** 2:
        # A piece as long as a sequence must still fit into an empty one.
        raise ValueError(f"most_attention must be at least most_tokens squared, {most_tokens ** 2}")
    pieces = materialize(docs.select("doc_id", F.explode(token_pieces(F.col("text"), path, most_tokens)).alias("p"))
                         .select("doc_id", "p.*"), "pieces")
    groups = pieces.count() // group_pieces + 1
    share = np.array(weights)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacities, share)
        return group.assign(sequence_id=group["group"].to_numpy() * 2**32 + sequence, offset=offset).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        place, dealt.drop("group").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema)
