"""Packing tokenized documents into sequences of fixed capacity with little waste.

Sum-of-squares packing: a piece goes into the open sequence that leaves the
sum of squares of the numbers of open sequences per fill level smallest, which
keeps all kinds of gaps in stock.  Shards pack on their own; sequences that
end up with a gap give their pieces back to a smaller second round.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack as packed

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.storage import stored
from waterline.llm.text import pieces, utf8
from waterline.session import table_path

CAPACITY = 4096
END_TOKEN = 1
SHARD_PIECES = 20_000
# Sequences with at most this share of their capacity free are kept after the first round.
TOLERATED_GAP = 1 / 256
CACHED_WORDS = 1_000_000
# Punctuation between a letter and white space is always a token of its own.
ENDING = re.compile(rb"(?<=[a-z])[.,;:!?#$%&*|]+(?![^ \t-\r])")
TOKENIZER_FILE = "word_bpe_49k.json"


class WordTokenizer(dict):
    """Token ids of texts for a tokenizer that never joins words across white space.

    Maps each word met so far to its ids, as little-endian 32-bit numbers.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # The model knows letters by stand-ins for their UTF-8 bytes.  Words of lower-case Latin-1 letters go to
        # it directly, if that gives what the whole tokenizer gives.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [c for c in map(chr, range(256)) if c.isalpha() and c == c.lower()]
        self._spelled = {ord(c): spell(c)[0][0] for c in letters}
        if any(self._model_ids(c) != self._tokenizer.encode(c, add_special_tokens=False).ids for c in letters):
            self._spelled = {}

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word.translate(self._spelled))]

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return packed(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and self._spelled.keys() >= set(map(ord, text)):
            ids = self._model_ids(text)
            found = packed(f"<{len(ids)}I", *ids)
        else:
            found = self._whole(text)
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        if b"<|" in text:  # may hold the text of a special token, which is matched before anything else
            return self._whole(text.decode())
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, ENDING.sub(rb" \g<0>", text.lower()).split()))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _token_pieces(path: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in pieces(batches, "text"):
            data, at = utf8(batch.column("text"))
            row, piece, length, crc, ids = [], [], [], [], []
            for i in range(batch.num_rows):
                tokens = tokenizer.encode(data[at[i] : at[i + 1]].tobytes()) + end
                for k in range(0, len(tokens), 4 * capacity):
                    part = tokens[k : k + 4 * capacity]
                    row.append(i)
                    piece.append(k // (4 * capacity))
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    ids.append(part if with_ids else None)
            number = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(number),
                    pa.array(number.astype(np.int64) * capacity), pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()), pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return run


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placing long pieces first."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stock = np.zeros(capacity + 1, np.int64)  # open sequences per fill level; full ones don't count
    at_level: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from one level to another changes the sum of squares by 2 * (to - from + 1).
        gain = np.where(stock[: capacity - size + 1] > 0, stock[: capacity - size + 1] - stock[size:], -(2**62))
        best = len(gain) - 1 - int(np.argmax(gain[::-1])) if len(gain) else 0
        if len(gain) and stock[best] > 0:
            sequence = at_level[best].pop()
            stock[best] -= 1
        else:
            best, sequence = 0, opened
            opened += 1
        number[i], offset[i] = sequence, best
        if best + size < capacity:
            stock[best + size] += 1
            at_level[best + size].append(sequence)
    return number, offset


def _pack_shard(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = shard.column("length").to_numpy()
        number, offset = fill_sequences(lengths, capacity)
        filled = np.bincount(number, weights=lengths).astype(np.int64)
        return (
            shard.append_column("number", pa.array(number)).append_column("offset", pa.array(offset))
            .append_column("filled", pa.array(filled[number]))
        )

    return run


def _packed_round(items: DataFrame, capacity: int, job: str) -> DataFrame:
    shards = max(1, -(-items.count() // SHARD_PIECES))
    sharded = items.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    schema = f"{', '.join(f'{n} {t}' for n, t in sharded.dtypes)}, number long, offset long, filled long"
    return stored(sharded.groupBy("shard").applyInArrow(_pack_shard(capacity), schema), job)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset and, with ``with_ids``, the token ids as little-endian
    32-bit numbers.  A document is its tokens and an end token; one longer than
    ``capacity`` is cut into pieces, all but the last full.  A null or
    empty text is the end token alone.  Repeated rows are packed as often as
    they come; a null id stays null.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long, ids binary"
    tokens = texts.mapInArrow(_token_pieces(tokenizer_path, capacity, with_ids), schema)
    tokens = stored(tokens if with_ids else tokens.drop("ids"), "packing-pieces")
    first = _packed_round(tokens, capacity, "packing-first")
    enough = F.col("filled") >= capacity - int(capacity * TOLERATED_GAP)
    second = _packed_round(first.filter(~enough).select(tokens.columns), capacity, "packing-second")
    # Even numbers for the first round, odd ones for the second.
    def placed(rows: DataFrame, odd: int) -> DataFrame:
        sequence = (F.shiftleft(F.col("shard"), 33) + F.col("number") * 2 + odd).alias("sequence_id")
        return rows.select(*(c for c in tokens.columns if c != "ids"), sequence, "offset", *(["ids"] if with_ids else []))

    return placed(first.filter(enough), 0).union(placed(second, 1))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    The tokenizer file is looked up in the folder named by TOKENIZER_DIR.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(spark.read.parquet(table_path(tables_dir, "documents")), path)
