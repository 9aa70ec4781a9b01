"""Byte-level BPE encoding and decoding of whole corpora.

Words repeat, so each distinct word is encoded once. Texts are cut into blocks of about
``BLOCK_WORDS`` pre-tokens. A block lists its distinct words, and every position in its
texts is the number of a word in that list. The lists are exploded by the words' hashes, and
a shuffle brings equal words together, where each is encoded. A second shuffle joins the ids
back to their block, and the texts are put together by position.

A word is sent once per block however often it occurs, so frequent words burden no task.
The texts themselves are stored once, bucketed by block, and wait there for their ids.
Decoding joins the ids with the table of token bytes, which is as small as the vocabulary
and goes to every task.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

from chorus.llm.texts import SLICE_ROWS, add_columns, columns_of, read_table
from chorus.session import new_workspace

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASCII_PATTERN = (
    r" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
VOCABULARY = "byte_bpe_50k.tiktoken"
BLOCK_WORDS = 2_000_000
BLOCKS = "block long, places binary, words array<struct<share int, steps binary, words binary>>"
WORD_END = b"\xff"
ID_BYTES = 4


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 text and a number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split(text: str) -> list[str]:
    """The text's pre-tokens. ASCII texts take a pattern that means the same and runs faster."""
    return re.findall(ASCII_PATTERN, text) if text.isascii() else regex.findall(PATTERN, text)


class WordCoder:
    """Encodes single pre-tokens, given as UTF-8, and remembers them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.known = {}

    def __call__(self, word: bytes) -> list[int]:
        ids = self.known.get(word)
        if ids is None:
            ids = self.known[word] = self.encoding.encode_ordinary(word.decode())
        return ids


def pack(numbers: Sequence[int] | np.ndarray) -> bytes:
    """Numbers compressed by byte rank, since most of them are small."""
    return zlib.compress(np.asarray(numbers, np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def word_lists(numbers: dict[str, int], shares: int) -> list[dict]:
    """A block's distinct words, in one list for each share of the hashes, and the steps between their rising numbers."""
    lists = defaultdict(lambda: ([], []))
    for word, number in numbers.items():
        coded = word.encode()
        of_share = lists[zlib.crc32(coded) % shares]
        of_share[0].append(number)
        of_share[1].append(coded)
    return [
        {"share": share, "steps": pack(np.diff(found, prepend=0)), "words": zlib.compress(WORD_END.join(words), 1)}
        for share, (found, words) in lists.items()
    ]


def number_words(texts: DataFrame, shares: int, block_words: int) -> DataFrame:
    """The rows with the columns of ``BLOCKS`` in place of text, their last column.

    places holds the number of the word at each position, and the last row of a block its words.
    """
    others, new = texts.columns[:-1], StructType.fromDDL(BLOCKS)
    kinds = [to_arrow_type(c.dataType) for c in new]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS))
        block, used, numbers = TaskContext.get().partitionId() << 32, 0, defaultdict(count().__next__)
        part = next(parts, None)
        while part is not None:
            following = next(parts, None)
            blocks, places, words = [], [], []
            for row, text in enumerate(part.column(len(others)).to_pylist(), 1):
                found = array("I", map(numbers.__getitem__, split(text or "")))
                used += len(found)
                blocks.append(block)
                places.append(pack(found))
                if used > block_words or (following is None and row == part.num_rows):
                    words.append(word_lists(numbers, shares))
                    block, used, numbers = block + 1, 0, defaultdict(count().__next__)
                else:
                    words.append(None)
            added = map(pa.array, (blocks, places, words), kinds)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *added], [*others, *new.names])
            part = following

    return texts.mapInArrow(number, StructType([*texts.schema.fields[:-1], *new.fields]))


def stored_by_block(rows: DataFrame, buckets: int) -> DataFrame:
    """The rows written to the shared work folder, bucketed by block, so that joins by block leave them in place.

    The catalogue knows the table only until it is opened; its files stay.
    """
    spark = rows.sparkSession
    path = new_workspace(spark, "words")
    name = "words_" + uuid.uuid4().hex
    rows.write.bucketBy(buckets, "block").option("path", path).saveAsTable(name, format="parquet")
    stored = spark.table(name)
    stored.schema
    spark.sql(f"DROP TABLE {name}")
    return stored


def encode_words(lists: DataFrame, ranks: dict[bytes, int], shares: int) -> DataFrame:
    """Word lists with the words' ids: block, steps, sizes (ids per word) and ids. Equal words meet in one task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(ranks)
        for batch in batches:
            sizes, ids = [], []
            for packed in batch.column(2).to_pylist():
                coded = [coder(word) for word in zlib.decompress(packed).split(WORD_END)]
                sizes.append(pack([len(c) for c in coded]))
                ids.append(pack([*chain.from_iterable(coded)]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())], ["block", "steps", "sizes", "ids"]
            )

    together = lists.repartitionById(shares, F.col("share")).select("block", "steps", "words")
    return together.mapInArrow(encode, "block long, steps binary, sizes binary, ids binary")


class BlockIds:
    """The ids of a block's words, looked up by word number."""

    def __init__(self, lists: pa.Table):
        steps, sizes, ids = ([np.zeros(0, np.uint32), *map(unpack, lists.column(c).to_pylist())] for c in ("steps", "sizes", "ids"))
        numbers, sizes, self.ids = np.concatenate([*map(np.cumsum, steps)]), np.concatenate(sizes), np.concatenate(ids)
        self.sizes, self.starts = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
        self.sizes[numbers] = sizes
        self.starts[numbers] = np.cumsum(sizes, dtype=np.int64) - sizes

    def __call__(self, places: bytes) -> bytes:
        """The packed ids of a text: 4 bytes each, little-endian."""
        words = unpack(places)
        sizes = self.sizes[words]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.starts[words] - before, sizes) + np.arange(sizes.sum())].astype("<u4").tobytes()


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: its other columns, and ids, the text's token ids packed as
    little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. Special tokens are ordinary text. Repeated
    rows and ids each keep their row, an empty table stays empty, and a column that is
    already named ids is replaced.
    """
    documents = documents.drop("ids")
    others = documents.drop("text").columns
    names = [f"c{i}" for i in range(len(others))]
    shares = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(*columns_of(documents, "text"), "text").toDF(*names, "text")
    blocks = stored_by_block(number_words(texts, shares, block_words), shares)
    coded = encode_words(blocks.select("block", F.inline("words")), ranks, shares)

    def assemble(texts: pa.Table, lists: pa.Table) -> pa.Table:
        whole = pa.array(map(BlockIds(lists), texts.column("places").to_pylist()), pa.binary())
        # The worker lives on for the next block, beside the memory that it needs.
        pa.default_memory_pool().release_unused()
        return texts.select(names).append_column("ids", whole)

    whole = blocks.select(*names, "block", "places").groupBy("block").cogroup(coded.groupBy("block"))
    encoded = whole.applyInArrow(assemble, StructType([*blocks.select(*names).schema, StructField("ids", BinaryType())]))
    return encoded.toDF(*others, "ids")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The encoded rows with text_bytes, the bytes that their ids stand for."""
    table = {i: token for token, i in ranks.items()}

    def decode(packed: list[bytes]) -> tuple[list[bytes], list[bytes]]:
        return packed, [b"".join(map(table.__getitem__, memoryview(i).cast("I"))) for i in packed]

    return add_columns(encoded, "ids", "ids binary, text_bytes binary", decode)


def tokenizer_file(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The rank file in the given folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded again, as digests of both."""
    ranks = read_ranks(tokenizer_file())
    coded = decode_documents(encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )
