"""Token ids of documents in compact binary files of 64-bit words.

Ids are packed by Simple-8b: the top four bits of a word, its selector, tell how
many values share the other 60 bits, from sixty of one bit to one of sixty.
Values that need more bits are escapes: their word holds nothing, and they follow
whole at the end of their block. Blocks are decoded on their own and without a loop
over words, so any stretch of ids is read from the blocks that hold it.

A file is a row of groups, each with its documents' numbers and token counts.
The table of groups that :func:`write_tokens` returns says where each one lies;
files that it doesn't name are left over from attempts that failed.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerspark.llm.common import opened, stored, table
from ledgerspark.session import new_work_dir

VALUES = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], np.uint8)  # in a word, by selector
BITS = 60 // VALUES.astype(np.uint64)
ESCAPE = len(VALUES) - 1
LARGEST = (np.uint64(1) << BITS[:ESCAPE]) - np.uint64(1)

BLOCK_IDS = 1 << 16
GROUP_IDS = 1 << 22
HEAD_WORDS = 3  # of a group: blocks of ids, documents, documents without a number
MOST_BATCH_BYTES = 8 << 20
CACHED_CHUNKS = 800_000

GROUPS = "part int, path string, at long, bytes long, start long, documents long, ids long"
TOKENS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


# ------------------------------------------------------------------ the code

def packed(values: np.ndarray) -> np.ndarray:
    """One block: the number of values and of escapes, the packed words, the escapes."""
    values = values.astype(np.uint64)
    n, most = len(values), int(VALUES[0])
    least = np.zeros(n + 2 * most, np.uint8)  # the first selector whose values can be as large, then room to look ahead
    least[:n] = np.searchsorted(LARGEST, values)
    window, windows = least, {}
    for size in (1, 2, 4, 8, 16, 32):  # the largest of so many in a row
        windows[size] = window
        window = np.maximum(window[:-size], window[size:])
    chosen = np.full(n, ESCAPE, np.uint8)
    for selector in range(ESCAPE - 1, -1, -1):
        count = int(VALUES[selector])
        size = 1 << (count.bit_length() - 1)
        reach = np.maximum(windows[size][:n], windows[size][count - size:count - size + n])
        chosen[reach <= selector] = selector
    steps, at, starts = VALUES[chosen].tobytes(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = chosen[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(most, np.uint64)])
    for selector in np.unique(selectors):
        if selector < ESCAPE:
            own = np.flatnonzero(selectors == selector)
            for i in range(int(VALUES[selector])):
                words[own] |= padded[starts[own] + i] << np.uint64(i * int(BITS[selector]))
    escapes = values[starts[selectors == ESCAPE]]
    return np.concatenate([np.array([n, len(escapes)], np.uint64), words, escapes])


def unpacked(block: np.ndarray) -> np.ndarray:
    """The values of a block made by :func:`packed`."""
    n, escapes = int(block[0]), int(block[1])
    words, large = block[2:len(block) - escapes], block[len(block) - escapes:]
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    ends = np.cumsum(VALUES[selectors], dtype=np.int64)
    values = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        first = ends[own] - VALUES[selector]
        if selector == ESCAPE:
            values[first] = large
            continue
        for i in range(int(VALUES[selector])):
            values[first + i] = (words[own] >> np.uint64(i * int(BITS[selector]))) & LARGEST[selector]
    return values[:n]


def group(doc_ids: list[int | None], counts: list[int], ids: bytes) -> bytes:
    """A group: head, places of its blocks, blocks of ids, document numbers, token counts.

    Documents come in ascending order, those without a number first. The others
    are kept as steps from one to the next, in 64-bit arithmetic that wraps around.
    """
    values = np.frombuffer(ids, "<u4")
    known = np.array([i for i in doc_ids if i is not None], np.int64).view(np.uint64)
    steps = np.diff(known, prepend=np.uint64(0))
    blocks = [packed(values[i:i + BLOCK_IDS]) for i in range(0, len(values), BLOCK_IDS)]
    head = np.array([len(blocks), len(doc_ids), len(doc_ids) - len(known)], np.uint64)
    blocks += [packed(steps), packed(np.array(counts, np.uint64))]
    places = np.cumsum([HEAD_WORDS + len(blocks) + 1, *map(len, blocks)], dtype=np.uint64)
    return np.concatenate([head, places, *blocks]).astype("<u8").tobytes()


class Group:
    """A group as read: its documents, and any stretch of its ids."""

    def __init__(self, data: bytes):
        self.words = np.frombuffer(data, "<u8")
        self.blocks, documents, nameless = map(int, self.words[:HEAD_WORDS])
        self.counts = self.block(self.blocks + 1).astype(np.int64)
        steps = self.block(self.blocks)
        self.doc_ids = [None] * nameless + np.cumsum(steps, dtype=np.uint64).view(np.int64).tolist()
        if not documents == len(self.doc_ids) == len(self.counts):
            raise ValueError("the group is damaged")

    def block(self, number: int) -> np.ndarray:
        first, end = map(int, self.words[HEAD_WORDS + number:HEAD_WORDS + number + 2])
        return unpacked(self.words[first:end])

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from ``start`` on; only the blocks that hold them are decoded."""
        if not count:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK_IDS, (start + count - 1) // BLOCK_IDS
        found = np.concatenate([self.block(i) for i in range(first, last + 1)])
        return found[start - first * BLOCK_IDS:][:count].astype("<u4")


# ----------------------------------------------------------------- tokenizing

class ChunkIds(dict):
    """Ids of stretches of white space with the word after them, encoded on first use.

    Right for byte-level BPE that splits text by the usual pattern: no token of it
    reaches from a word into the white space after it.
    """

    CHUNKS = re.compile(r"\s*\S+|\s+")
    PLAIN = re.compile(r"(\n?)( ?)([A-Za-zÀ-ÖØ-öø-ʯ]+)([.,]?)")  # letters in every version of Unicode
    UNCLEAR = re.compile("[\x1c-\x1f]")  # white space to Python, but not to tokenizers

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Does the tokenizer's model, given a word as spelled in bytes, return the ids of the word?
        self.direct = all(self.full(w) == self.of_word(w) for w in ("Stone", " trees", " übermäßig", "née"))

    def full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_word(self, word: str) -> bytes:
        spelled = "Ġ" * (word[0] == " ") + word.lstrip(" ") if word.isascii() else self.spelling.pre_tokenize_str(word)[0][0]
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        plain = self.direct and self.PLAIN.fullmatch(chunk)
        if not plain:
            ids = self.full(chunk)
        elif plain[1]:
            ids = self["\n"] + self[chunk[1:]]
        elif plain[4]:
            ids = self[chunk[:-1]] + self[plain[4]]
        else:
            ids = self.of_word(chunk)
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.UNCLEAR.search(text) or any(s in text for s in self.special):
            return self.full(text)
        return b"".join(map(self.__getitem__, self.CHUNKS.findall(text)))


@cache
def chunk_ids(tokenizer_file: str) -> ChunkIds:
    """Kept by each Python worker from one task to the next."""
    return ChunkIds(tokenizer_file)


# ------------------------------------------------------------ writing, reading

def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 0,
                 group_ids: int = GROUP_IDS) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text) below ``folder`` in ascending doc_id order.

    Each document gives the ids of its whole text and then ``end_id``, so a null
    or empty text gives that id alone. Rows without a doc_id come first; rows that
    share one are all kept, ordered by a hash of their text. Other columns are
    ignored, and no documents give no groups.

    Returns the table of groups: part (the files' order), path, at and bytes (in
    the file), start (the part's ids before the group), documents and ids. A group is
    closed once it holds ``group_ids`` ids.
    ``tokenizer_file`` is a ``tokenizers`` file of byte-level BPE; by default that
    below TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keys = F.col("doc_id").asc_nulls_first(), F.xxhash64("text")
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, part = chunk_ids(tokenizer_file), TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.bin"
        store, name = opened(path)
        store.create_dir(name.rpartition("/")[0])
        written, doc_ids, counts, own = [], [], [], []
        at = start = total = 0
        with store.open_output_stream(name, compression=None) as out:
            def close() -> None:
                nonlocal at, start, total, doc_ids, counts, own
                data = group(doc_ids, counts, b"".join(own))
                out.write(data)
                written.append((part, path, at, len(data), start, len(doc_ids), total))
                at, start, total, doc_ids, counts, own = at + len(data), start + total, 0, [], [], []

            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = chunks.encode(text.as_py()) + end
                    doc_ids.append(doc_id)
                    counts.append(len(ids) // 4)
                    own.append(ids)
                    total += counts[-1]
                    if total >= group_ids:
                        close()
            if doc_ids:
                close()
        if written:
            names = ("part", "path", "at", "bytes", "start", "documents", "ids")
            types = (pa.int32(), pa.string(), *[pa.int64()] * 5)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*written), types)], names=names)

    return stored(ordered.mapInArrow(write, GROUPS), "token-groups")


def read_tokens(groups: DataFrame) -> DataFrame:
    """Every document of ``groups``: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit numbers. Each group is read by itself,
    so a large file is shared by many tasks. One number for each file passes through
    the driver, to tell how many ids lie before it.
    """
    totals = sorted(groups.groupBy("part").agg(F.sum("ids").alias("ids"), F.count("*").alias("groups")).collect())
    before = groups.sparkSession.createDataFrame(pa.table({
        "part": pa.array([r["part"] for r in totals], pa.int32()),
        "before": pa.array(list(accumulate((r["ids"] for r in totals), initial=0))[:-1], pa.int64())}))
    placed = groups.join(before, "part").select("path", "at", "bytes", (F.col("before") + F.col("start")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = opened(path)
                with store.open_input_file(name) as file:
                    file.seek(at)
                    found = Group(file.read(size))
                first, rows, held = 0, [], 0
                ids = found.ids(0, int(found.counts.sum())).tobytes()
                for doc_id, count in zip(found.doc_ids, found.counts.tolist()):
                    rows.append((doc_id, start + first, count, ids[first * 4:(first + count) * 4]))
                    first, held = first + count, held + count * 4 + 32
                    if held >= MOST_BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), TOKENS)], schema=TOKENS)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), TOKENS)], schema=TOKENS)

    # As many partitions as groups: told no number, Spark would merge these few small rows into one task.
    return placed.repartition(sum(r["groups"] for r in totals) or 1, "path", "at").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids, written to files and read back: place, number and a checksum of each one's ids."""
    groups = write_tokens(table(spark, tables_dir, "documents"), new_work_dir(spark, "tokens"))
    return read_tokens(groups).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
