"""Packing of tokenized documents into fixed-length training sequences.

Each partition keeps a fixed number of open sequences. A document goes whole
into the open sequence it fits most tightly; when it fits none, its head fills
up the fullest one, which is emitted, and the rest is placed anew. Sequences
still open at the end of a partition are packed again, a fixed number of
partitions at a time, until one task holds the few that are left.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerspark.llm.common import stored, table

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, open boolean"
ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()), ("open", pa.bool_())])
WIDTH = 4  # bytes of an id: little-endian unsigned 32-bit
MERGED_PARTITIONS = 64  # partitions whose open sequences one task packs again
CACHED_WORDS = 800_000
OUTPUT_BYTES = 8 << 20

BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

# str.split() also splits at these four, which tokenizers do not count as white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


class WordIds(dict):
    """Ids of each white-space separated word, encoded on first use.

    Right for tokenizers that drop white space and never join text across it,
    such as BPE with word ends: there a text's ids are those of its words.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

        # Does the tokenizer fold case, part letters from marks, and spell bytes as letters? Then a new word seldom needs all its steps.
        self.simple = all(self.full(w) == self.of_letters(w.lower().strip(".,")) + (self.full(".,") if "." in w else b"")
                          for w in ("Stone", "ÜBERMÄSSIG", "née", "tree.,"))

    def full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def of_letters(self, word: str) -> bytes:
        """Ids of a lower-case word of letters only, straight from the model."""
        spelled = word if word.isascii() else BYTES.pre_tokenize_str(word)[0][0]
        return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        if not self.simple or not letters.isalpha() or not unicodedata.is_normalized("NFC", letters) or "Σ" in word or "İ" in word:
            ids = self.full(word)
        elif len(letters) < len(word):
            ids = self[letters] + self[word[len(letters):]]
        elif (lower := word.lower()) != word:
            ids = self[lower]
        else:
            ids = self.of_letters(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        words = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


class Packer:
    """The open sequences of one partition, and the pieces of those it has emitted."""

    def __init__(self, length: int, open_sequences: int, first_id: int):
        self.length, self.most, self.next_id = length, open_sequences, first_id
        self.open: list[list] = []  # each: [tokens used, pieces]
        self.done: list[tuple] = []
        self.done_bytes = 0

    def add(self, doc_id: int, start: int, ids: bytes, doc_tokens: int) -> None:
        left = len(ids) // WIDTH
        while left:
            fitting = [s for s in self.open if self.length - s[0] >= left]
            if fitting:
                target = max(fitting, key=lambda s: s[0])
            elif len(self.open) < self.most:
                self.open.append([0, []])
                continue
            else:
                target = max(self.open, key=lambda s: s[0])
            taken = min(left, self.length - target[0])
            target[1].append((doc_id, start, ids[:taken * WIDTH], doc_tokens))
            target[0] += taken
            start, ids, left = start + taken, ids[taken * WIDTH:], left - taken
            if target[0] == self.length:
                self.open.remove(target)
                self.emit(target[1], False)

    def emit(self, pieces: list[tuple], still_open: bool) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // WIDTH
            self.done.append((doc_id, start, n, doc_tokens, self.next_id, offset, ids, still_open))
            offset += n
            self.done_bytes += len(ids) + 64
        self.next_id += 1

    def finish(self, last: bool) -> None:
        """Hand over what is open; at the very end as sequences of power-of-two lengths, which need no padding."""
        if not last:
            for _, pieces in self.open:
                self.emit(pieces, True)
            return
        pieces = [p for _, own in self.open for p in own]
        left = sum(len(p[2]) // WIDTH for p in pieces)
        while left:
            size = min(self.length, 1 << (left.bit_length() - 1)) if left < self.length else self.length
            room, sequence = size, []
            while room:
                doc_id, start, ids, doc_tokens = pieces.pop(0)
                taken = min(room, len(ids) // WIDTH)
                sequence.append((doc_id, start, ids[:taken * WIDTH], doc_tokens))
                if taken * WIDTH < len(ids):
                    pieces.insert(0, (doc_id, start + taken, ids[taken * WIDTH:], doc_tokens))
                room -= taken
            self.emit(sequence, False)
            left -= size

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if self.done and self.done_bytes >= least:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*self.done), ARROW)], schema=ARROW)
            self.done, self.done_bytes = [], 0


def pack(docs: DataFrame, tokenizer_file: str | None = None, length: int = 4096, open_sequences: int = 16,
         end_id: int = 2) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) packed into sequences of at most ``length`` tokens.

    Every document gives the ids of its whole text and then ``end_id``, so a
    null or empty text gives that id alone. A document is cut only where it
    fills up a sequence; each id lies in exactly one piece. All sequences hold
    ``length`` tokens, but for the last few of a run, whose lengths are powers
    of two. Repeated rows are packed as often as they occur, and rows without a
    doc_id like any other; an empty input gives no pieces; other columns are
    ignored.

    Returns doc_id, start (the document's ids before the piece), length,
    doc_tokens, sequence_id, offset (in the sequence) and ids (little-endian
    unsigned 32-bit). ``tokenizer_file`` is a ``tokenizers`` file of the kind
    :class:`WordIds` describes; by default that below TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_file)
        packer = Packer(length, open_sequences, TaskContext.get().partitionId() << 28)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                packer.add(doc_id, 0, ids, len(ids) // WIDTH)
                yield from packer.batches(OUTPUT_BYTES)
        packer.finish(False)
        yield from packer.batches(0)

    def again(level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer = Packer(length, open_sequences, level << 56 | TaskContext.get().partitionId() << 28)
            for batch in batches:
                for row in batch.to_pylist():
                    packer.add(row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
                    yield from packer.batches(OUTPUT_BYTES)
            packer.finish(last)
            yield from packer.batches(0)
        return run

    packed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(first, PIECES), "packed")
    result, level = packed.where("not open"), 0
    left = packed.where("open")
    sequences = left.select("sequence_id").distinct().count()
    while sequences:
        level += 1
        tasks = sequences // (MERGED_PARTITIONS * open_sequences)  # 0: one task takes all that is left
        spread = left.repartition(tasks + 1, F.hash("sequence_id") if tasks else F.lit(0)) if tasks else left.coalesce(1)
        packed = stored(spread.sortWithinPartitions("sequence_id", "offset").mapInArrow(again(level, not tasks), PIECES), "packed")
        result = result.unionByName(packed.where("not open"))
        left = packed.where("open")
        sequences = left.select("sequence_id").distinct().count() if tasks else 0
    return result.drop("open")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, each with a checksum of its ids."""
    return checksummed(pack(table(spark, tables_dir, "documents")))


def checksummed(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
