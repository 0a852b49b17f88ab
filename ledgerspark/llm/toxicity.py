"""Toxicity scores from a learned lexicon, matched with misspellings.

The lexicon holds words and word stems that mark toxic documents in a labelled
sample. Its entries form a trie; a Levenshtein automaton of each word of a text
walks the trie and finds the entries within one edit. A score weighs what was
found by its context: hits in quotation marks count apart from direct ones,
and several hits close together count more than the same number far apart.
A digit or symbol inside a word counts as a misspelled letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.common import table

SAMPLE_ROWS = 10_000  # labelled documents the lexicon and the weights are learned from, at most
STEM_LENGTHS = range(4, 8)
STRONG_RATIO = 20  # toxic uses of an entry to others, from which one use says much
WEAK_RATIO = 4  # and from which many uses do
LEAST_EVIDENCE = 6  # words of toxic documents an entry must match; chance alone seldom puts so many in toxic ones only
COMMON_SHARE = 0.02  # of the toxic documents: a term as frequent as this is an entry in any case
CONTEXT_WORDS = 25
THRESHOLD = 0.3
CACHED_WORDS = 500_000
PRIOR = (2.0, 1.0, 0.5, 0.2, 0.5)  # weights of the features before anything is learned: quoted words say least

WORD = re.compile(r"[^\W\d_]+")
BETWEEN = re.compile(r"[\W\d_]+")
OPENING = re.compile("[\"“«„]")
CLOSING = {'"': '"', "“": "”", "«": "»", "„": "“"}


class Lexicon:
    """A trie of entries; ``stem*`` stands for all longer words that begin with the stem."""

    def __init__(self, entries: list[str]):
        self.root: dict = {}
        for entry in entries:
            node = self.root
            for char in entry.rstrip("*"):
                node = node.setdefault(char, {})
            node["stem" if entry.endswith("*") else "word"] = len(entry.rstrip("*"))
        self.starts = {e[:2] for e in entries}
        self.inner = {e.rstrip("*")[2:5] for e in entries}

    def distance(self, word: str) -> int | None:
        """0 for an entry, 1 for one edit away from an entry of five letters or more, else None.

        One edit leaves an entry's first two letters whole or, up to one place
        aside, the three after them; most words fail that test at once.
        """
        if not (word[:2] in self.starts or word[1:4] in self.inner or word[2:5] in self.inner or word[3:6] in self.inner):
            return None
        best = None
        stack = [(self.root, tuple(range(min(len(word), 1) + 1)), 0)]
        while stack:  # the automaton's state: distances of the path to word[:i], for the few i where they can be <= 1
            node, row, depth = stack.pop()
            for key, child in node.items():
                if key in ("stem", "word"):
                    allowed = int(child >= 5)
                    low = depth - 1 if depth else 0
                    inner = row[:max(len(word) - low, 0)]  # what a stem leaves of the word is never empty
                    reached = min(inner, default=2) if key == "stem" else row[len(word) - low] if 0 <= len(word) - low < len(row) else 2
                    if reached <= allowed and (best is None or reached < best):
                        best = reached
                else:
                    new = step(word, row, depth, key)
                    if min(new, default=2) <= 1:
                        stack.append((child, new, depth + 1))
        return best


def step(word: str, row: tuple[int, ...], depth: int, char: str) -> tuple[int, ...]:
    """The automaton's next state after ``char``: a path of ``depth + 1`` letters against word[:i], i from depth to depth + 2."""
    low, new_low = max(depth - 1, 0), depth
    new: list[int] = []
    for i in range(new_low, min(len(word), depth + 2) + 1):
        above = row[i - low] if 0 <= i - low < len(row) else 2
        aside = row[i - 1 - low] if 0 <= i - 1 - low < len(row) else 2
        before = new[-1] if new else 2
        new.append(min(above + 1, before + 1, aside + (i == 0 or word[i - 1] != char) if i else 2, 2))
    return tuple(new)


class Matches(dict):
    """What each word is, worked out once: 0 a strong entry, 1 a misspelled one, 2 a weak entry, None no entry."""

    def __init__(self, strong: list[str], weak: list[str] = ()):
        super().__init__()
        self.strong, self.weak = Lexicon(strong), Lexicon(weak)

    def __missing__(self, word: str) -> int | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self.strong.distance(word)
        if found is None and self.weak.distance(word) == 0:
            found = 2
        self[word] = found
        return found


def quotations(text: str) -> list[tuple[int, int]]:
    """Start and end of each quotation: from an opening mark to the next closing one of its kind on the same line."""
    spans, at, line_end = [], 0, -1
    unclosed: set[str] = set()  # marks that nothing closes in the rest of the line; each is looked for once
    while opening := OPENING.search(text, at):
        start, mark = opening.start(), opening[0]
        at = start + 1
        if start > line_end:
            line_end = text.find("\n", start) % (len(text) + 1)  # the text's end after the last line
            unclosed.clear()
        if mark in unclosed:
            continue
        if (end := text.find(CLOSING[mark], at, line_end)) < 0:
            unclosed.add(mark)
        else:
            at = end + 1
            spans.append((start, at))
    return spans


def disguised(text: str, words: list[str], kind: dict[int, int], matches: Matches) -> dict[int, int]:
    """Words that match an entry only with the digit or symbol inside them, as in ``id1ot``, by the place of their first letters.

    Entries have letters only and are one edit away at most, so it is enough to
    look at the letters on either side of each such character.
    """
    found: dict[int, int] = {}
    between = BETWEEN.findall(text)
    if not WORD.match(text):
        del between[:1]
    for i in [i for i, b in enumerate(between[:len(words) - 1]) if b != " " and len(b) == 1 and not b.isspace()]:
        if i in kind or i + 1 in kind or i - 1 in found:  # letters count once
            continue
        if (how := matches[words[i] + between[i] + words[i + 1]]) is not None:
            found[i] = how
    return found


def features(text: str | None, matches: Matches) -> list[float]:
    """Strong hits, misspelled ones, weak ones, quoted ones, and the most unquoted hits in any CONTEXT_WORDS words; on a log scale."""
    lowered = (text or "").lower()
    words = WORD.findall(lowered)
    kind = {i: d for i, d in enumerate(map(matches.__getitem__, words)) if d is not None}
    if words:
        kind |= disguised(lowered, words, kind, matches)
    if not kind:
        return [0.0] * len(PRIOR)
    quoted = set()
    if spans := quotations(lowered):
        starts = [m.start() for m in WORD.finditer(lowered)]
        ends = np.array([b for _, b in spans])
        for i in kind:
            span = int(np.searchsorted(ends, starts[i], "right"))
            if span < len(spans) and spans[span][0] <= starts[i]:
                quoted.add(i)
    direct = sorted(kind.keys() - quoted)
    kinds = Counter(kind[i] for i in direct)
    most = max((int(np.searchsorted(direct, i + CONTEXT_WORDS)) - n for n, i in enumerate(direct)), default=0)
    return np.log1p([kinds[0], kinds[1], kinds[2], len(quoted), most]).tolist()


@dataclass
class ToxicityModel:
    """A lexicon and the weights of its context features."""

    entries: list[str] = field(default_factory=list)
    weak: list[str] = field(default_factory=list)
    weights: tuple[float, ...] = PRIOR
    bias: float = -2.0

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, text) with a score from 0 to 1; empty and null texts get that of a text without hits."""
        return docs.select(F.col("doc_id").cast("long"), self.score_of(F.col("text")).alias("score"))

    def score_of(self, text: Column) -> Column:
        """The score of a column of texts."""
        model = self

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matches = Matches(model.entries, model.weak)
            for texts in batches:
                x = np.array([features(t, matches) for t in texts]).reshape(-1, len(PRIOR))
                yield pd.Series(1 / (1 + np.exp(-(x @ np.array(model.weights) + model.bias))))

        return F.pandas_udf(run, "double")(text.cast("string"))


def terms_of(text: str | None) -> Counter:
    """Words and stems of a text, with the number of different words that each stands for."""
    words = set(WORD.findall((text or "").lower()))
    return Counter(t for w in words for t in (w, *(w[:n] + "*" for n in STEM_LENGTHS if len(w) > n)))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn lexicon and weights from ``labels`` (doc_id, toxic) of ``docs``.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their ids. Entries are picked one by one: each time the term that marks
    the most toxic documents not yet covered and next to no others. Rows
    without a label are left out; with no toxic ones, the lexicon is empty and
    every document gets the same low score.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", F.col("text").cast("string"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts[int(toxic > 0)].update(terms_of(text))
        terms = list(counts[1])  # a term no toxic text has here can still be one elsewhere
        terms += [t for t in counts[0] if t not in counts[1]]
        for i in range(0, len(terms), 50_000):
            part = terms[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), pa.array([counts[1][t] for t in part], pa.int64()),
                                              pa.array([counts[0][t] for t in part], pa.int64())], names=["term", "toxic", "clean"])

    candidates = (sample.mapInArrow(counted, "term string, toxic long, clean long").groupBy("term")
                  .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                  .where((F.col("toxic") >= LEAST_EVIDENCE) & (F.col("toxic") >= WEAK_RATIO * F.col("clean")))
                  .collect())  # there are as many as the bounded sample has evidence for
    strong = {r["term"] for r in candidates if r["toxic"] >= STRONG_RATIO * r["clean"]}
    entries = _covering({r["term"] for r in candidates}, sample)
    prior = ToxicityModel([e for e in entries if e in strong], [e for e in entries if e not in strong])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = Matches(prior.entries, prior.weak)
        for batch in batches:
            x = [features(t, matches) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], names=["toxic", "x"])

    rows = sample.mapInArrow(measured, "toxic int, x array<double>").collect()
    if not entries:
        return prior
    y = np.array([r["toxic"] > 0 for r in rows], float)
    return _fitted(prior, np.array([r["x"] for r in rows]), y)


def _covering(candidates: set[str], sample: DataFrame) -> list[str]:
    """Entries that together cover the toxic documents of the sample."""
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = []
            for text in batch.column(1).to_pylist():
                found = {t: n for t, n in terms_of(text).items() if t in candidates}
                own.append(list(found.items()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.list_(pa.struct([("term", pa.string()), ("words", pa.int32())])))], names=["found"])

    texts = sample.where("toxic > 0").dropDuplicates(["text"])
    docs = [r["found"] for r in texts.mapInArrow(held, "found array<struct<term:string,words:int>>").collect()]
    where: dict[str, dict[int, int]] = {}
    for i, found in enumerate(docs):
        for term, words in found:
            where.setdefault(term, {})[i] = words
    entries: list[str] = []
    left = dict(where)
    while left:
        # A stem that several words of a text share says more than one that a single word happens to have.
        best = max(left, key=lambda t: (len(left[t]), sum(left[t].values()), len(t), t))
        covered = set(left[best])
        if sum(left[best].values()) >= LEAST_EVIDENCE:
            entries.append(best)
        elif len(covered) < LEAST_EVIDENCE:
            left = {t: own for t, own in left.items() if sum(own.values()) >= LEAST_EVIDENCE}
            continue
        left = {t: rest for t, own in left.items() if (rest := {i: n for i, n in own.items() if i not in covered})}
    for term in sorted(where, key=lambda t: (-len(where[t]), t)):  # frequent ones that the cover could do without
        if len(where[term]) < max(LEAST_EVIDENCE, COMMON_SHARE * len(docs)):
            break
        if not any(term == e or e.endswith("*") and term.startswith(e[:-1]) or term.endswith("*") and e.startswith(term[:-1])
                   for e in entries):
            entries.append(term)
    return entries


def _fitted(prior: ToxicityModel, x: np.ndarray, y: np.ndarray) -> ToxicityModel:
    """Logistic regression by Newton's method, held near the prior weights where the sample says little."""
    x = np.column_stack([x, np.ones(len(x))])
    start = np.array([*prior.weights, prior.bias])
    weights, pull = start.copy(), np.diag([1.0] * len(PRIOR) + [0.01])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + pull @ (weights - start)
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, slope)
    return ToxicityModel(prior.entries, prior.weak, tuple(weights[:-1].tolist()), float(weights[-1]))


def is_held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are kept for measuring and never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels that are not held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = learn(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return model.score(docs).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is scored as toxic; all columns stay. Each row is judged by its own text."""
    model = learn(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return docs.where(model.score_of(F.col("text")) < THRESHOLD)
