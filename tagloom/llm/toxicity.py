"""Toxicity scores from a weighted grammar of clauses.

A lexicon labels words as insults, threats, people they may be aimed at, negations
and verbs of speech. Three transducers then read the labels in order, each the
output of the one before: what a negation reaches, what is reported, and what is
aimed at someone. So "you are not a ..." denies an insult and "don't be shy, you
..." does not. A text's score follows from the matches in its clauses.

The stems of insults and all weights are learned from labelled documents; the
short lists below only name function words and verbs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.session import shared_dir

THREATS = "kill hurt burn destroy beat stab shoot crush strangle töten umbringen verprügeln tuer frapper détruire matar golpear destruir"
TARGETS = "you your yourself u he she they him her them du dich dir ihr euch sie tu toi te vous ils elles tú ti usted ustedes ellos ellas"
NEGATIONS = "not no never nobody isn't aren't don't won't nicht kein keine nie ne pas jamais aucun nunca jamás ningún"
REPORTS = "said says say wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"

# Labels of words, and the marks that transducers add to them.
INSULT, THREAT, TARGET, NEGATION, REPORT, END, PAUSE, DENIED, REPORTED = (1 << bit for bit in range(9))
MATCH = INSULT | THREAT
# Features of a text; a match is held while it is open whether it is plain or aimed.
PLAIN_INSULT, AIMED_INSULT, DENIED_INSULT, REPORTED_INSULT, AIMED_THREAT, INSULT_SHARE, N_FEATURES = range(7)
HELD = N_FEATURES
NEGATION_REACH, TARGET_REACH = 4, 6

WORDS = {w: code for words, code in ((THREATS, THREAT), (TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)) for w in words.split()}

LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;|]\W*$")
CLAUSE_PAUSE = re.compile(r"[,:()\u2013\u2014-]\W*$")
SHORTEST, LONGEST = 4, 10
CACHED_WORDS = 400_000


@dataclass
class Grammar:
    """Insult stems with their weights, and the weights of clause features."""

    stems: dict[str, float]
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[1:] + self.weights[0], -30, 30)))


class Labels(dict):
    """The label of each written word, found once and kept while there is room."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems

    def __missing__(self, written: str) -> int:
        found = LETTERS.search(written)
        word = found[0].lower() if found else ""
        label = WORDS.get(word, 0) | (INSULT if self.stem(word) else 0)
        label |= END if CLAUSE_END.search(written) else PAUSE if CLAUSE_PAUSE.search(written) else 0
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[written] = label
        return label

    def stem(self, word: str) -> str | None:
        """The longest learned stem that the word begins with; a short word must be one itself."""
        if len(word) < SHORTEST:
            return word if word in self.stems else None
        return next((word[:n] for n in range(min(len(word), LONGEST), SHORTEST - 1, -1) if word[:n] in self.stems), None)

    def weight(self, written: str) -> float:
        """The weight of a word that is labelled as an insult."""
        return self.stems[self.stem(LETTERS.search(written)[0].lower())]


def negate(reach: int, symbol: int) -> tuple[int, int]:
    """Marks matches that a negation reaches: at most ``NEGATION_REACH`` words on, in the same part of a clause."""
    marked = symbol | DENIED if reach and symbol & MATCH else symbol
    reach = NEGATION_REACH if symbol & NEGATION else max(reach - 1, 0)
    return 0 if symbol & (PAUSE | END) else reach, marked


def report(reported: int, symbol: int) -> tuple[int, int]:
    """Marks matches that follow a verb of speech in their clause."""
    marked = symbol | REPORTED if reported and symbol & MATCH else symbol
    return 0 if symbol & END else int(reported or symbol & REPORT > 0), marked


def aim(state: tuple[int, int], symbol: int) -> tuple[tuple[int, int], tuple[int | None, int | None]]:
    """Says what becomes of matches: ``(taken, released)``.

    Denied and reported ones are taken as such. Others are held until someone they are
    aimed at turns up, at most ``TARGET_REACH`` words before or after, and are then released
    as aimed, or else as plain.
    """
    near, wait = state
    taken = None
    if symbol & MATCH:
        taken = REPORTED_INSULT if symbol & REPORTED else DENIED_INSULT if symbol & DENIED else HELD
    released = None
    if wait or taken == HELD:
        if near or symbol & TARGET:
            released = AIMED_INSULT
        elif symbol & END or (wait == 1 and taken != HELD):
            released = PLAIN_INSULT
    if symbol & END:
        return (0, 0), (taken, released)
    wait = 0 if released is not None else TARGET_REACH if taken == HELD else max(wait - 1, 0)
    return (TARGET_REACH if symbol & TARGET else max(near - 1, 0), wait), (taken, released)


class State(dict):
    """A state of the composition of the three transducers: each reads what the one before
    it writes. An arc, by the label of a word, is worked out when it is first taken."""

    def __init__(self, parts: tuple = (0, 0, (0, 0)), known: dict | None = None):
        super().__init__()
        self.parts, self.known = parts, {parts: self} if known is None else known

    def __missing__(self, label: int) -> tuple[State, int | None, int | None]:
        symbol, parts = label, []
        for transducer, part in zip((negate, report, aim), self.parts):
            part, symbol = transducer(part, symbol)
            parts.append(part)
        parts = tuple(parts)
        if parts not in self.known:
            self.known[parts] = State(parts, self.known)
        self[label] = (self.known[parts], *symbol)
        return self[label]


START = State()


def clause_features(text: str | None, labels: Labels) -> np.ndarray:
    """What the clauses of a text add up to: the weights of insults that stand plain, are
    aimed at someone, denied or reported, the threats aimed at someone, and the weight of
    insults for each hundred words."""
    words = (text or "").replace("\n", " . ").split()
    marks = [labels[w] for w in words]
    out = np.zeros(N_FEATURES)
    if not any(m & MATCH for m in marks):
        return out
    state, held, threats = START, 0.0, 0
    for written, mark in zip(words + ["."], marks + [END]):
        state, taken, released = state[mark]
        if taken is not None:
            weight = labels.weight(written) if mark & INSULT else 0.0
            if taken == HELD:
                held += weight
                threats += mark & THREAT > 0
            else:
                out[taken] += weight
        if released is not None:
            out[released] += held
            out[AIMED_THREAT] += threats if released == AIMED_INSULT else 0
            held, threats = 0.0, 0
    out[INSULT_SHARE] = 100 * out[:AIMED_THREAT].sum() / len(words)
    out[:INSULT_SHARE] = np.log1p(out[:INSULT_SHARE])
    return out


def learn_grammar(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_documents: int = 20_000, least_documents: int = 6, purity: float = 0.9,
) -> Grammar:
    """A grammar learned from ``labels(doc_id, toxic)`` and the documents' texts.

    At most ``max_documents`` labelled documents are used, chosen by a hash of
    their id. An insult stem is the shortest beginning of words, of four letters or
    more, that at least ``least_documents`` of them have and of which the share of
    toxic ones is at least ``purity``; shorter words can be stems as a whole. Labels
    that are null are ignored; of several for one id, the highest holds. A document
    that is repeated counts as often as it is there. With no toxic or no other documents to learn from, every
    text scores the share of toxic labels, or 0.
    """
    shared_dir(docs.sparkSession)
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) > 0).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(max_documents)
    )
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id").select("text", "toxic").checkpoint()
    )
    found = (
        sample.mapInArrow(_count_beginnings, "stem string, toxic bigint, clean bigint")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= least_documents) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("clean"))))
        .collect()  # words of the chosen documents only
    )
    pure = {r.stem: math.log((r.toxic + 0.5) / (r.clean + 0.5)) for r in found}
    stems = {s: w for s, w in pure.items() if not any(s[:n] in pure for n in range(SHORTEST, len(s)))}
    features = sample.select(features_column(F.col("text"), stems).alias("x"), F.col("toxic").cast("int").alias("y")).collect()
    x = np.array([r.x for r in features]).reshape(-1, N_FEATURES)
    return Grammar(stems, _fit(x, np.array([r.y for r in features], dtype=float)))


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each beginning of a word occurs."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {w.lower() for w in LETTERS.findall(text or "")}
            counts[toxic].update({w[:n] for w in words for n in range(min(len(w), SHORTEST), min(len(w), LONGEST) + 1)})
    clean, toxic = counts
    stems = list(toxic)
    yield pa.record_batch({"stem": pa.array(stems, pa.string()), "toxic": pa.array([toxic[s] for s in stems], pa.int64()),
                           "clean": pa.array([clean[s] for s in stems], pa.int64())})
    rest = [s for s in clean if s not in toxic]
    yield pa.record_batch({"stem": pa.array(rest, pa.string()), "toxic": pa.array([0] * len(rest), pa.int64()),
                           "clean": pa.array([clean[s] for s in rest], pa.int64())})


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    weights = np.zeros(N_FEATURES + 1)
    if len(y) == 0 or y.min() == y.max():
        share = y.mean() if len(y) else 0.0
        weights[0] = 30 * (2 * share - 1)
        return weights
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([1e-6] + [1e-2] * N_FEATURES)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def features_column(text: Column, stems: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labels = Labels(stems)
        for texts in batches:
            yield pd.Series([clause_features(t, labels) for t in texts], dtype=object)

    return of_batches(text)


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The score of a text from 0 to 1; null and empty texts score like any other
    without insults."""
    @F.pandas_udf("double")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labels = Labels(grammar.stems)
        for texts in batches:
            rows = [clause_features(t, labels) for t in texts]
            yield pd.Series(grammar.score(np.array(rows).reshape(-1, N_FEATURES)))

    return of_batches(text)
