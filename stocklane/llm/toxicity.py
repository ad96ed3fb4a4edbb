"""Grades the severity of toxic texts by cumulative-link ordinal regression.

A text's score is the sum of the weights of the words it contains. Ordered thresholds on one
scale cut the score into grades, so all grades share the weights: P(grade > k) is the logistic
function of the score less threshold k, and the sum over k is the expected severity.

The model is fitted on a bounded sample of labelled texts. Everything else covers whole tables
and whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.llm.columns import with_text_columns
from stocklane.llm.words import word_hashes

#: Labelled texts that the model is fitted on, at most about so many.
TRAINING_ROWS = 20_000
#: A word that the model weighs must occur in so many training texts.
LEAST_TEXTS = 5
#: How sure a word's association with toxic texts must be, in standard deviations.
SURE = 6.0

SCORES = T.StructType([T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType()), T.StructField("toxic", T.BooleanType())])


def _distinct(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text: rows and hashes."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((words, rows))
    rows, words = rows[order], words[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (words[1:] != words[:-1])
    return rows[new], words[new]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class SeverityModel:
    words: np.ndarray  # sorted hashes of the weighed words
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def chances(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the probabilities of a grade above 0, 1, ..."""
        score = np.zeros(len(offsets) - 1)
        if len(self.words) and len(words):
            at = self._find(words)
            known = np.flatnonzero(at >= 0)
            rows = np.searchsorted(offsets, known, side="right") - 1
            pairs = np.unique(rows * len(self.words) + at[known])  # a word counts once in a text
            np.add.at(score, pairs // len(self.words), self.weights[pairs % len(self.words)])
        return _sigmoid(score[:, None] - self.thresholds[None, :])

    def _find(self, words: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << 16) - 1)
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[self.words & mask] = True
        out = np.full(len(words), -1)
        some = np.flatnonzero(maybe[words & mask])
        at = np.minimum(np.searchsorted(self.words, words[some]), len(self.words) - 1)
        out[some] = np.where(self.words[at] == words[some], at, -1)
        return out


def fit_grades(texts: list[np.ndarray], grades: np.ndarray, steps: int = 1500, penalty: float = 1e-5) -> SeverityModel:
    """Fit the model to texts, each the hashes of its distinct words, and their grades from 0.

    With grades 0 and 1 only, the toxic texts are first divided: those with more than the median
    number of associated words get grade 2.
    """
    grades = grades.astype(np.int64)
    toxic = grades > 0
    if not toxic.any() or toxic.all():  # nothing to tell apart: every text gets the grade seen
        return SeverityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), np.full(1, -20.0 if toxic.any() else 20.0))
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, columns, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    among = np.bincount(columns, weights=toxic[rows], minlength=len(words))
    share = toxic.mean()
    surprise = (among - counts * share) / np.sqrt(counts * share * (1 - share))
    surprise[counts < LEAST_TEXTS] = 0
    chosen = np.flatnonzero(np.abs(surprise) >= SURE)
    number = np.full(len(words), -1)
    number[chosen] = np.arange(len(chosen))
    used = number[columns] >= 0
    rows, columns = rows[used], number[columns[used]]
    if grades.max() == 1:
        telling = np.bincount(rows, weights=surprise[chosen][columns] > 0, minlength=len(texts))
        if (seen := telling[toxic & (telling > 0)]).size:
            grades = grades + (toxic & (telling > np.median(seen)))
    above = grades[:, None] > np.arange(grades.max())[None, :]
    weights, thresholds = np.zeros(len(chosen)), np.linspace(2, 4, above.shape[1])
    moments = [np.zeros(len(weights) + len(thresholds)) for _ in range(2)]
    for step in range(1, steps + 1):  # Adam on the log-likelihood of the cumulative events
        score = np.bincount(rows, weights=weights[columns], minlength=len(texts))
        error = _sigmoid(score[:, None] - thresholds[None, :]) - above
        slope = np.bincount(columns, weights=error.sum(axis=1)[rows], minlength=len(weights)) / len(texts) + penalty * weights
        slope = np.append(slope, -error.mean(axis=0))
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.999 * moments[1] + 0.001 * slope**2
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-9)
        weights, thresholds = weights - move[: len(weights)], np.sort(thresholds - move[len(weights) :])
    return SeverityModel(words[chosen], weights, thresholds)


def fit_severity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "toxic", most_rows: int = TRAINING_ROWS
) -> SeverityModel:
    """Fit on about ``most_rows`` labelled documents at most, chosen by a hash of their key.

    Labels with a null key or grade are left out. Without labels the model finds nothing toxic.
    """
    graded = labels.select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade")).where("key is not null and grade >= 0")
    share = min(1.0, most_rows / max(1, graded.count()))
    chosen = graded.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # the sample's bound makes this table small enough to send to every task
    training = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def run(texts: pa.Array) -> list[pa.Array]:
        rows, words = _distinct(*word_hashes(texts))
        cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [pa.array([words[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())]

    found = with_text_columns(training, "text", T.StructType([T.StructField("words", T.BinaryType())]), run, ["grade"]).toArrow()
    if not found.num_rows:
        return fit_grades([], np.zeros(0))
    return fit_grades([np.frombuffer(w, dtype=np.uint64) for w in found.column("words").to_pylist()], found.column("grade").to_numpy())


def grade_severity(documents: DataFrame, model: SeverityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the expected ``severity``, the ``grade`` (how many thresholds the text
    passes with a chance of one half or more) and ``toxic``, true for a grade above 0.

    A null or empty text has no words and the severity of a text without known words. Rows are
    judged each on its own; columns named like the results are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        chances = shared.value.chances(*word_hashes(texts))
        grades = (chances >= 0.5).sum(axis=1)
        return [pa.array(chances.sum(axis=1)), pa.array(grades), pa.array(grades > 0)]

    return with_text_columns(documents, text, SCORES, run, keep)


def remove_toxic(documents: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """The documents that the model does not call toxic, with their columns."""
    marked = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"), documents[text].alias("text"))
    return grade_severity(marked, model, keep=["document"]).where(~F.col("toxic")).select("document.*")
