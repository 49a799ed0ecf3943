"""Toxicity scores by weak supervision.

Voters are words and word beginnings (a lexicon that also matches inflected
forms), found where they are much commoner in labelled toxic texts than in
others. Single voters and labels err, so a generative label model estimates
each voter's accuracy from how the voters agree, counts voters that always
vote together only once, and gives every training text a posterior label. A
linear classifier learns from those posteriors and scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

# Labelled texts that the model is trained on, at most, chosen by a hash of their id.
MAX_TRAINING = 20_000
MAX_VOTERS = 1_000
ROWS_OUT = 50_000
# Terms of toxic texts that are looked up in the other texts, the commonest ones.
MAX_CANDIDATES = 50_000
MIN_TOXIC_TEXTS = 3
# How many times commoner than chance a voter must be in toxic texts.
MIN_LIFT = 12.0
STEM_CHARS = (4, 5, 6)
THRESHOLD = 0.3
# Evidence against a text for which no voter fires, in natural log units.
NO_VOTE = 2.0
HELD_OUT = 2

_WORD = re.compile(r"[^\W\d_]+")


def voter_terms(text: str) -> set[str]:
    """Distinct words of a text and, marked with ``*``, their beginnings."""
    words = set(_WORD.findall(text.lower()))
    terms = set(words)
    for size in STEM_CHARS:
        terms.update([w[:size] + "*" for w in words if len(w) > size])
    return terms


def _counted(terms_of: Callable[[str], Iterable[str]]) -> Callable:
    """Count in how many texts of a task each term occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch.text:
                found.update(terms_of(text))
        rows = list(found.items())
        for start in range(0, len(rows), ROWS_OUT):
            yield pd.DataFrame(rows[start:start + ROWS_OUT], columns=["term", "n"])

    return count


@dataclass
class ToxicityModel:
    """Weights of the linear classifier by term."""

    weights: dict[str, float]
    intercept: float

    def __post_init__(self) -> None:
        self._words = {t for t in self.weights if not t.endswith("*")}
        self._stems = {n: {t[:-1] for t in self.weights if t.endswith("*") and len(t) == n + 1}
                       for n in STEM_CHARS}

    def hits(self, text: str) -> list[str]:
        """The terms of the model that a text holds."""
        words = set(_WORD.findall(text.lower()))
        found = list(words & self._words)
        for size, stems in self._stems.items():
            if stems:
                found += [s + "*" for s in {w[:size] for w in words if len(w) > size} & stems]
        return found

    def score(self, text: str) -> float:
        margin = self.intercept + sum(map(self.weights.__getitem__, self.hits(text)))
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def posterior_labels(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic, from the votes of all voters.

    A voter fires or abstains; abstaining tells nothing unless all do. Expectation maximization starts from the
    labels; each voter's evidence is divided by the number of voters it is
    correlated with, so that forms of one word do not count as many witnesses.
    """
    if not votes.shape[1]:
        return np.full(len(votes), labels.mean())
    # Within toxic texts: across all texts, voters also agree because both are right.
    toxic = votes[labels]
    centred = toxic - toxic.mean(axis=0)
    scale = np.maximum(np.sqrt((centred ** 2).sum(axis=0)), 1e-6)
    correlation = (centred.T @ centred) / np.outer(scale, scale)
    together = np.maximum(1, np.where(correlation > 0.5, correlation, 0).sum(axis=0))
    posterior = labels.astype(float)
    for _ in range(25):
        prior = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        on = (posterior @ votes + 0.5 * prior) / (posterior.sum() + prior)
        off = ((1 - posterior) @ votes + 0.05) / ((1 - posterior).sum() + 1)
        fires = (np.log(on) - np.log(off)) / together
        margin = np.log(prior / (1 - prior)) + votes @ fires - NO_VOTE * (votes.sum(axis=1) == 0)
        updated = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        if np.abs(updated - posterior).max() < 1e-4:
            return updated
        posterior = updated
    return posterior


def _fit_linear(votes: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge penalty, by accelerated gradient."""
    x = np.column_stack([votes, np.ones(len(votes))])
    ridge = np.append(np.full(votes.shape[1], 0.1), 0.0)
    step = 4 / (np.linalg.norm(x, 2) ** 2 + 4)
    w = ahead = np.zeros(x.shape[1])
    for k in range(1500):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50)))
        new = ahead - step * (x.T @ (p - target) + ridge * ahead)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on labelled documents (``doc_id, toxic``); a bounded number is used."""
    chosen = (labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_other = counts.get(True, 0), counts.get(False, 0)

    def texts_with(terms_of: Callable, toxic: bool) -> DataFrame:
        return rows.where(F.col("toxic") == toxic).select("text").mapInPandas(
            _counted(terms_of), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))

    in_toxic = dict(texts_with(voter_terms, True).where(F.col("n") >= MIN_TOXIC_TEXTS)
                    .orderBy(F.desc("n"), "term").limit(MAX_CANDIDATES).collect())
    candidates = ToxicityModel(dict.fromkeys(in_toxic, 0.0), 0.0)
    in_other = dict(texts_with(candidates.hits, False).collect())
    lift = {t: n / n_toxic / ((in_other.get(t, 0) + 3) / (n_other + 3)) for t, n in in_toxic.items()}
    terms = sorted((t for t in in_toxic if lift[t] >= MIN_LIFT),
                   key=lambda t: (-in_toxic[t] * np.log(lift[t]), t))[:MAX_VOTERS]
    lexicon = ToxicityModel(dict.fromkeys(terms, 0.0), 0.0)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"hits": [lexicon.hits(t) for t in batch.text], "toxic": batch.toxic})

    # At most MAX_TRAINING rows, each with the few voters that its text holds.
    cast = rows.mapInPandas(vote, "hits array<string>, toxic boolean").toPandas()
    at = {t: k for k, t in enumerate(terms)}
    votes = np.zeros((len(cast), len(terms)), np.float32)
    for k, hits in enumerate(cast.hits):
        votes[k, [at[t] for t in hits]] = 1
    target = posterior_labels(votes, cast.toxic.to_numpy(bool)) if len(cast) else np.zeros(0)
    if not len(cast):
        return ToxicityModel({}, -5.0)
    weights, intercept = _fit_linear(votes, target)
    return ToxicityModel(dict(zip(terms, weights.tolist(), strict=True)), intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: ``doc_id, score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    Null text counts as empty; an empty text gets the score of a text without
    any term of the model. Other columns are ignored.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([model.score(t) for t in batch.text], float)
            yield pd.DataFrame({
                "doc_id": batch.doc_id, "score": scores, "predicted": (scores >= THRESHOLD).astype(np.int32)})

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInPandas(score, "doc_id long, score double, predicted int")


def held_out() -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the documents table, trained on three quarters of its labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
