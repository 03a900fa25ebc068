"""Toxicity scores by weak supervision.

Many weak voters look at a text: a stated lexicon of insults and threats, and
patterns found in the labelled rows, which are word beginnings that toxic texts use,
often in several words, and clean ones don't (insults take many endings). A generative label model reads
only how the voters agree: expectation maximisation estimates each voter's rates
on toxic and clean texts, and voters that agree beyond what the classes explain
share their weight. Its posterior labels train a linear classifier, which scores
every text.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import text_slices

#: Insults and threats in common use, as whole words.
LEXICON = (
    "arsehole asshole bastard bitch clown coward creep disgusting dumb dumbass fool freak garbage "
    "idiot idiotic imbecile jerk kill liar loser losers moron moronic morons pathetic pig retard "
    "scum scumbag shit slut stupid trash ugly vermin whore worthless"
).split()
BEGINNINGS = range(4, 9)
#: Different words with one beginning that a pattern may ask for, at most.
MOST_WORDS = 3
WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the voters' features; small enough to travel with each task.

    ``patterns`` maps a word beginning to the voters that fire when the text has
    one, two or three different words with it.
    """

    words: dict
    patterns: dict
    weights: np.ndarray
    bias: float

    def votes(self, text: str) -> list:
        """The voters that fire on a text."""
        distinct = set(WORDS.findall(text.lower()))
        fired = [self.words[w] for w in distinct & self.words.keys()]
        found = Counter(w[:n] for w in distinct for n in BEGINNINGS if w[:n] in self.patterns and len(w) >= n)
        for beginning, uses in found.items():
            fired += [voter for least, voter in self.patterns[beginning] if uses >= least]
        return fired

    def score(self, text: str) -> float:
        fired = self.votes(text)
        total = self.bias + self.weights[fired].sum() + self.weights[-1] * np.log1p(len(fired))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def find_patterns(labelled: DataFrame, most: int, least_texts: int = 5, purity: int = 8) -> list:
    """(word beginning, least number of different words with it) pairs that mark toxic texts.

    A pattern holds in ``least_texts`` toxic texts or more, and in ``purity`` toxic
    ones for each clean one; the best attested come first.
    """
    @F.pandas_udf("array<string>")
    def candidates(text: pd.Series) -> pd.Series:
        def of(value):
            words = set(WORDS.findall(value.lower()))
            found = Counter(w[:n] for w in words for n in BEGINNINGS if len(w) >= n)
            return [f"{least}{p}" for p, uses in found.items() for least in range(1, min(uses, MOST_WORDS) + 1)]
        return text.map(of)

    counts = (labelled.select("toxic", F.explode(candidates("text")).alias("pattern")).groupBy("pattern")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    best = (counts.where((F.col("toxic") >= least_texts) & (F.col("clean") * purity <= F.col("toxic")))
            .orderBy(F.desc(F.col("toxic") - F.col("clean")), "pattern").limit(most))
    return [(r.pattern[1:], int(r.pattern[0])) for r in best.select("pattern").collect()]


def label_model(votes: np.ndarray, prior: float, steps: int = 50, counts: np.ndarray = None) -> np.ndarray:
    """Posterior probability that each row is positive, from the 0/1 vote matrix alone.

    A silent voter abstains (insults of one language say nothing about texts in
    another); only the silence of all voters is evidence, given by one more voter.
    Voters are independent given the class except where they correlate: the
    agreement left after the class is accounted for divides a voter's weight
    among those it goes along with. ``prior`` starts the share of positive rows.
    ``counts`` tells how many rows each one stands for, where equal rows are given once.
    """
    quiet = votes.sum(axis=1) == 0
    votes = np.hstack([votes, quiet[:, None]])
    counts = np.ones(len(votes)) if counts is None else counts
    together = (votes.T * counts) @ votes
    posterior = np.where(quiet, prior / 10, 0.9)
    for _ in range(steps):
        classes = np.stack([posterior, 1 - posterior])
        held = classes * counts
        mass = held.sum(axis=1)
        # Smoothed with one pseudo-row; a voter is never taken to speak against its own side.
        rates = (held @ votes + np.array([[0.05], [0.01]])) / (mass[:, None] + 1)
        rates[1, :-1] = np.minimum(rates[1, :-1], rates[0, :-1])
        # Products of what is left of the votes without their expected values, which are classes.T @ rates.
        explained = (held @ votes).T @ rates
        left = together - explained - explained.T + rates.T @ (held @ classes.T) @ rates
        spread = np.sqrt(np.maximum(np.diag(left), 0)) + 1e-9
        correlation = np.clip(left / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, (correlation ** 2).sum(axis=0))
        share = np.clip(mass[0] / counts.sum(), 1e-3, 0.5)
        odds = np.log(share / (1 - share)) + votes @ (weight * np.log(rates[0] / rates[1]))
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-6:
            break
        posterior = updated
    return posterior


def linear_classifier(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> tuple:
    """(weights, bias) of a logistic regression on soft labels, both classes weighing the same.

    ``counts`` tells how many rows each one stands for.
    """
    positive = max((counts * labels).sum(), 1e-9)
    sizes = counts * np.where(labels > 0.5, 0.5 / positive, 0.5 / max(counts.sum() - positive, 1e-9))
    inputs = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (sizes * (guess - labels)) + penalty * np.append(weights[:-1], 0)
        curve = (inputs * (sizes * np.maximum(guess * (1 - guess), 1e-4))[:, None]).T @ inputs
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", sample_rows: int = 12_000, most_patterns: int = 300) -> ToxicityModel:
    """Fits the voters, the label model and the classifier.

    The fit uses at most ``sample_rows`` labels, chosen by a hash of the id, and the
    ``most_patterns`` patterns that the labels attest best; both bound its cost. The labels
    are chosen before any text is read and so few that they are sent to every
    task: no text is moved, and only votes reach the driver. Rows without an id,
    a text or a label are left out. Without any label the stated lexicon decides.
    """
    chosen = (labels.select(F.col(id_column).alias("labelled"), F.col(label_column).cast("long").alias("toxic"))
              .dropna().orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))
    sample = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
              .join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("text", "toxic"))
    words = {word: i for i, word in enumerate(LEXICON)}
    patterns, voters = defaultdict(list), len(words)
    for beginning, least in find_patterns(sample, most_patterns):
        patterns[beginning].append((least, voters))
        voters += 1
    patterns = dict(patterns)
    blank = ToxicityModel(words, patterns, np.zeros(voters + 1), 0.0)

    @F.pandas_udf("array<int>")
    def votes(text: pd.Series) -> pd.Series:
        return text.map(blank.votes)

    # Most texts fire few voters or none, so the driver gets each set of voters once.
    fired = (sample.select("toxic", F.array_sort(votes("text")).alias("votes")).groupBy("votes")
             .agg(F.count(F.lit(1)).alias("texts"), F.sum("toxic").alias("toxic")).orderBy("votes").collect())
    counts = np.array([row.texts for row in fired] + [1] * (voters + 1), dtype=float)
    matrix = np.zeros((len(counts), voters))
    for i, row in enumerate(fired):
        matrix[i, row.votes] = 1
    # One made-up row for each voter alone, and a silent one, so that rare voters keep a weight.
    matrix[len(fired):len(fired) + voters] = np.eye(voters)
    prior = sum(row.toxic for row in fired) / sum(row.texts for row in fired) if fired else 0.1
    posterior = label_model(matrix, max(prior, 0.01), counts=counts)
    features = np.hstack([matrix, np.log1p(matrix.sum(axis=1))[:, None]])
    return ToxicityModel(words, patterns, *linear_classifier(features, posterior, counts))


def score(documents: DataFrame, model: ToxicityModel, text_column: str = "text",
          score_column: str = "score") -> DataFrame:
    """Adds each whole text's score from 0 to 1; NULL and empty texts get the lowest.

    Rows are neither moved nor merged. A column called ``score_column`` is replaced.
    """
    @F.arrow_udf("double")
    def scores(text: pa.Array) -> pa.Array:
        return pa.array([model.score(value or "") for texts in text_slices(text) for value in texts], pa.float64())

    return documents.withColumn(score_column, scores(F.col(text_column)))
