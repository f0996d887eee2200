"""Score texts for toxicity with a linear classifier taught by weak supervision.

Words and word beginnings that labelled toxic documents favour become lexicon
voters; a few patterns, such as shouting, vote beside them, and so do the
annotators, whose labels may be wrong. A label model estimates how far each
voter can be trusted and how much voters repeat each other, and its posterior
labels train a logistic classifier over the same signs. Scoring a document needs
only that classifier: one table lookup per word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.label_model import fit_label_model
from wardline.llm.texts import per_text

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 6)
PATTERNS = {
    "<shouting>": re.compile(r"(?:\b[^\W\d_a-z]{3,}\b\W+){5}"),
    "<marks>": re.compile(r"[!?]{2,}"),
    "<masked>": re.compile(r"\b[^\W\d_]\*{2,}"),
}


def signs(text: str) -> set[str]:
    """What voters look at: whole words (ending in a blank), word beginnings and patterns."""
    words = set(WORD.findall(text.lower()))
    found = {word + " " for word in words}
    for size in BEGINNINGS:
        found.update(word[:size] for word in words if len(word) > size)
    found.update(name for name, pattern in PATTERNS.items() if pattern.search(text))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the signs that count, and the log odds of a text without any."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        weights = self.weights
        total = self.bias + sum(weights[sign] for sign in signs(text) if sign in weights)
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 10_000,
    voters: int = 300,
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 or 0; rows without a label are ignored.

    At most ``max_labelled`` labels are used, chosen by a hash of their id, so
    the fit stays small for any corpus. The ``voters`` signs that tell most are
    kept. Without labels of both classes no sign counts.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id", "toxic")
        .limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Bounded by max_labelled rows of two numbers, so it is sent to every worker.
    sample = texts.join(F.broadcast(chosen), "id").select(
        "toxic", per_text(lambda text: sorted(signs(text)), pa.list_(pa.string()), "array<string>")("text").alias("signs")
    ).checkpoint()
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    positive, negative = sizes.get(1, 0), sizes.get(0, 0)
    bias = float(np.log((positive + 0.5) / (negative + 0.5)))
    if not positive or not negative:
        return ToxicityModel({}, min(bias, -1.0))
    lexicon = _telling_signs(sample, positive, negative, voters)
    seen = sample.select(
        "toxic", F.array_intersect("signs", F.array(*map(F.lit, lexicon)).cast("array<string>")).alias("signs")
    ).collect()
    place = {sign: i for i, sign in enumerate(lexicon)}
    present = np.zeros((len(seen), len(lexicon)))
    for i, row in enumerate(seen):
        present[i, [place[sign] for sign in row["signs"]]] = 1
    annotated = np.array([row["toxic"] for row in seen])
    believed = _posterior_labels(present, annotated)
    weights, bias = _logistic(present, believed)
    return ToxicityModel(dict(zip(lexicon, weights.tolist(), strict=True)), bias)


def _telling_signs(sample: DataFrame, positive: int, negative: int, most: int) -> list[str]:
    """Signs that toxic documents favour, by the likelihood ratio of that difference."""

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0)

    counts = sample.select("toxic", F.explode("signs").alias("sign")).groupBy("sign").agg(
        F.sum("toxic").alias("hits"), F.count("*").alias("seen")
    )
    share = positive / (positive + negative)
    hits, misses = F.col("hits"), F.col("seen") - F.col("hits")
    ratio = part(hits, F.col("seen") * share) + part(misses, F.col("seen") * (1 - share))
    best = (
        counts.where((hits >= 3) & (hits / F.col("seen") > 2 * share / (1 + share)))
        .select("sign", ratio.alias("ratio"))
        .orderBy(F.desc("ratio"), "sign")
        .limit(most)
    )
    return [row["sign"] for row in best.collect()]


def _posterior_labels(present: np.ndarray, annotated: np.ndarray) -> np.ndarray:
    """Each document's probability of being toxic, by all voters and its annotators.

    The annotators are taken to be right in 97 of 100 cases; the accuracy of
    the others is estimated.
    """
    votes = np.column_stack([present, 2 * annotated - 1])
    annotators = np.arange(votes.shape[1]) == votes.shape[1] - 1
    prior = float(np.log(annotated.sum() / (1 - annotated).sum()))
    model = fit_label_model(
        votes, np.ones(len(votes)), np.where(annotators, 0.97, 0.7),
        correlated=True, rounds=25, prior=prior, trusted=annotators,
    )
    return model.posterior(votes)


def _logistic(present: np.ndarray, target: np.ndarray, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on soft labels, by Newton's method."""
    rows = np.column_stack([present, np.ones(len(present))])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - target) + penalty * weights
        curve = (rows * (guess * (1 - guess) + 1e-6)[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def toxicity_score(model: ToxicityModel, text_col: str = "text") -> Column:
    """Column function: probability that a text is toxic; null counts as empty."""
    return per_text(partial(ToxicityModel.score, model), pa.float64(), "double")(text_col)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """One row per input row: its id, ``score`` (0 to 1) and ``toxic``, true from ``threshold`` on.

    Null and empty texts get the score of a text without signs. Repeated rows
    stay repeated, an empty table gives no rows, and other columns are ignored.
    """
    return docs.select(F.col(id_col), toxicity_score(model, text_col).alias("score")).withColumn(
        "toxic", F.col("score") >= threshold
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(toxicity_score(model, text_col) < threshold)
