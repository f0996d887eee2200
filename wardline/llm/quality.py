"""Keep documents that are probably good text, by weak supervision.

Simple rules each vote for or against a document, or abstain where their sign
is unclear. A label model learns from all documents how far each rule can be
trusted, and a document is kept if its posterior probability of being good
reaches a threshold. One odd sign therefore doesn't reject a document that the
other rules find sound.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.label_model import LabelModel, fit_label_model
from wardline.llm.texts import per_text, unused_name

BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
SIGNALS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_marks",
)


def measure(text: str) -> dict[str, int]:
    """Count the signals of one text; words are separated by ASCII white space only."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(raw) - len(raw.translate(None, BLANKS))),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _repeated(words),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_upper": sum(map(bytes.isupper, words)),
        "n_marks": len(raw) - len(raw.translate(None, b"!?")),
    }


def _repeated(words: list[bytes]) -> int:
    """Words inside a run of three words that the text holds at least twice."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    found = Counter(runs)
    inside = bytearray(len(words))
    for i, run in enumerate(runs):
        if found[run] > 1:
            inside[i : i + 3] = b"\1\1\1"
    return sum(inside)


text_signals = per_text(
    measure,
    pa.struct([(name, pa.int64()) for name in SIGNALS]),
    "struct<" + ",".join(f"{name}:bigint" for name in SIGNALS) + ">",
)


def rule_votes(signals: str) -> list[Column]:
    """Each rule's vote on a struct column of signals: 1 good, -1 bad, 0 abstains.

    Most rules know one defect and say nothing about documents without it; the
    last two also vote for plain prose.
    """
    s = {name: F.col(signals)[name] for name in SIGNALS}
    words, lines = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["n_lines"], F.lit(1))
    symbols, marks, upper = (s[name] / words for name in ("n_symbols", "n_marks", "n_upper"))
    repeated = s["n_repeat_words"] / words

    def against(defect: Column) -> Column:
        return F.when(defect, -1).otherwise(0)

    return [
        against(symbols >= 0.3),
        against(marks >= 0.3),
        against(upper >= 0.4),
        against(s["n_dup_lines"] / lines >= 0.3),
        against(~(s["word_chars"] / words).between(2, 15)),
        F.when(repeated >= 0.4, -1).when((repeated <= 0.2) & (symbols < 0.1), 1).otherwise(0),
        F.when((symbols < 0.1) & (marks < 0.1) & (upper < 0.2), 1).otherwise(0),
    ]


def fit_rules(signals: DataFrame, column: str = "signals") -> LabelModel:
    """Estimate the rules' accuracies from all rows.

    Only the distinct vote patterns reach the driver: at most 3 to the power of
    the number of rules, whatever the number of documents.
    """
    patterns = signals.groupBy(F.array(*rule_votes(column)).alias("votes")).count().collect()
    votes = np.array([row["votes"] for row in patterns]).reshape(-1, len(rule_votes(column)))
    return fit_label_model(votes, np.array([row["count"] for row in patterns]))


def quality_score(model: LabelModel, column: str = "signals") -> Column:
    """Posterior probability that a document is good, from its struct of signals."""
    evidence = F.lit(0.0)
    for vote, weight in zip(rule_votes(column), model.evidence.tolist(), strict=True):
        evidence = evidence + vote * weight
    return 1 / (1 + F.exp(-evidence))


def base_failed(column: str = "signals") -> Column:
    """Documents under 50 words, or with over half of their words in repeated runs."""
    s = F.col(column)
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """One row per input row: its id, ``signals``, ``quality`` (0 to 1) and ``kept``.

    Texts are read once; their signals, a few numbers per document, are
    materialised for the fit and the verdict. A null text counts as empty, and
    an empty one is not kept. Repeated rows are judged alike, each in its own
    row. An empty table gives no rows. Other columns are ignored.
    """
    measured = docs.select(F.col(id_col), text_signals(text_col).alias("signals")).checkpoint()
    model = fit_rules(measured)
    return measured.withColumn("quality", quality_score(model)).withColumn(
        "kept", ~base_failed() & (F.col("quality") >= threshold)
    )


def keep_good(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents worth keeping, with all their columns.

    Signals are measured twice, for the fit and for the filter: that costs less
    than moving or storing whole texts between the two.
    """
    model = fit_rules(docs.select(text_signals(text_col).alias("signals")))
    signals = unused_name(docs, "_signals")
    return (
        docs.withColumn(signals, text_signals(text_col))
        .where(~base_failed(signals) & (quality_score(model, signals) >= threshold))
        .drop(signals)
    )
