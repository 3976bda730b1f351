"""Quality rules whose thresholds limit how many good documents they reject.

Each rule compares one measure of a text with a cutoff. Cutoffs come from
documents labelled good or bad: they are tightened step by step, all rules in
turn, while an exact binomial test shows that the rules together reject less
than the allowed share of good documents. The steps follow from the bad
documents alone and end at the first failed test, so they need no correction.
Every stratum (a language, say) has its own cutoffs, and the tests are corrected
for the number of strata, so all the limits hold together with the stated
confidence. With four strata, about 90 good documents are enough for cutoffs
that reject none of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.frames import stored, whole_row

WINDOW = 8

#: Rules by name: the measure, and its cutoffs from the laxest to the strictest.
RULES = {
    "symbols_per_word": (lambda m: m.n_symbols / m.n_words, (1.0, 0.5, 0.2, 0.1, 0.05)),
    "capital_share": (lambda m: m.n_capitals / m.word_chars, (0.7, 0.5, 0.3, 0.2, 0.1)),
    "duplicate_lines": (lambda m: m.n_dup_lines / m.n_lines, (0.8, 0.6, 0.5, 0.4, 0.3)),
    "repeated_words": (lambda m: m.n_repeat_words / m.n_words, (0.3, 0.2, 0.15, 0.1, 0.05)),
    "same_word_runs": (lambda m: m.n_same_words / m.n_words, (0.5, 0.3, 0.2, 0.1, 0.05)),
}

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_same_words",
)


@dataclass(frozen=True)
class RiskLimit:
    """All rules together reject at most ``share`` of a stratum's good documents.

    This holds for all strata at once with probability ``confidence``, if the
    labelled documents are drawn like the others.
    """

    share: float = 0.05
    confidence: float = 0.95


_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FACTORS = np.random.default_rng(8).integers(1, 1 << 62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_measures(text: Column) -> Column:
    """Struct of the counts in ``MEASURES`` over a whole text (NULL: all 0).

    ``n_repeat_words`` counts the words that lie in an 8-word window found
    twice or more in the text; ``n_same_words`` those equal to the word before.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        columns = zip(*[_measure(text.as_py() or b"") for text in texts])
        arrays = [pa.array(column, pa.int64()) for column in columns] or [pa.array([], pa.int64())] * len(MEASURES)
        return pa.StructArray.from_arrays(arrays, names=list(MEASURES))

    return measure(text.cast("binary"))


def _code_points(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return (
        len(words),
        _code_points(b"".join(words)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated(hashes),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
        int(np.count_nonzero(hashes[1:] == hashes[:-1])),
    )


def _repeated(hashes: np.ndarray) -> int:
    """Words inside windows that occur twice or more, given the words' hashes."""
    count = len(hashes) - WINDOW + 1
    if count < 2:
        return 0
    windows = sum(hashes[i : i + count] * factor for i, factor in enumerate(_FACTORS))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    twice = np.zeros(count, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges[:count] += twice
    edges[WINDOW : WINDOW + count] -= twice
    return int(np.count_nonzero(edges.cumsum()))


def base_failed() -> Column:
    """Fixed rules: fewer than 20 words, or over 30 % of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _values() -> dict[str, Column]:
    measures = type("Measures", (), {name: F.col(name).cast("double") for name in MEASURES})
    return {
        name: F.when(F.col("n_words") > 0, value(measures)).otherwise(0.0) for name, (value, _) in RULES.items()
    }


def binomial_at_most(hits: int, trials: int, share: float) -> float:
    """Exact probability of at most ``hits`` in ``trials`` of probability ``share``."""
    if hits >= trials:
        return 1.0
    logs = np.arange(hits + 1)
    logs = (
        math.lgamma(trials + 1)
        - np.array([math.lgamma(k + 1) + math.lgamma(trials - k + 1) for k in range(hits + 1)])
        + logs * math.log(share)
        + (trials - logs) * math.log1p(-share)
    )
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum()))


def safe_cutoffs(measured: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()) -> DataFrame:
    """One row per stratum: ``stratum`` and a cutoff (or NULL) for each rule.

    ``measured`` has ``doc_id``, ``stratum`` and the measures; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad; NULL is no label). Of the safe
    steps, the one that rejects most bad documents less good ones is taken, the
    laxest if several do. A stratum without a safe or useful step, for lack of
    labels say, gets NULL for every rule and rejects nothing.
    """
    values = _values()
    # How many cutoffs of a rule a document passes: the first ones are the laxest.
    passed = [
        sum((values[name] <= cutoff).cast("int") for cutoff in cutoffs).alias(name)
        for name, (_, cutoffs) in RULES.items()
    ]
    labelled = measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").where(
        ~base_failed()
    )
    # At most 6 ** 5 combinations for each stratum, however many labels there are.
    counts = stored(
        labelled.select("stratum", "quality", *passed).groupBy("stratum", "quality", *RULES).agg(F.count("*").alias("docs")),
        "cutoff-counts",
    )
    chance = (1 - limit.confidence) / max(counts.select("stratum").distinct().count(), 1)
    cutoffs = {name: cutoffs for name, (_, cutoffs) in RULES.items()}

    def choose(counts: pd.DataFrame) -> pd.DataFrame:
        chosen = {"stratum": counts["stratum"].iloc[0]}
        for name, step in _safe_step(counts, cutoffs, limit.share, chance).items():
            chosen[name] = np.nan if step is None else cutoffs[name][step]
        return pd.DataFrame([chosen])

    schema = "stratum string, " + ", ".join(f"{name} double" for name in RULES)
    return stored(counts.groupBy("stratum").applyInPandas(choose, schema), "cutoffs")


def _safe_step(
    counts: pd.DataFrame, cutoffs: dict[str, tuple[float, ...]], share: float, chance: float
) -> dict[str, int | None]:
    """The position of each rule's cutoff (None: no cutoff) after the best safe step.

    ``counts`` has one row per ``quality`` and combination of cutoffs passed,
    with its ``docs``. A step tightens one rule by one cutoff. Steps that reject
    no further bad document are left out.
    """
    docs, good = counts["docs"].to_numpy(), counts["quality"].to_numpy() == 1
    trials = int(docs[good].sum())
    rejected = np.zeros(len(counts), bool)
    step: dict[str, int | None] = dict.fromkeys(cutoffs)
    best, gain = dict(step), 0
    for position in range(max(map(len, cutoffs.values()))):
        for name in cutoffs:
            if position >= len(cutoffs[name]):
                continue
            tighter = rejected | (counts[name].to_numpy() <= position)
            if not (tighter & ~rejected & ~good).any():
                continue
            rejected, step[name] = tighter, position
            lost, caught = int(docs[rejected & good].sum()), int(docs[rejected & ~good].sum())
            if binomial_at_most(lost, trials, share) > chance:
                return best
            if caught - lost > gain:
                best, gain = dict(step), caught - lost
    return best


def _with_verdict(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    cutoffs = cutoffs.select(
        F.col("stratum").alias("cutoff_stratum"), *[F.col(name).alias(f"most_{name}") for name in RULES]
    )
    rejected = [F.coalesce(value > F.col(f"most_{name}"), F.lit(False)) for name, value in _values().items()]
    return (
        measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("cutoff_stratum")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.greatest("base_failed", *rejected))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed``, ``kept``.

    Strata are languages; a NULL language is one of its own. A NULL or empty
    text has no words and fails. Repeated rows are judged alike, and an empty
    table of labels leaves the fixed rules alone in force.
    """
    measured = stored(_measured(docs), "text-measures")
    return _with_verdict(measured, safe_cutoffs(measured, labels, limit)).select(
        "doc_id", *MEASURES, "base_failed", "kept"
    )


def _measured(docs: DataFrame, *kept: Column) -> DataFrame:
    measured = docs.select(
        "doc_id", F.col("lang").alias("stratum"), *kept, text_measures(F.col("text")).alias("measures")
    )
    return measured.select("*", "measures.*").drop("measures")


def keep_good_documents(docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns.

    Texts are measured twice, first to set the cutoffs: that takes less than
    carrying every text through a shuffle.
    """
    measured = stored(_measured(docs), "text-measures")
    cutoffs = safe_cutoffs(measured, labels, limit)
    return _with_verdict(_measured(docs, whole_row(docs)), cutoffs).where("kept").select("row.*")
