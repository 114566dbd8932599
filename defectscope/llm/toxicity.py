"""Toxicity of documents from their highest-scoring passages.

Labelled examples give each word a log-odds score between toxic and clean
texts, smoothed by a Dirichlet prior whose mean is the word's frequency in
all examples (Monroe et al., 2008).  So does each stem, the first few bytes of
a word, since insults are inflected; a word counts as its highest score.  Words
and stems that are significantly more frequent in toxic texts score their
log-odds, however small, and all others 0.  All scores are then shifted so that
clean texts have a negative mean.  A linear scan finds all maximal-scoring
segments of a text (Ruzzo and Tompa, 1999).

How high a segment may score by chance follows an extreme-value distribution
(Karlin and Altschul, 1990): a clean text of n words reaches the score s with
a probability of about 1 - exp(-n exp(-rate s)).  The evidence in a text is the
negative logarithm of that probability for its best segment, and a logistic
curve fitted to the examples turns evidence into a score from 0 to 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectscope.llm import text as texts
from defectscope.sinks.tables import ensure_checkpoint_dir

PRIOR_SHARE = 0.01  # weight of the prior, as a share of all examples
STEMS = (4, 5, 6)  # bytes
STRONG_ODDS = 3.0  # log-odds that hardly any word has by chance
# Standard errors by which strong and weaker log-odds must exceed 0. Copied texts count as separate examples, so a
# weaker word can seem significant by chance. Choose them on a part of the examples that the model isn't fitted to.
LEAST_Z, LEAST_WEAK_Z = 2.0, 7.0
CLEAN_MEAN = -0.3  # mean score of the words of clean texts
MOST_EXAMPLES = 20_000
CHANCE = 0.01  # a segment is significant if a clean text reaches its score less often
STEPS = 10  # of evidence, per unit, in the histogram that the curve is fitted to
TOP_EVIDENCE = 40.0


@dataclass(frozen=True)
class ToxicityModel:
    """Word hashes in order, their scores, the score of all other words, and the two calibrations."""

    terms: np.ndarray
    scores: np.ndarray
    other: float
    rate: float
    intercept: float = 0.0
    slope: float = 0.0

    def evidence(self, score: float, n_words: int) -> float:
        """-log of the chance that a clean text of as many words has a segment with this score."""
        expected = n_words * math.exp(-self.rate * score)
        if score <= 0 or expected > 30:
            return 0.0
        return min(TOP_EVIDENCE, -math.log(-math.expm1(-expected)) if expected > 1e-12 else -math.log(expected or 1e-300))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-self.intercept - self.slope * evidence))


def segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first word, last word, score)``.

    ``places`` are the words with a score of their own; words between them score
    ``other``, which is negative.  Each segment is compared with the nearest
    one that starts lower, found over links, so the scan takes linear time.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, nearest lower start
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        before = total + other * (place - last - 1)
        total, last = before + score, place
        if score <= 0:
            continue
        low, first = before, place
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= low:
                k = found[k][4]
            if k < 0 or found[k][1] >= total:
                break
            low, first = found[k][0], found[k][2]
            del found[k:]
        found.append((low, total, first, place, k))
    return [(first, end, high - low) for low, high, first, end, _ in found]


def bounded_examples(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_EXAMPLES) -> DataFrame:
    """``text`` and ``label`` of about ``most`` labelled documents at the most, chosen by a hash of their doc_id.

    Rows without label or doc_id are left out.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def _term_counts(examples: DataFrame) -> DataFrame:
    """In how many toxic and clean examples each term occurs; null stands for all examples and ``words`` counts theirs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            levels, first = texts.words_and_stems(batch.column("text"), texts.ALPHANUMERIC, STEMS)
            toxic = batch.column("label").to_numpy() > 0
            seen = [np.unique(np.concatenate([x[a:b] for x in levels])) for a, b in zip(first[:-1], first[1:], strict=True)]
            terms, kind = np.unique(np.concatenate(seen), return_inverse=True)
            by_toxic = np.repeat(toxic, [len(s) for s in seen])
            clean_words = int(np.diff(first)[~toxic].sum())
            yield pa.RecordBatch.from_arrays([
                pa.array([None, *terms.view(np.int64).tolist()], pa.int64()),
                pa.array(np.append(toxic.sum(), np.bincount(kind[by_toxic], minlength=len(terms)))),
                pa.array(np.append((~toxic).sum(), np.bincount(kind[~by_toxic], minlength=len(terms)))),
                pa.array(np.append(clean_words, np.zeros(len(terms), np.int64))),
            ], ["term", "toxic", "clean", "clean_words"])

    return examples.mapInArrow(count, "term long, toxic long, clean long, clean_words long").groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("toxic", "clean", "clean_words")))


def fit(examples: DataFrame) -> ToxicityModel:
    """A model from ``examples`` (``text``, ``label`` 1 for toxic and 0 for clean).

    A term counts once for each example it occurs in.  The significant terms
    and a histogram of fixed size reach the driver; :func:`bounded_examples`
    bounds the examples and thereby the terms.  Without examples of
    both labels no word counts as toxic and every text gets the same score.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    counts = _term_counts(examples).where("term is null or toxic > 0").checkpoint()  # no other term can score
    total = counts.where("term is null").first()
    toxic, clean, clean_words = (total.toxic, total.clean, total.clean_words) if total else (0, 0, 0)
    alpha = (F.col("toxic") + F.col("clean")) * PRIOR_SHARE

    def odds(count: str, examples_of_it: int) -> Column:
        part = F.col(count) + alpha
        return F.log(part / (examples_of_it + PRIOR_SHARE * (toxic + clean) - part + 1))

    z = F.col("delta") / F.sqrt(1 / (F.col("toxic") + alpha) + 1 / (F.col("clean") + alpha))
    top = (
        counts.where("term is not null").withColumn("delta", odds("toxic", toxic) - odds("clean", clean)).withColumn("z", z)
        .where(F.col("z") >= F.when(F.col("delta") >= STRONG_ODDS, LEAST_Z).otherwise(LEAST_WEAK_Z))
        .select("term", "delta", "toxic", "clean").collect() if toxic and clean else []
    )
    terms = np.array([r.term for r in top], np.int64).view(np.uint64)
    order = np.argsort(terms)
    scores = np.array([r.delta for r in top], float)
    in_toxic, in_clean = (np.array([r[c] for r in top], float) for c in ("toxic", "clean"))
    # How likely a word of a clean text is each term; half a chance hit is spread over all terms beside those seen.
    chances = (in_clean + 0.5 * in_toxic / max(1, in_toxic.sum())) / (clean_words + 1)
    other = CLEAN_MEAN - float((chances * scores).sum())
    scores = scores + other
    rate = _rate(np.append(chances, max(0.01, 1 - chances.sum())), np.append(scores, other)) if top else 1.0
    model = ToxicityModel(terms[order], scores[order], other, rate)
    step = F.round(text_toxicity(F.col("text"), model)["evidence"] * STEPS).cast("int")
    seen = examples.groupBy(step.alias("step")).agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect()
    intercept, slope = _logistic(np.array([(r.step / STEPS, r.toxic, r.n) for r in seen], float).reshape(-1, 3))
    return ToxicityModel(model.terms, model.scores, other, rate, intercept, slope)


def _rate(chances: np.ndarray, scores: np.ndarray) -> float:
    """The positive solution of sum(chance * exp(rate * score)) = 1, or a small rate if the mean score isn't negative."""
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        with np.errstate(over="ignore"):
            low, high = (middle, high) if (chances * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return low


def _logistic(seen: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the logistic curve through ``(evidence, toxic, n)``, with a weak pull to 0."""
    x = np.stack([np.ones(len(seen)), seen[:, 0]], axis=1)
    pull = np.diag([0.01, 0.01])
    fitted = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        slope = x.T @ (seen[:, 1] - seen[:, 2] * p) - pull @ fitted
        change = np.linalg.solve((x * (seen[:, 2] * p * (1 - p))[:, None]).T @ x + pull, slope)
        fitted = fitted + np.clip(change, -2, 2)
    return float(fitted[0]), float(max(0.0, fitted[1]))


RESULT = "score double, evidence double, passages array<struct<first:int,last:int,score:double>>"


def text_toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct for each text: ``score`` (0 to 1), ``evidence`` and the significant ``passages``, by word places.

    Words are runs of digits, ASCII letters and non-ASCII characters.  Null,
    empty and wordless texts have no evidence and no passages.
    """

    def rate(column: pa.Array) -> pa.Array:
        out = []
        for batch in texts.chunks(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
            levels, first = texts.words_and_stems(batch.column("text"), texts.ALPHANUMERIC, STEMS)
            highest = np.full(first[-1], -np.inf)
            for hashes in levels if len(model.terms) else []:
                at = np.minimum(np.searchsorted(model.terms, hashes), len(model.terms) - 1)
                np.maximum(highest, np.where(model.terms[at] == hashes, model.scores[at], -np.inf), out=highest)
            hits = np.flatnonzero(highest > -np.inf)
            bounds = np.searchsorted(hits, first)
            scores = highest[hits].tolist()
            for i, n in enumerate(np.diff(first).tolist()):
                a, b = bounds[i], bounds[i + 1]
                found = segments((hits[a:b] - first[i]).tolist(), scores[a:b], model.other)
                best = model.evidence(max((s for _, _, s in found), default=0.0), n)
                clear = [{"first": f, "last": e, "score": s} for f, e, s in found if model.evidence(s, n) >= -math.log(CHANCE)]
                out.append({"score": model.probability(best), "evidence": best, "passages": clear})
        return pa.array(out, pa.struct([
            ("score", pa.float64()), ("evidence", pa.float64()),
            ("passages", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))),
        ]))

    rate.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(rate, RESULT)(text)


def clean_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the model doesn't hold for toxic (a score under 0.5).

    Each row is judged by its text alone, so repeated rows stay or go together.
    Null and empty texts hold no evidence, so they stay unless most examples are toxic.
    """
    return docs.where(text_toxicity(docs["text"], model)["score"] < 0.5)
