"""Toxicity of documents by a weighted pattern grammar over clauses.

Small transducers read the words of a clause as symbols (insult, threat, target, negation,
reported speech) and multiply the weight of what they recognise. Insults are word beginnings
learned from labelled documents; the other symbols are given lists.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"[^\W\d_]+")

# English, German, French and Spanish words of each symbol.
INSULTS = "idiot moron stupid scum loser dumm trottel crétin imbécile estúpido imbécil".split()
THREATS = "kill hurt destroy beat töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your he she they du dich ihr sie tu toi vous tú usted ustedes ellos".split()
NEGATIONS = "not no never nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called wrote quoted sagte nannte schrieb dit appelé écrit dijo llamó escribió".split()

SHORTEST_STEM, LONGEST_STEM = 3, 8
FEWEST_DOCUMENTS = 3


@dataclass(frozen=True)
class Transducer:
    """Moves between states on symbols and gives the factor of an insult or threat met there.

    A state that isn't named for a symbol stays as it is; ``fades`` names the state that follows
    after any other word.
    """

    moves: dict[tuple[int, str], int]
    factors: dict[int, float]
    fades: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> int:
        return self.moves.get((state, symbol), self.fades.get(state, state))


NEGATION = Transducer({(s, "negation"): 3 for s in range(4)}, {1: 0.4, 2: 0.4, 3: 0.4}, {3: 2, 2: 1, 1: 0})
REPORTED = Transducer({(0, "report"): 1}, {1: 0.5})
TARGETED = Transducer({(0, "target"): 1}, {1: 1.5})
COMPOSED = (NEGATION, REPORTED, TARGETED)


@dataclass
class ToxicityModel:
    """Weights of insulting word beginnings, and the logistic curve from weights to a score."""

    stems: dict[str, float]
    curve: tuple[float, ...] = (-4.0, 3.0, 1.0)

    def __post_init__(self):
        self.fixed = {w: (s, 1.0) for s, words in (
            ("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)
        ) for w in words}
        self.known: dict[str, tuple[str, float] | None] = {}

    def symbol(self, word: str) -> tuple[str, float] | None:
        """The symbol and weight of a lower-case word; None for most words."""
        if word in self.known:
            return self.known[word]
        weight = max((self.stems.get(word[:n], 0.0) for n in range(SHORTEST_STEM, LONGEST_STEM + 1)), default=0.0)
        found = ("insult", weight) if weight else self.fixed.get(word)
        if len(self.known) < 500_000:
            self.known[word] = found
        return found

    def clause_weight(self, words: list[str]) -> float:
        """Run the composed transducers over a clause and add what insults and threats weigh."""
        states = [0] * len(COMPOSED)
        total = 0.0
        for word in words:
            symbol, weight = self.symbol(word) or ("other", 0.0)
            if symbol in ("insult", "threat"):
                for state, part in zip(states, COMPOSED):
                    weight *= part.factors.get(state, 1.0)
                total += weight * (0.5 if symbol == "threat" else 1.0)
            states = [part.step(state, symbol) for state, part in zip(states, COMPOSED)]
        return total

    def clause_weights(self, text: str) -> tuple[float, float]:
        """The heaviest clause of a text, and the logarithm of all clauses' weight."""
        heaviest = total = 0.0
        for clause in CLAUSE.finditer(text):
            words = WORD.findall(clause[0].lower())
            if any(x and x[0] in ("insult", "threat") for x in map(self.symbol, words)):
                weight = self.clause_weight(words)
                heaviest, total = max(heaviest, weight), total + weight
        return heaviest, math.log1p(total)

    def score(self, text: str | None) -> float:
        bias, *slopes = self.curve
        value = bias + sum(a * b for a, b in zip(slopes, self.clause_weights(text or "")))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def stems_of(text: str) -> set[str]:
    """Word beginnings of SHORTEST_STEM to LONGEST_STEM letters."""
    words = {w for w in WORD.findall(text.lower()) if len(w) >= SHORTEST_STEM}
    return {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)}


def learn_stems(rows: DataFrame, most: int) -> dict[str, float]:
    """Word beginnings that mark toxic documents; at most ``most`` of them reach the driver."""
    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return dict.fromkeys(INSULTS, 1.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                seen[label].update(stems_of(text))
        stems = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in seen)],
            ["stem", "clean", "toxic"])

    least = max(FEWEST_DOCUMENTS, toxic // 100)
    counted = (
        rows.dropDuplicates(["text"]).mapInArrow(count, "stem string, clean long, toxic long")
        .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("odds", F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean))
        .where((F.col("toxic") >= least) & (F.col("odds") > math.log(20)))
        .orderBy(F.desc("odds"), "stem").limit(most).collect()
    )
    return {r.stem: min(2.0, r.odds / 5) for r in counted} or dict.fromkeys(INSULTS, 1.0)


def fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small penalty."""
    inputs = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(inputs.shape[1])
    penalty = np.diag([1e-3] + [1e-1] * features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - penalty @ weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        weights = weights + np.linalg.solve(curve, slope)
    return tuple(weights.tolist())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_stems: int = 5_000
) -> ToxicityModel:
    """Learn from about ``most_rows`` labelled documents (doc_id, toxic), picked by hash.

    Labels that are null, neither 0 nor 1 or without a document are passed over. Without labels
    of both kinds the given insults and curve are used.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int"))
    share = min(1.0, most_rows / max(1, labels.count()))
    picked = F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 50)) < int(share * (1 << 50))
    texts = docs.where("text is not null").select("doc_id", "text")
    rows = texts.join(F.broadcast(labels.where(picked)), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")
    rows = rows.persist()
    model = ToxicityModel(learn_stems(rows, most_stems))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [model.clause_weights(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w[0] for w in weights], pa.float64()), pa.array([w[1] for w in weights], pa.float64()),
                 batch["toxic"]], ["heaviest", "total", "toxic"])

    found = np.array(rows.mapInArrow(measure, "heaviest double, total double, toxic int").collect(), float)
    rows.unpersist()
    if len(found) and 0 < found[:, 2].sum() < len(found):
        model.curve = fit_curve(found[:, :2], found[:, 2])
    return model


def score_texts(model: ToxicityModel, texts: Iterable[str | None]) -> pa.Array:
    return pa.array([model.score(text) for text in texts], pa.float64())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """A toxicity score between 0 and 1 for every document: doc_id and score.

    Null and empty texts get the score of a text without any insult. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(model, batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(model, batch.column(at).to_pylist())
            yield batch.filter(pa.array(scores.to_numpy() < threshold))

    return docs.mapInArrow(keep, docs.schema)
