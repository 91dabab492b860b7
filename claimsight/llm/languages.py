"""The language of a text: first its family, then the language within it.

Linear support vector machines on letter sequences decide both. One tells each family from the
others; within a family one stands between every two languages and each casts a vote.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.texts import small_batches

# Closely related languages by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "pt", "it", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "bg", "sr", "hr", "bs", "sl", "mk", "pl", "cs", "sk"],
    "indic": ["hi", "mr", "ne", "bn", "gu", "pa", "ur"],
    "turkic": ["tr", "az", "kk", "uz", "ky"],
    "uralic": ["fi", "et", "hu"],
}
# Texts learned from per language, drawn by a hash of the text; equal texts count once.
EXAMPLES = 400
FEATURES = 1 << 13
_LETTER = regex.compile(r"\p{L}")
# A to Z in lower case and everything beyond ASCII are kept; the rest separates words.
_KEPT = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
PIECE = 1 << 20


def _sequences(text: str) -> np.ndarray:
    """Hashes, below FEATURES, of every three consecutive bytes of the text's words."""
    data = np.frombuffer(b" " + b" ".join(text.lower().encode().translate(_KEPT).split()) + b" ", np.uint8).astype(np.uint32)
    packed = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)


def _features(text: str) -> np.ndarray:
    counts = np.bincount(_sequences(text), minlength=FEATURES)
    return (counts / max(1, counts.sum())).astype(np.float32)


def _separate(x: np.ndarray, y: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine: least squared hinge loss by accelerated gradient steps.
    Both sides weigh the same, however many examples they have. The last weight is the offset."""
    x = np.hstack([x, np.full((len(x), 1), 0.02, np.float32)])
    x *= 50
    side = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum())).astype(np.float32)
    sign = np.where(y, 1, -1).astype(np.float32)
    step = np.float32(1 / (2 * float(side @ np.einsum("ij,ij->i", x, x)) + penalty))
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        short = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * (x.T @ (side * sign * short)))
        weights, ahead = new, new + i / (i + 3) * (new - weights)
    return np.append(weights[:-1] * 50, weights[-1])


@dataclass
class Model:
    """Separating weights: one column per family, then one per pair of related languages."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not text or not _LETTER.search(text):
            return "und", 0.0
        found = _sequences(text)
        total = sum(self.weights[found[i:i + PIECE]].sum(axis=0) for i in range(0, len(found), PIECE))
        margins = total / len(found) + self.weights[-1]
        sure = 1 / (1 + np.exp(-3 * np.clip(margins, -20, 20)))
        best = int(np.argmax(margins[:len(self.families)]))
        family = self.families[best]
        votes = dict.fromkeys(family, 0.0)
        for (a, b), p in zip(self.pairs, sure[len(self.families):]):
            if a in votes:
                votes[a] += p
                votes[b] += 1 - p
        language = max(family, key=lambda name: votes[name])
        return language, float(sure[best] * (votes[language] / (len(family) - 1) if len(family) > 1 else 1.0))


def learn(docs: DataFrame, text: str = "text", language: str = "lang", examples: int = EXAMPLES) -> Model:
    """A model from about ``examples`` distinct texts of each language, or all if there are fewer.

    Rows without text or language are left out.
    """
    small_batches(docs.sparkSession)
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("text"))
    sizes = {r["language"]: r["n"] for r in known.groupBy("language").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return Model([], [], np.zeros((FEATURES + 1, 0)))
    share = F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, int(min(1, examples / n) * (1 << 30)))])
    described = F.arrow_udf(lambda texts: pa.array([_features(t.as_py()).tobytes() for t in texts], pa.binary()), "binary")
    drawn = (known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("language")])
             .dropDuplicates(["language", "text"]).select("language", described("text").alias("x")).toPandas())
    return _fit(drawn["language"].to_numpy(), np.frombuffer(b"".join(drawn["x"]), np.float32).reshape(-1, FEATURES))


def _fit(names: np.ndarray, x: np.ndarray) -> Model:
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for name in sorted(set(names)):
        groups.setdefault(family.get(name, name), []).append(name)
    families = list(groups.values())
    pairs = [pair for group in families for pair in combinations(group, 2)]
    one_side = [(np.full(len(names), True), np.isin(names, group)) for group in families]
    one_side += [(np.isin(names, pair), names == pair[0]) for pair in pairs]
    return Model(families, pairs, np.stack([_separate(x[rows], y[rows]) for rows, y in one_side], axis=1))


def identify(docs: DataFrame, model: Model, text: str = "text", output: str = "language") -> DataFrame:
    """Add ``output``: the predicted language of the whole text and a score from 0 to 1.

    Texts that are NULL or have no letters, or a model without languages, give ``und`` and 0.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.array([{"language": name, "score": score} for name, score in found],
                        pa.struct([("language", pa.string()), ("score", pa.float64())]))

    return docs.withColumn(output, predicted(F.col(text)))
