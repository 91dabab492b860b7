"""Toxicity by the nearest labelled examples.

Examples and texts are TF-IDF vectors over terms that toxic examples use significantly more often.
A block-max inverted index finds a text's nearest examples exactly: examples lie in blocks, each
term keeps its largest weight per block, and a block is opened only if those weights could still
beat the neighbours found so far. Neighbours vote by their similarity, and are the evidence.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsight.llm.near_duplicates import shingles
from claimsight.llm.texts import small_batches, word_hashes

# Labelled documents learned from: about this many, drawn by a hash of their keys.
EXAMPLES = 20_000
NEIGHBOURS = 15
PRIOR_VOTE = 0.1
BLOCK = 64
# Least log-likelihood ratio of a term: chance alone reaches it about once in 20 million terms.
MIN_RATIO = 30.0
STEM_LETTERS = (4, 5)
REPEATS = (2, 3)
EVIDENCE = "struct<score:double,evidence:array<struct<example:string,similarity:double,label:int>>>"
# Words are runs of a to z and of everything beyond ASCII.
_LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _terms(text: str | None, known: set[str] | None = None) -> dict[str, int]:
    """How often each word and each word beginning occurs; of beginnings only the known ones if given.

    Beginnings stand for a word in all its inflected forms. In languages that build words from few
    syllables one may occur by chance, so a beginning used again, or often, is a term of its own.
    """
    words = Counter((text or "").lower().encode().translate(_LETTERS).decode().split())
    starts: Counter = Counter()
    for word, n in words.items():
        for size in STEM_LETTERS:
            if len(word) >= size and (known is None or word[:size] in known):
                starts[word[:size]] += n
    levels = {f"{start}-{level}": 1 for start, n in starts.items() for level in REPEATS if n >= level}
    return {**words, **{start + "-": n for start, n in starts.items()}, **levels}


def _example(texts: pa.Array) -> pa.Array:
    """The terms of an example, and a number that its near copies mostly share."""
    out = []
    for text in texts.to_pylist():
        found = shingles(word_hashes([(text or "").encode().lower()])[0], 5)
        out.append({"copy": int(found.min().astype(np.int64)) if len(found) else 0, "terms": list(_terms(text).items())})
    return pa.array(out, pa.struct([("copy", pa.int64()), ("terms", pa.map_(pa.string(), pa.int32()))]))


def _ratio(toxic: Column, clean: Column, all_toxic: float, all_clean: float) -> Column:
    """Log-likelihood ratio of a term's counts against equal use in both kinds of examples."""
    share = lambda n, of: F.when(n > 0, n * F.log(n * (all_toxic + all_clean) / ((toxic + clean) * of))).otherwise(0.0)
    return 2 * (share(toxic, max(all_toxic, 1)) + share(clean, max(all_clean, 1)))


class Index:
    """Examples by term, in blocks, with each term's largest weight per block."""

    def __init__(self, examples: list[tuple[str, int, dict[str, int]]], rarity: dict[str, float], prior: float):
        self.rarity, self.prior = rarity, prior
        self.starts = {t.partition("-")[0] for t in rarity if "-" in t}
        self.number = {t: i for i, t in enumerate(sorted(rarity))}
        rows = sorted((sorted(v.items()), key, label) for key, label, terms in examples if (v := self.vector(terms)))
        self.keys, self.labels = [r[1] for r in rows], np.array([r[2] for r in rows], np.int32)
        blocks = -(-len(rows) // BLOCK)
        self.most = np.zeros((len(rarity), blocks))
        self.postings: dict[tuple[int, int], tuple[list, list]] = {}
        for i, (vector, _, _) in enumerate(rows):
            for term, weight in vector:
                places, weights = self.postings.setdefault((i // BLOCK, term), ([], []))
                places.append(i % BLOCK)
                weights.append(weight)
                self.most[term, i // BLOCK] = max(self.most[term, i // BLOCK], weight)
        self.postings = {k: (np.array(p), np.array(w)) for k, (p, w) in self.postings.items()}

    def vector(self, terms: dict[str, int]) -> dict[int, float]:
        found = {self.number[t]: (1 + math.log(terms[t])) * self.rarity[t] for t in terms.keys() & self.number.keys()}
        length = math.sqrt(sum(w * w for w in found.values()))
        return {t: w / length for t, w in found.items()}

    def nearest(self, query: dict[int, float], k: int) -> list[tuple[float, int]]:
        """The k examples with the largest cosine above 0, as (cosine, example), ties by example."""
        terms, weights = list(query), np.array(list(query.values()))
        bounds = weights @ self.most[terms]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < best[-1][0] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in query.items():
                if (found := self.postings.get((block, term))) is not None:
                    scores[found[0]] += weight * found[1]
            best += [(round(float(scores[i]), 12), int(block * BLOCK + i)) for i in np.flatnonzero(scores)]
            best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
        return best

    def judge(self, text: str | None) -> dict:
        """Similarity-weighted votes of the nearest examples. The share of toxic examples among those
        without any telling term has a small vote too, which decides where there are no neighbours."""
        query = self.vector(_terms(text, self.starts))
        found = self.nearest(query, NEIGHBOURS) if query and self.keys else []
        votes = sum(s * int(self.labels[i]) for s, i in found)
        return {"score": (votes + PRIOR_VOTE * self.prior) / (sum(s for s, _ in found) + PRIOR_VOTE),
                "evidence": [{"example": self.keys[i], "similarity": s, "label": int(self.labels[i])} for s, i in found]}


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          examples: int = EXAMPLES) -> Index:
    """An index of about ``examples`` labelled documents, or of all if there are fewer.

    Rows without key or label are left out; of several labels for one key the largest counts. Near
    copies count once, so that a document copied often doesn't make its own words look toxic.
    """
    small_batches(docs.sparkSession)
    describe = F.arrow_udf(_example, "struct<copy:long,terms:map<string,int>>")
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_label"))
    share = min(1.0, examples / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(drawn), "_key")
            .select(F.col("_key").cast("string").alias("key"), F.col("_label").alias("label"), describe("_text").alias("x"))
            .select("key", "label", "x.copy", "x.terms").dropDuplicates(["copy", "label"]).checkpoint())
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = float(n.get(1, 0)), float(n.get(0, 0))
    used = (rows.select("label", F.explode(F.map_keys("terms")).alias("term")).groupBy("term")
            .agg(F.sum("label").cast("double").alias("toxic"), F.count_if(F.col("label") == 0).cast("double").alias("clean")))
    telling = (used.where(F.col("toxic") * max(clean, 1) > F.col("clean") * max(toxic, 1))
               .where(_ratio(F.col("toxic"), F.col("clean"), toxic, clean) >= MIN_RATIO))
    rarity = {r["term"]: math.log((1 + toxic + clean) / (1 + r["toxic"] + r["clean"])) + 1 for r in telling.collect()}
    chosen = F.array(*map(F.lit, sorted(rarity))).cast("array<string>")
    kept = F.map_filter("terms", lambda t, _: F.array_contains(chosen, t))
    found = [tuple(r) for r in rows.select("key", "label", kept.alias("terms")).where(F.size("terms") > 0).collect()]
    without = {y: n.get(y, 0) - sum(r[1] == y for r in found) for y in (0, 1)}
    return Index(found, rarity, without[1] / max(1, sum(without.values())))


def score(docs: DataFrame, index: Index, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add ``output``: a score from 0 to 1, and the labelled examples that it rests on.

    A text without any telling term, also a NULL or empty one, gets the share of toxic examples
    among such texts and has no evidence.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    example = pa.struct([("example", pa.string()), ("similarity", pa.float64()), ("label", pa.int32())])

    @F.arrow_udf(EVIDENCE)
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.judge(t.as_py()) for t in texts],
                        pa.struct([("score", pa.float64()), ("evidence", pa.list_(example))]))

    return docs.withColumn(output, judge(F.col(text)))
