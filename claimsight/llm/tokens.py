"""Token counts as a byte-level BPE tokenizer gives them, with a shortcut for whole-token words.

Before any text is read, every vocabulary string is encoded alone, which proves which of them are
one token. Words of a text that match those are counted directly. Only the rest is merged, and each
distinct rest once per stretch of texts.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsight.llm.texts import small_batches

# The tokenizer's own rule for splitting text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters whose class (letter, number, white space) all Unicode versions since 2014 agree on.
# Texts with others go to the tokenizer as a whole, as its tables may be older or newer than ours.
SETTLED = r"^[\u0000-\u052F\u2000-\u2BFF\u3000-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]*$"
# Merged words remembered at once.
MEMORY = 300_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


class Counter:
    """Counts tokens with one vocabulary. ``whole`` holds the words that are one token."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.letters = _byte_letters()
        back = {letter: byte for byte, letter in self.letters.items()}
        self.whole = set()
        for entry in self.tokenizer.get_vocab(with_added_tokens=False):
            if all(c in back for c in entry) and len(self.tokenizer.model.tokenize(entry)) == 1:
                self.whole.add(bytes(back[c] for c in entry).decode("utf-8", "replace"))
        self.whole = {w for w in self.whole if "\N{REPLACEMENT CHARACTER}" not in w}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.split, self.settled = regex.compile(SPLIT), regex.compile(SETTLED)
        self.merged: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special) or not self.settled.match(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        words = self.split.findall(text)
        rest = [w for w in words if w not in self.whole]
        return len(words) - len(rest) + sum(map(self._merge, rest))

    def _merge(self, word: str) -> int:
        found = self.merged.get(word)
        if found is None:
            if len(self.merged) >= MEMORY:
                self.merged.clear()
            letters = word.encode().decode("latin-1").translate(self.letters)
            found = self.merged[word] = len(self.tokenizer.model.tokenize(letters))
        return found


@cache
def _counter(vocabulary: str) -> Counter:
    return Counter(vocabulary)


def count(docs: DataFrame, vocabulary: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add ``output``: each text's number of tokens, without any that the tokenizer would add.

    ``vocabulary`` is the content of a byte-level BPE tokenizer's JSON file. The names of special
    tokens count as one token where a text contains them, as the library does by default. NULL and
    empty texts have none.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return docs.withColumn(output, counted(F.col(text)))
