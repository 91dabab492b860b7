"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts scores.

Everything is built from Spark's own column functions. Patterns use possessive repeats, which give
the same matches as plain ones here and keep the matcher from recursing on long runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# Words that make a kind likelier when they stand near a match, before the next match of its kind.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|server",
    "card": "card|visa|mastercard|credit|debit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|bank|account|transfer",
    "national_id": "ssn|social security|tax|insurance",
}
# Score without context, and how much a context word adds. Kinds with a checksum start high.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "national_id": 0.4}
CONTEXT_GAIN = 0.3
CONTEXT_CHARS = 40
MIN_SCORE = 0.6
# Numbers that are joined one after the other, and code points of a text that are searched at once.
RUN = 64
BLOCK = 2048


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _mod_97(iban: Column) -> Column:
    """The remainder that is 1 for a valid account number: letters count as 10 to 35."""
    compact = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    code = lambda ch: F.ascii(ch)
    step = lambda acc, ch: F.when(code(ch) < 58, acc * 10 + code(ch) - 48).otherwise(
        acc * 100 + code(ch) - 55) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, ch: F.when(ch == "", acc).otherwise(step(acc, ch)))


def _confirmed(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(r"^0*(25[0-5]|2[0-4]\d|1\d\d|\d\d?)(\.0*(25[0-5]|2[0-4]\d|1\d\d|\d\d?)){3}$")
    if kind == "card":
        return F.length(_digits(hit)).between(14, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(10, 15)
    if kind == "iban":
        return _mod_97(hit) == 1
    return F.lit(True)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _before(values: Column, join, levels: int = 2) -> Column:
    """For each number of an array, all earlier ones joined, beginning with 0.

    Adding to an array copies it, so runs of RUN numbers are joined by themselves first, and the runs'
    totals in the same way. The time then grows with the array's size and not with its square.
    """
    def scan(start: Column, run: Column) -> Column:
        return F.aggregate(run, F.array(start), lambda acc, v: F.concat(acc, F.array(join(F.element_at(acc, -1), v))))

    def by_runs(runs: Column) -> Column:
        totals = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), join))
        one = lambda before: F.transform(runs, lambda run, i: F.slice(scan(before[i], run), 1, F.size(run)))
        return F.flatten(_with(_before(totals, join, levels - 1), one))

    def cut(numbers: Column) -> Column:
        last = F.floor((F.size(numbers) - 1) / RUN).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(numbers, i * RUN + 1, RUN))

    return _with(_with(values, cut), by_runs) if levels else scan(F.lit(0), values)


def _spans(text: Column, kind: str) -> Column:
    """The kind's confirmed spans. Positions follow from the lengths of matches and of the text
    between them."""
    near = rf"(?i)(?<![a-z])(?:{CONTEXT[kind]})"

    def place(found: Column) -> Column:
        hits, gaps = found["hits"], found["gaps"]

        def span(hit: Column, i: Column, before: Column) -> Column:
            start = before[i] + F.length(gaps[i])
            around = F.concat_ws(" ", F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                                 F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)))
            score = F.least(F.lit(1.0), F.lit(PRIOR[kind]) + F.when(around.rlike(near), CONTEXT_GAIN).otherwise(0.0))
            return F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), F.lit(kind).alias("kind"),
                            hit.alias("text"), score.alias("score"))

        lengths = F.transform(hits, lambda hit, i: F.length(gaps[i]) + F.length(hit))
        spans = _with(_before(lengths, lambda a, b: a + b),
                      lambda before: F.transform(hits, lambda hit, i: span(hit, i, before)))
        return F.filter(spans, lambda s: _confirmed(kind, s["text"]) & (s["score"] >= MIN_SCORE))

    def cut(hits: Column) -> Column:
        found = F.struct(hits.alias("hits"), F.split(text, PATTERNS[kind], -1).alias("gaps"))
        return F.when(F.size(hits) > 0, _with(found, place)).otherwise(_NO_SPANS())

    return _with(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), cut)


def _NO_SPANS() -> Column:
    return F.array().cast("array<struct<start:int,end:int,kind:string,text:string,score:double>>")


def find(docs: DataFrame, text: str = "text", output: str = "pii") -> DataFrame:
    """Add ``output``: the personal data found in each text, by start and then by kind.

    Each span has start and end (code points, end exclusive), kind, text and a score from 0 to 1.
    E-mail addresses, internet addresses, payment cards and international phone numbers always
    reach the least score; national ids need a context word. Spans of different kinds may overlap.
    NULL and empty texts have none; a column named like ``output`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    kinds = list(PATTERNS)
    order = F.array(*map(F.lit, kinds))
    rank = lambda s: F.array_position(order, s["kind"])
    by_place = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
        (rank(a) - rank(b)).cast("int"))
    found = F.concat(*[_spans(value, kind) for kind in kinds])
    return docs.withColumn(output, F.when(F.length(value) > 0, F.array_sort(found, by_place)).otherwise(_NO_SPANS()))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` to ``end`` of a text cut into blocks of BLOCK."""
    first, last = (F.floor(x / BLOCK).cast("int") for x in (start, end))
    at = lambda i: F.coalesce(F.get(blocks, i), F.lit(""))
    skipped = start - first * BLOCK
    apart = F.concat(F.substring(at(first), skipped + 1, F.lit(BLOCK)),
                     F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                     F.substring(at(last), F.lit(1), end - last * BLOCK))
    return F.when(first == last, F.substring(at(first), skipped + 1, end - start)).otherwise(apart)


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one.

    Spans are in order of their start. The text is cut into blocks once, since finding a place in it
    takes longer the further back it lies.
    """
    def replace(found: Column) -> Column:
        blocks, reach = found["blocks"], found["reach"]
        piece = lambda s, i: F.when(s["start"] >= reach[i], F.concat(
            _between(blocks, reach[i], s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(F.transform(spans, piece), ""), _between(blocks, end, F.length(text)))

    found = F.struct(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0)).alias("blocks"),
                     _before(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)).alias("reach"))
    return F.when(F.size(spans) > 0, _with(found, replace)).otherwise(text)
