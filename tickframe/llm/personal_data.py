"""Personal data in texts: fixed formats, and what their contexts give away.

Emails, IP addresses, card and phone numbers are found by format, secrets by the label
that assigns them (``api_key = "..."``). They then seed a bootstrapped extraction: the
tokens around the seeds become patterns, and patterns and the identifier-like strings
they surround form a graph that Spark scores in rounds. A pattern is as good as its
strings and as the share of its occurrences in all texts that hold one, so common words
teach nothing; a string is as good as its patterns. Secrets, and strings in the contexts
of high-confidence patterns, are reported as kind ``learned``.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import arrays
from tickframe.llm.tables import by_slices, documents, keyed_text, stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile("[0-9]+")
_CLUE = re.compile("[0-9@]")
#: A value with letters and digits that a label such as ``token`` or ``api_key`` assigns.
_SECRET = re.compile(r"""(?i:passw(?:or)?d|pwd|secret|token|credential|(?<![a-z])key|(?:api|access|private|auth)[_ -]?key)["']?\s{0,3}[:=]\s{0,3}"""
                     r"""(?:(["'])(?P<quoted>[^\s"']{8,256}+)\1|(?P<bare>[A-Za-z0-9_+/=-]{16,256}+)(?![^\s.,;)]))""")
#: An identifier-like string: long, unbroken, with a digit.
_STRING = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])[A-Za-z0-9][A-Za-z0-9_+/-]{6,}[A-Za-z0-9]")
#: Kinds of bytes: 0 white space, 1 letters and all non-ASCII, 2 digits, 3 marks.
_KINDS = np.full(256, 3, np.uint8)
_KINDS[:33], _KINDS[48:58], _KINDS[65:91], _KINDS[97:123], _KINDS[128:] = 0, 2, 1, 1, 1

SPAN = "struct<start: long, end: long, kind: string>"
STRING = "struct<start: long, end: long, value: string, seed: boolean, patterns: array<long>>"
FOUND = (f"row long, doc_id long, text_hash long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
         f"base array<{SPAN}>, secrets array<{SPAN}>, strings array<{STRING}>")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def format_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all data in a fixed format, by start, then kind."""
    found, low = [], 0
    if not _CLUE.search(text):
        return found
    for m in _DOMAIN.finditer(text):
        head = text[max(low, text.rfind("@", low, m.start()) + 1):m.start()]
        size = len(head) - len(head.rstrip(_LOCAL))
        low = m.end() if size else m.start() + 1
        if size:
            found.append((m.start() - size, m.end(), "email"))
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(len, _NUMBER.findall(m[0]))) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def secret_spans(text: str) -> list[tuple[int, int]]:
    """Where labelled secrets stand, without label and quotes."""
    found = [m.span(m.lastgroup) for m in _SECRET.finditer(text)]
    return [(a, b) for a, b in found if re.search("[0-9]", text[a:b]) and re.search("[A-Za-z]", text[a:b])]


def contexts(data: np.ndarray, offsets: np.ndarray, width: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each token starts, and its patterns: hashes of the ``width`` tokens before
    it and of those after it, within its row. Tokens are words, numbers (all alike) and
    single marks; ASCII case is ignored."""
    kinds = _KINDS[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 3)
    new[offsets] = True
    edges = np.flatnonzero(new)
    inside = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    tokens = np.where(kinds[starts] == 2, np.uint64(1), arrays.RollingHash(arrays.LOWER[data]).of(starts, ends))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    before, after = np.full(len(starts), 1, np.uint64), np.full(len(starts), 2, np.uint64)
    for k in range(1, width + 1):
        near = np.where(rows[k:] == rows[:-k], np.uint64(1), np.uint64(0))
        gap = np.zeros(min(k, len(starts)), np.uint64)
        before = arrays.mix(before * np.uint64(arrays.BASE) + np.concatenate([gap, near * tokens[:-k]]))
        after = arrays.mix(after * np.uint64(arrays.BASE) + np.concatenate([near * tokens[k:], gap]))
    return starts, before.view(np.int64), after.view(np.int64)


def find_formats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's data in a fixed format, its labelled secrets, and its identifier-like
    strings with their patterns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 40)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        string = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                            ("seed", pa.bool_()), ("patterns", pa.list_(pa.int64()))])
        schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS),
                            ("base_sha256", pa.string()), ("base", pa.list_(span)), ("secrets", pa.list_(span)), ("strings", pa.list_(string))])

        def find(batch: pa.RecordBatch) -> pa.RecordBatch:
            out, places = [], []
            data, offsets = arrays.utf8(batch.column("text"))
            characters = arrays.code_points(data)
            for key, text, text_hash, at in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "text_hash")),
                                                characters[offsets[:-1]].tolist(), strict=True):
                spans, secrets, strings = format_spans(text), [], []
                if _CLUE.search(text):
                    secrets = secret_spans(text)
                    known = sorted([(a, b) for a, b, _ in spans] + secrets)
                    begins, reach = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
                    strings = [(a, b, True) for a, b in known]
                    strings += [(*m.span(), False) for m in _STRING.finditer(text)
                                if m.end() > reach[bisect_right(begins, m.start())]]  # not inside a known span
                base = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
                kinds = [kind for _, _, kind in spans]
                found = [{"start": a, "end": b, "value": text[a:b].lower(), "seed": seed} for a, b, seed in strings]
                places += [(at + a, at + b - 1, x) for (a, b, _), x in zip(strings, found, strict=True)]
                out.append({"row": next(numbers), "doc_id": key, "text_hash": text_hash, **{f"n_{kind}": kinds.count(kind) for kind in KINDS},
                            "base_sha256": hashlib.sha256(base.encode()).hexdigest(),
                            "base": [{"start": a, "end": b, "kind": kind} for a, b, kind in spans],
                            "secrets": [{"start": a, "end": b, "kind": "learned"} for a, b in secrets], "strings": found})
            if places:
                starts, before, after = contexts(data, offsets)
                ends = np.array([place[:2] for place in places]) + 1  # of first and last character, counted in characters
                first, last = (np.searchsorted(starts, np.searchsorted(characters, ends) - 1, side="right") - 1).T
                for (_, _, x), *patterns in zip(places, before[first].tolist(), after[last].tolist(), strict=True):
                    x["patterns"] = patterns
            return pa.RecordBatch.from_pylist(out, schema)

        yield from by_slices(find)(batches)

    return keyed_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text")).mapInArrow(run, FOUND)


def count_contexts(texts: DataFrame, patterns: np.ndarray) -> DataFrame:
    """How often each of the sorted ``patterns`` occurs in all texts, whatever it
    surrounds: pattern, places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.zeros(len(patterns), np.int64)

        def add(batch: pa.RecordBatch) -> None:
            for met in contexts(*arrays.utf8(batch.column("text")))[1:]:
                at = np.minimum(np.searchsorted(patterns, met), len(patterns) - 1)
                np.add(places, np.bincount(at[patterns[at] == met], minlength=len(patterns)), out=places)

        if len(patterns):
            for _ in by_slices(add)(batches):
                pass
        some = places > 0
        yield pa.record_batch([pa.array(patterns[some]), pa.array(places[some])], ["pattern", "places"])

    return texts.select("text").mapInArrow(run, "pattern long, places long").groupBy("pattern").agg(F.sum("places").alias("places"))


def confident_patterns(strings: DataFrame, texts: DataFrame, rounds: int = 3, least_strings: int = 5, confidence: float = 0.5) -> DataFrame:
    """Patterns that mostly surround identifiers: pattern, score.

    ``strings`` has value, seed and patterns. Seeds count as identifiers; in every
    round a pattern with ``least_strings`` distinct strings scores their mean, damped
    when they are few, times the share of its places in ``texts`` that hold such a
    string; every other string scores the best of its patterns.
    """
    graph = stored(strings.select("value", "seed", F.explode("patterns").alias("pattern"))
                   .groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("held")), "pattern-graph")
    often = stored(graph.groupBy("pattern").agg(F.count("*").alias("strings"), F.sum("held").alias("held"))
                   .where(F.col("strings") >= least_strings), "frequent-patterns")
    wanted = np.sort(often.select("pattern").toArrow().column("pattern").to_numpy())  # 8 bytes for five strings or more
    share = stored(often.join(count_contexts(texts, wanted), "pattern")
                   .select("pattern", F.least(F.lit(1.0), F.col("held") / F.col("places")).alias("share")), "pattern-shares")
    graph = graph.join(F.broadcast(share), "pattern")
    trust = (F.first("share") * F.sum("score") / (F.count("*") + 2)).alias("trust")
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = stored(scored.groupBy("pattern").agg(trust), "scored-patterns")
        values = (graph.join(F.broadcast(patterns), "pattern").groupBy("value")
                  .agg(F.max("trust").alias("trust"), F.max("seed").alias("known"), F.collect_list(F.struct("pattern", "share")).alias("in")))
        scored = values.select(F.when(F.col("known"), 1.0).otherwise(F.col("trust")).alias("score"), F.inline("in"))
    return scored.groupBy("pattern").agg(trust).where(F.col("trust") >= confidence).withColumnRenamed("trust", "score")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: counts by format, the digest of the fixed-format spans,
    and ``found``, all spans by start, then kind, learned ones last.

    Offsets are code points, ends exclusive. A NULL text counts as empty and has no
    spans; repeated rows each get theirs; further columns are ignored.
    """
    formats = stored(find_formats(docs, id_col, text_col), "fixed-formats")
    strings = formats.select("row", F.explode("strings").alias("s")).select("row", "s.*")
    good = stored(confident_patterns(strings, keyed_text(docs, id_col, text_col)).select("pattern"), "confident-patterns")
    learned = (strings.where("NOT seed").select("row", "start", "end", F.explode("patterns").alias("pattern"))
               .join(F.broadcast(good), "pattern").select("row", F.struct("start", "end", F.lit("learned").alias("kind")).alias("span"))
               .groupBy("row").agg(F.collect_set("span").alias("learned")))
    order = F.create_map(*(x for k, kind in enumerate((*KINDS, "learned")) for x in (F.lit(kind), F.lit(k))))
    spans = F.array_sort(F.transform(F.concat("base", "secrets", F.coalesce("learned", F.array().cast(f"array<{SPAN}>"))),
                                     lambda s: F.struct(s["start"], order[s["kind"]].alias("order"), s["end"], s["kind"])))
    return formats.join(learned, "row", "left").withColumn("found", spans).drop("row", "base", "secrets", "strings", "learned")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, as counts, a digest and a list of spans."""
    listed = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return personal_data(documents(spark, folder)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", F.concat_ws(",", listed).alias("spans"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; overlapping spans
    are replaced as one, under the kind of the first. Rows come back one for one, be
    their keys repeated or NULL; a NULL text stays NULL; all columns are kept."""
    spans = (personal_data(docs, id_col, text_col).where(F.size("found") > 0)
             .select("doc_id", "text_hash", "found").dropDuplicates(["doc_id", "text_hash"]))
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # so that no column clashes with those of the spans
    old = F.col("row")[text_col]

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        text = F.when(fresh, F.concat(state["out"], F.substring(old, state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int")),
                                      F.lit("<"), span["kind"], F.lit(">"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    whole = F.aggregate("found", start, step, lambda s: F.concat(s["out"], F.substring(old, s["at"].cast("int") + 1, F.length(old))))
    joined = rows.join(spans, F.col("row")[id_col].cast("long").eqNullSafe(F.col("doc_id"))
                       & (F.xxhash64(old) == F.col("text_hash")), "left")
    new = F.when(F.col("found").isNull(), old).otherwise(whole)
    return joined.select(*[(new if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns])
