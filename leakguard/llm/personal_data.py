"""Personal data in texts: emails, network addresses, card and phone numbers.

Strict patterns give spans that are always reported. Loose generators propose many
more, overlapping ones, such as spelled-out emails and numbers in unusual groups. Boosted trees
score these by format and context. Their positive examples are the strict spans rewritten
into looser forms, in their own context. Negative ones are proposals that cannot be of their kind;
what may be personal data is no example. A threshold for each kind, calibrated on examples kept aside,
decides which proposals are reported too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leakguard.llm.storage import stored
from leakguard.llm.text_batches import chunks
from leakguard.llm.tree_rules import holds, paths_of
from leakguard.operators.running import descending_running_sums, fixed_width_bucket
from leakguard.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
ROUNDS, TREE_DEPTH = 12, 3
#: More than a feature has different values, so that trees may split between any two; with fewer, Spark
#: looks at some of the examples only when it picks places to split.
BINS = 4096
#: Share of positive examples above a kind's threshold, among those kept aside.
PRECISION = 0.95

_LOCAL = rb"[A-Za-z0-9._%+-]"
EMAIL = _LOCAL + rb"+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = rb"[0-9]+(?:\.[0-9]+){3}"
#: Patterns that start anywhere, and the same where a run starts, which keeps long runs linear.
STRICT = {
    "email": (re.compile(EMAIL), re.compile(rb"(?<!" + _LOCAL + rb")" + EMAIL)),
    "ip": (re.compile(IP), re.compile(rb"(?<![0-9])" + IP)),
    "card": (re.compile(rb"[0-9](?:[ -]?[0-9])+"),) * 2,
    "phone": (re.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),) * 2,
}
LOOSE = {
    "email": re.compile(rb"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]| at ) ?[\w-]{1,63}"
                        # a full stop, a space and a capital end a sentence
                        rb"(?:(?: ?\.(?! (?-i:[A-Z])) ?| ?(?:\(dot\)|\[dot\]| dot ) ?)[\w-]{1,63}){1,4}", re.I),
    "phone": re.compile(rb"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?![0-9A-Za-z])"),
    "card": re.compile(rb"(?<![0-9A-Za-z])[0-9](?:[ ./-]{0,3}[0-9]){12,18}(?![0-9A-Za-z])"),
    "ip": re.compile(rb"(?<![0-9A-Za-z])[0-9]{1,3}(?: ?(?:\.|\[\.\]|\(\.\)) ?[0-9]{1,3}){3}(?![0-9A-Za-z])"),
}
CONTEXT = {
    "email": re.compile(rb"mail|contact|write|kontakt|correo|courriel", re.I),
    "ip": re.compile(rb"\bip\b|host|server|address|client", re.I),
    "card": re.compile(rb"card|visa|master|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(rb"phone|call|tel|fax|mobile|cell|ring", re.I),
}
_DOT = rb" dot | ?[(\[]dot[)\]] ?"
#: Writings that may well be of their kind. A plain "at" before a plain domain is running text.
LIKELY = {
    "email": re.compile(rb"[\w.%+-]+(?:(?: ?@ ?| ?[(\[]at[)\]] ?)[\w-]+(?:(?:" + _DOT + rb"| ?\. ?)[\w-]+)+"
                        rb"| at [\w-]+(?:(?:" + _DOT + rb")[\w-]+)+)", re.I),
    "phone": re.compile(rb"[+(]*[0-9]{1,5}(?:[ ()./-]{1,3}[0-9]{2,8})+"),
    "card": re.compile(rb"[0-9 ./-]+"),
    "ip": re.compile(rb"[0-9]+(?:(?:\.| \. | ?[(\[]\.[)\]] ?)[0-9]+){3}"),
}
DATE = re.compile(rb"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}"
                  rb"|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])")


def luhn(digits: bytes) -> bool:
    """Whether the check digit of a card number fits."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = (d - 48) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _valid(kind: str, found: bytes) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip(b"0")) <= 3 and int(p.lstrip(b"0") or 0) <= 255 for p in found.split(b"."))
    digits = re.sub(rb"[^0-9]", b"", found)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def strict_spans(text: bytes) -> list[tuple[str, int, int]]:
    """Valid leftmost matches of each kind, which do not overlap within a kind, in bytes."""
    out = []
    for kind, (anywhere, at_start) in STRICT.items():
        place = 0
        while found := anywhere.match(text, place) or at_start.search(text, place):
            if _valid(kind, found[0]):
                out.append((kind, *found.span()))
            place = found.end()
    return out


def _likely(kind: str, found: bytes) -> bool:
    """Whether a loose writing may be of its kind."""
    if not LIKELY[kind].fullmatch(found) or kind == "phone" and DATE.search(found):
        return False
    return _valid(kind, re.sub(rb"[^0-9.]", b"", found) if kind == "ip" else found)


def loose_forms(kind: str, found: bytes) -> list[bytes]:
    """A strict match in the looser writings of its kind."""
    if kind == "email":
        name, host = found.split(b"@")
        signs = [(b" at ", b" dot "), (b"(at)", b"(dot)"), (b"[at]", b"[dot]"), (b" [at] ", b"."), (b" @ ", b" . ")]
        forms = [name + at + host.replace(b".", dot) for at, dot in signs]
    elif kind == "ip":
        forms = [found.replace(b".", dot) for dot in (b"[.]", b"(.)", b" . ")]
    elif kind == "card":
        digits = re.sub(rb"[^0-9]", b"", found)
        groups = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        forms = [sign.join(groups) for sign in (b".", b"/", b"  ", b" - ")]
    else:
        groups = re.findall(rb"[0-9]+", found)
        forms = [found[1:], *[sign.join(part) for part in (groups, groups[1:]) for sign in (b" ", b"-", b".", b"/")]]
    return [x for x in forms if LOOSE[kind].fullmatch(x) and _likely(kind, x)]


def _overlaps(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """Whether a place overlaps any of the spans."""
    spans = sorted(spans)
    starts, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start
    return overlaps


def _features(kind: str, found: bytes, before: bytes, after: bytes) -> list[float]:
    digits = sum(48 <= c < 58 for c in found)
    groups = [len(g) for g in re.findall(rb"[0-9A-Za-z]+", found)]
    return [float(x) for x in (
        KINDS.index(kind), len(found), digits, len(groups), max(groups, default=0), len(set(found)),
        found.count(b" "), found.count(b".") + found.count(b"-"), bool(CONTEXT[kind].search(before)),
        before[-1:].isspace() or not before, before[-2:-1] in b".:=\"'#/", after[:1].isalnum(),
        luhn(re.sub(rb"[^0-9]", b"", found)), b"+" in found[:2], b"@" in found, found.count(b"(") + found.count(b"["),
        len(re.findall(rb"\bdot\b", found, re.I)), bool(DATE.search(found)), len(re.findall(rb"[^ ]\. ", found)))]


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    features = ("features", pa.list_(pa.float64()))
    example = [features, ("label", pa.float64()), ("source", pa.int64())]
    for chunk in chunks(batches):
        signs = np.flatnonzero(((chunk.data >= 48) & (chunk.data < 58)) | (chunk.data == 64))
        words = [m.start() for m in re.finditer(rb"[\s(\[]at[\s)\]]", chunk.data.tobytes(), re.I)]
        rows = np.unique(np.searchsorted(chunk.offsets, np.concatenate([signs, words]), "right") - 1)
        spans, proposals, examples = ([[] for _ in range(len(chunk))] for _ in range(3))
        for i in rows.astype(int):
            text = chunk.text(i)
            starts = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
            points = lambda kind, a, b: {"kind": kind, "start": int(starts[a]), "end": int(starts[b])}
            around = lambda a, b: (text[max(0, a - 40):a], text[b:b + 2])
            sure = strict_spans(text)
            spans[i] = [points(*s) for s in sure]
            # all forms of one match are fitted on or kept aside together
            examples[i] = [{"features": _features(kind, form, *around(a, b)), "label": 1.0, "source": crc32(text[a:b])}
                           for kind, a, b in sure for form in loose_forms(kind, text[a:b])]
            taken = _overlaps([s[1:] for s in sure])
            for kind, pattern in LOOSE.items():
                own = _overlaps([s[1:] for s in sure if s[0] == kind])
                for m in pattern.finditer(text):
                    if own(*m.span()):
                        continue
                    values, free = _features(kind, m[0], *around(*m.span())), not taken(*m.span())
                    if free:
                        proposals[i].append(points(kind, *m.span()) | {"features": values})
                    if not free or not _likely(kind, m[0]):
                        examples[i].append({"features": values, "label": 0.0, "source": crc32(m[0])})
        yield pa.RecordBatch.from_arrays(
            [chunk.rows.column("doc_id"), pa.array(spans, pa.list_(pa.struct(span))),
             pa.array(proposals, pa.list_(pa.struct([*span, features]))), pa.array(examples, pa.list_(pa.struct(example)))],
            ["doc_id", "spans", "proposals", "examples"])


def least_scores(scored: DataFrame) -> dict[int, float]:
    """The lowest score of each kind at which the precision is still reached.

    It is no lower than that of the last positive example: what scores less is like none.
    """
    steps = stored(scored.groupBy("kind", "score").agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("positive")).withColumn(
        "bucket", fixed_width_bucket(F.col("score"), 0.0, 1.0, 4096)), "scores")
    upto = descending_running_sums(steps, ["kind"], "bucket", "score", ["n", "positive"])
    enough = upto.where(F.col("positive_from") / F.col("n_from") >= PRECISION).groupBy("kind").agg(F.min("score").alias("last"))
    return {r["kind"]: r["least"] for r in steps.join(enough, "kind").where("positive > 0 and score >= last")
            .groupBy("kind").agg(F.min("score").alias("least")).collect()}


def fit_proposals(found: DataFrame):
    """Whether a proposal is reported, as a function from its column, learned from all examples in ``found``.

    Examples with equal features are counted, so repeated writings cost one row. Nothing is reported beyond the strict spans if the examples show one class only, and nothing of a
    kind without positive examples or without a threshold that reaches the precision.
    """
    alike = found.select(F.explode("examples").alias("e")).select("e.*").groupBy(
        "features", "label", (F.pmod(F.xxhash64("source"), F.lit(4)) == 0).alias("aside")).agg(
        F.count("*").cast("double").alias("weight")).sortWithinPartitions("features", "label", "aside")
    examples = stored(alike.select(array_to_vector("features").alias("features"), F.col("features")[0].cast("int").alias("kind"),
                                   "label", "aside", "weight"), "examples")
    fitting, aside = examples.where("not aside"), examples.where("aside")
    never: Column = F.lit(False)
    if fitting.select("label").distinct().count() < 2:
        return lambda proposal: never
    model = GBTClassifier(maxIter=ROUNDS, maxDepth=TREE_DEPTH, maxBins=BINS, weightCol="weight", seed=1).fit(fitting)
    margins = {}
    for number, least in least_scores(model.transform(aside).withColumn("score", vector_to_array("probability")[1])).items():
        least = float(np.clip(least, 1e-9, 1 - 1e-9))
        margins[KINDS[number]] = float(np.log(least / (1 - least)) / 2)   # boosting's probability is 1 / (1 + exp(-2 margin))
    leaves = [p for p in paths_of(model.toDebugString) if p.value is not None]

    def reported(proposal: Column) -> Column:
        total = F.lit(0.0)
        for leaf in leaves:
            total = total + F.when(holds(leaf.conditions, lambda i: proposal["features"][i]), leaf.value).otherwise(0.0)
        enough = never
        for kind, margin in margins.items():
            enough = enough | ((proposal["kind"] == kind) & (total >= margin - 1e-9))
        return enough
    return reported


def _of(kind: str):
    return lambda span: span["kind"] == kind


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns doc_id, strict (spans of the strict patterns) and spans (these and the reported
    proposals that overlap none of them), each with kind, start and end in code points (end
    exclusive), in order of kind and start; one row per input row. Null and empty texts have none.
    """
    span = "array<struct<kind:string,start:long,end:long"
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _propose, f"doc_id long, spans {span}>>, proposals {span},features:array<double>>>, "
        "examples array<struct<features:array<double>,label:double,source:long>>"), "proposals")
    reported = fit_proposals(found)
    more = F.transform(F.filter("proposals", reported),
                       lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    in_order = lambda spans: F.flatten(F.array(*[
        F.array_sort(F.filter(spans, _of(kind))) for kind in KINDS]))
    return found.select("doc_id", in_order(F.col("spans")).alias("strict"),
                        in_order(F.array_distinct(F.concat("spans", more))).alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *[F.size(F.filter("strict", _of(kind))).cast("long").alias(f"n_{kind}")
                    for kind in KINDS],
        F.sha2(text("strict"), 256).alias("base_sha256"), text("spans").alias("spans"))
