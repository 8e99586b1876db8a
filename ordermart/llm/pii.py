"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict forms are always reported. Beside them, high-recall generators propose every span that
might be written data of a kind, such as an address with "at" spelled out or a number without its
plus sign; these spans overlap. Boosted trees judge them by their format and their context. The
trees learn from the strict forms, but see nothing of the checks that make a form strict, so they
recognise the same data when a check fails. They also learn from strict forms rewritten in the
written-out ways. Proposals that are written out in the texts themselves may be right or wrong, so
they teach nothing and do not count in the calibration. A proposal is added if its score reaches a threshold
that was calibrated for its kind on texts kept out of training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import append, saved
from ordermart.llm.words import pieces

KINDS = ("email", "ip", "card", "phone")
#: Share of the verified spans above a threshold that have to be strict forms when it is calibrated.
PRECISION = 0.98
LEAST_CANDIDATES = 50

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where its run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r"@| ?[\[(]at[\])] ?| at ")
_SPELLED = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]+)+")
_NUMBER = re.compile(r"(?<![0-9])\+?\(?[0-9](?:[ ().\-/]{0,3}[0-9])+")
_SPELLED_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?: ?(?:\.|[\[(]\.[\])]) ?[0-9]{1,3}){3}(?![0-9])")
_WRITTEN_OUT = re.compile(r"[\[(](?:at|dot|\.)[\])]| dot ")
_WAYS = ((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), ("[at]", "."))
_DATE = re.compile(r"(?:19|20)[0-9]{2}[-/. ][0-9]{1,2}[-/. ][0-9]{1,2}(?![0-9])|[0-9]{1,2}([-/.])[0-9]{1,2}\1(?:19|20)[0-9]{2}(?![0-9])")
_AMOUNT = re.compile(r"[0-9]+\.[0-9]+|(?:19|20)[0-9]{2} ?- ?(?:19|20)[0-9]{2}")
_DIGIT = re.compile("[0-9]")
_CUES = (
    re.compile(r"mail|contact|kontakt|correo|courriel|write", re.I),
    re.compile(r"\bip\b|host|server|addr", re.I),
    re.compile(r"card|visa|carte|karte|tarjeta|credit|kredit", re.I),
    re.compile(r"phone|\btel|call|fax|mobil|handy|appel", re.I),
)

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str, at: Iterator[tuple[int, int]], domain: re.Pattern) -> Iterator[tuple[int, int]]:
    done = 0
    for left, right in at:
        start = left
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < left and (match := domain.match(text, right)):
            yield start, match.end()
            done = match.end()


def strict_spans(text: str) -> list[Span]:
    """Kind, start and end of the strict forms, by kind and start; those of a kind don't overlap."""
    spans: list[Span] = []
    if "@" in text:
        spans += [(0, *span) for span in _emails(text, ((m.start(), m.end()) for m in re.finditer("@", text)), _DOMAIN)]
    if not (first := _DIGIT.search(text)):
        return spans
    for match in _IP.finditer(text, first.start()):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text, first.start()):
        digits = re.sub("[ -]", "", match[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_DIGIT.findall(match[0])) <= 15:
                spans.append((3, *match.span()))
    return spans


def proposed_spans(text: str) -> Iterator[Span]:
    """Spans that might be data of a kind. They overlap, and most strict forms are among them."""
    if "@" in text or "dot" in text:
        for span in _emails(text, ((m.start(), m.end()) for m in _AT.finditer(text)), _SPELLED):
            yield 0, *span
    if not (first := _DIGIT.search(text)):
        return
    for match in _SPELLED_IP.finditer(text, first.start()):
        yield 1, *match.span()
    for match in _NUMBER.finditer(text, max(0, first.start() - 2)):
        digits = len(_DIGIT.findall(match[0])) if len(match[0]) < 80 else 0
        if 13 <= digits <= 19:
            yield 2, *match.span()
        if 7 <= digits <= 15:
            yield 3, *match.span()


def _side(text: str) -> float:
    """The kind of character next to a span: none or space, punctuation, letter, digit."""
    if not text or text.isspace():
        return 0.0
    return 3.0 if text.isdigit() else 2.0 if text.isalpha() else 1.0


def features(text: str, span: Span) -> list[float]:
    """Format and context of a span, without what the strict forms check."""
    kind, start, end = span
    body, before = text[start:end].lstrip("+"), text[max(0, start - 24) : start]
    groups = [len(x) for x in re.split(r"[^A-Za-z0-9]+", body) if x]
    return [
        *(float(kind == i) for i in range(len(KINDS))),
        float(len(body)),
        float(len(_DIGIT.findall(body))),
        float(len(groups)),
        float(groups[0]),
        float(groups[-1]),
        float(max(groups)),
        float(len(set(re.sub("[A-Za-z0-9]", "", body)))),
        _side(before[-1:]),
        _side(text[end : end + 1]),
        float("=" in before[-4:] or '"' in before[-2:]),
        float(bool(_CUES[kind].search(before))),
    ]


def _unverified(text: str, span: Span) -> bool:
    """Whether a span that isn't strict is written as people write data of its kind out.

    A phone number without a plus is in groups or follows a word like "call". Dates, decimals and
    ranges of years are in groups too, but are no phone numbers.
    """
    kind, start, end = span
    body = text[start:end]
    if kind != 3:
        return kind != 2 and bool(_WRITTEN_OUT.search(body))
    if _DATE.match(body) or _AMOUNT.fullmatch(body):
        return False
    return not body.isdigit() or bool(_CUES[kind].search(text[max(0, start - 24) : start]))


def _rewritten(text: str, span: Span) -> Iterator[tuple[str, Span]]:
    """A strict form in the written-out ways, each with the context that features() looks at."""
    kind, start, end = span
    body, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    forms = []
    if kind == 0:
        local, domain = body.split("@")
        forms = [local + at + domain.replace(".", dot) for at, dot in _WAYS]
    elif kind == 1:
        forms = [body.replace(".", "[.]")]
    elif kind == 3:
        forms = [body[1:], re.sub(r"^\+[0-9]+[ .-]+(?=[0-9(])", "0", body)]
        forms = [x for x in forms if x[0] != "+" and len(_DIGIT.findall(x)) >= 7]
    for form in forms:
        yield before + form + after, (kind, len(before), len(before) + len(form))


@dataclass(frozen=True)
class Judge:
    """Boosted trees as nested (feature, threshold, left, right), and a threshold for each kind."""

    trees: list[tuple[float, object]]
    thresholds: dict[int, float]

    def score(self, values: list[float]) -> float:
        total = 0.0
        for weight, node in self.trees:
            while isinstance(node, tuple):
                feature, threshold, left, right = node
                node = left if values[feature] <= threshold else right
            total += weight * node
        return total


def _nested(node) -> object:
    """A node of Spark's tree model as nested tuples; a leaf is its value."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return int(split.featureIndex()), float(split.threshold()), _nested(node.leftChild()), _nested(node.rightChild())


def _mark(taken: bytearray, span: Span) -> None:
    taken[span[1] : span[2]] = b"\1" * (span[2] - span[1])


def _free(taken: bytearray, span: Span) -> bool:
    """Whether no character of the span is marked."""
    return taken.find(1, span[1], span[2]) < 0


def learn_judge(docs: DataFrame) -> Judge:
    """Train the trees on two thirds of all texts, by a hash of the text, and calibrate them on the others.

    A kind gets no threshold, and so no added spans, unless enough proposals of it were seen and
    some threshold reaches PRECISION.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = []
            for text, fold in zip(*(piece.column(x).to_pylist() for x in ("text", "fold")), strict=True):
                taken = [bytearray(len(text)) for _ in KINDS]
                for span in strict_spans(text):
                    _mark(taken[span[0]], span)
                    if fold:
                        rows += [(features(*form), 1.0, span[0], fold) for form in _rewritten(text, span)]
                for span in proposed_spans(text):
                    strict = not _free(taken[span[0]], span)
                    if strict or not all(_free(x, span) for x in taken) or not _unverified(text, span):
                        rows.append((features(text, span), float(strict), span[0], fold))
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.list_(pa.float64()), pa.float64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["values", "label", "kind", "fold"])

    texts = docs.where("text is not null").select("text", F.pmod(F.hash("text"), F.lit(3)).alias("fold"))
    seen = saved(texts.mapInArrow(propose, "values array<double>, label double, kind int, fold int"), "proposals")
    seen = seen.withColumn("features", array_to_vector("values"))
    learned, kept = seen.where("fold > 0"), seen.where("fold = 0")
    if learned.select("label").distinct().count() < 2:
        return Judge([], {})
    model = GBTClassifier(maxIter=20, maxDepth=4, seed=7, cacheNodeIds=False).fit(learned.select("features", "label"))
    roots = (tree._call_java("rootNode") for tree in model.trees)
    trees = [(float(weight), _nested(root)) for weight, root in zip(model.treeWeights, roots, strict=True)]
    margin = vector_to_array("rawPrediction")[1] / 2
    scored = model.transform(kept).groupBy("kind", F.round(margin, 3).alias("score")).agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    thresholds = {}
    for kind in range(len(KINDS)):
        good = n = 0.0
        for row in scored.where(F.col("kind") == kind).orderBy(F.desc("score")).collect():
            good, n = good + row.good, n + row.n
            if n >= LEAST_CANDIDATES and good >= PRECISION * n:
                thresholds[kind] = row.score
    return Judge(trees, thresholds)


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))


def find_personal_data(docs: DataFrame, judge: Judge) -> DataFrame:
    """Add column personal_data: kind, start, end and strict for each span, by kind and start.

    docs: text and any other columns; one named personal_data is replaced. start and end count
    code points. Spans that aren't strict come from the judge and overlap no other span. A null or
    empty text has none. Whole texts are read.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        out = []
        for text in texts.to_pylist():
            strict = strict_spans(text or "")
            spans = list(strict)
            if judge.thresholds and (proposed := set(proposed_spans(text or ""))):
                taken = bytearray(len(text))
                for span in strict:
                    _mark(taken, span)
                new = (span for span in proposed if span[0] in judge.thresholds and _free(taken, span))
                for score, span in sorted(((judge.score(features(text, span)), span) for span in new), reverse=True):
                    if score >= judge.thresholds[span[0]] and _free(taken, span):
                        spans.append(span)
                        _mark(taken, span)
            known = set(strict)
            rows = ((span, span in known) for span in sorted(spans))
            out.append([{"kind": KINDS[k], "start": a, "end": b, "strict": s} for (k, a, b), s in rows])
        return [pa.array(out, _FOUND)]

    return append(docs, "text", "personal_data array<struct<kind:string,start:long,end:long,strict:boolean>>", compute)
