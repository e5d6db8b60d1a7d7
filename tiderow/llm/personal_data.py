"""Personal data in texts: known patterns, and candidates that boosted trees accept.

Generators with high recall propose spans that may overlap: anything shaped
like an address, and any long run of digits and separators.  Boosted trees
score each by its format and by the characters around it.  They learn from
confirmed spans that are rewritten, in their own context, into formats the known
patterns don't define, and from candidates that can't be personal data.  A
threshold is calibrated on texts kept out of the fit.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.llm.boosting import BoostedTrees
from tiderow.llm.texts import free_spans, map_texts

KINDS = ("email", "ip", "card", "phone", "model")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are taken whole, so that a very long one is read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Candidates that are proposed beside the known patterns.
ADDRESS_LIKE = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}"
                          r"(?:(?:\.|\x20\.\x20|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]{1,63})+")
NUMBER_LIKE = re.compile(r"\+?\(?[0-9](?:[\x20().:/-]{0,2}[0-9]){6,}")
AT_SIGN = re.compile(r"@|\(at\)|\[at\]")
DATE = re.compile(r"(?:19|20)[0-9]{2}([./-]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])(?![0-9]{3})"
                  r"|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])")
ANNOUNCED = re.compile(r"tel|fon|call|fax|mail|card|addr", re.I)
#: Other ways to write the at sign and the dots of an address, and to part the digits of a number.
ADDRESS_SIGNS = (("(at)", "(dot)"), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", " [dot] "), (" (at) ", "."), (" @ ", "."))
CARD_SIGNS, PHONE_SIGNS = (".", "/", "  "), ("-", ".", " ", "/", "")
#: Characters around a span that its candidate and features depend on.
CONTEXT = 80

#: Texts that the trees are fitted on, and the share of accepted candidates that must be right.
SAMPLE = 4000
PRECISION = 0.99
#: Least probability of an accepted candidate, however well the calibration goes.
LEAST = 0.9

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from the at sign outwards: linear in the text's length."""
    found, last = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append((start, last))
    return found


def known_personal_data(text: str) -> list[Span]:
    """``(kind, start, end)`` of the known patterns that pass their checks."""
    spans = [("email", *s) for s in emails(text)]
    # int() refuses very long digit strings; leading zeros don't count.
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text)
                    if 9 <= sum("0" <= c <= "9" for c in m.group()) <= 15]


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that may be personal data."""
    spans = [m.span() for m in NUMBER_LIKE.finditer(text)]
    if AT_SIGN.search(text):
        spans += [m.span() for m in ADDRESS_LIKE.finditer(text)]
    return spans


def card_like(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def rewritten(kind: str, span: str) -> list[str]:
    """A span of a known kind in formats that its pattern doesn't define."""
    if kind == "email":
        name, host = span.split("@")
        return [name + at + host.replace(".", dot) for at, dot in ADDRESS_SIGNS]
    groups = re.findall(r"[0-9]+", span)
    if kind == "card":
        digits = "".join(groups)
        return [sign.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for sign in CARD_SIGNS]
    if kind == "phone":
        # Also without the country's number, where enough digits remain.
        home = re.sub(r"^[0-9]+[^0-9(]*", "", span[1:])
        return list(dict.fromkeys([span[1:], *(sign.join(groups) for sign in PHONE_SIGNS),
                                   *([home] if sum(map(len, groups[1:])) >= 9 else [])]))
    return []


def may_be_personal(text: str, start: int, end: int) -> bool:
    """Whether a candidate that no known pattern confirms may still be personal data.

    A bare run of digits looks like any other number, so it only may be if the
    words before it announce one.
    """
    span = text[start:end]
    if AT_SIGN.search(span):
        return True
    digits = re.sub("[^0-9]", "", span)
    if text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum() or DATE.match(span):
        return False
    return card_like(digits) or 9 <= len(digits) <= 15 and not IP.fullmatch(span) and (
        len(digits) < len(span) or bool(ANNOUNCED.search(text[max(0, start - 12):start])))


def examples(text: str) -> list[tuple[int, list[float]]]:
    """``(label, features)`` of candidates like those that the trees will judge.

    Confirmed spans count as personal data in each format they are rewritten to.
    Card numbers with a wrong check digit are rewritten alike and count as
    others, and so do candidates that can't be personal data.  Those that may
    be, though no pattern confirms them, teach nothing.
    """
    known = known_personal_data(text)
    found = [(0, features(text, *c)) for c in free_spans(candidates(text), [k[1:] for k in known])
             if not may_be_personal(text, *c)]
    wrong = [("card", *m.span()) for m in CARD.finditer(text)
             if 13 <= len(digits := re.sub("[^0-9]", "", m.group())) <= 19 and not passes_luhn(digits)]
    for label, spans in ((1, known), (0, wrong)):
        for kind, start, end in spans:
            before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
            for other in rewritten(kind, text[start:end]):
                changed, span = before + other + after, (len(before), len(before) + len(other))
                if span in free_spans(candidates(changed), [k[1:] for k in known_personal_data(changed)]):
                    found.append((label, features(changed, *span)))
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """Format of a span, whether its digits pass the check of card numbers, and its context."""
    span, before, after = text[start:end], text[max(0, start - 12):start], text[end:end + 2]
    groups = [len(g) for g in re.findall(r"[0-9]+", span)] or [0]
    letters = sum(map(str.isalpha, span))
    return [end - start, sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1], letters,
            span.count("."), span.count("-"), span.count(" "), span.count(":") + span.count("/"), span.count("("),
            span[0] == "+", "@" in span, AT_SIGN.search(span) is not None, card_like(re.sub("[^0-9]", "", span)), before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in "=:#/_-" and before != "",
            sum(map(str.isdigit, before)), bool(ANNOUNCED.search(before))]


@dataclass
class CandidateModel:
    """Scores candidates and accepts those at or above its threshold."""

    trees: BoostedTrees | None = None
    threshold: float = math.inf

    def accepted(self, text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
        if not spans or self.trees is None or self.threshold > 1:
            return []
        scores = self.trees(np.array([features(text, *s) for s in spans], float))
        return [s for s, p in zip(spans, scores) if p >= self.threshold]


def fit_candidates(docs: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> CandidateModel:
    """Fit on at most ``sample`` texts, those whose id digests come first.

    With examples of one class only, nothing beside the known patterns is accepted.
    """
    chosen = (docs.where("text is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def start():
        def labelled(text):
            return [" ".join(str(float(x)) for x in (label, *values)) for label, values in examples(text)]
        return lambda texts: [list(map(labelled, texts))]

    found = map_texts(docs.where("text is not null").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), start, [("found", "array<string>")])
    found = found.select("doc_id", F.explode("found").alias("one")).orderBy("doc_id", "one").collect()
    rows = np.array([[float(x) for x in r.one.split()] for r in found])
    if not len(rows) or len(set(rows[:, 0])) < 2:
        return CandidateModel()
    # All examples of a text are on one side.
    fit = np.cumsum([i > 0 and r.doc_id != found[i - 1].doc_id for i, r in enumerate(found)]) % 3 > 0
    if len(set(rows[fit, 0])) < 2 or fit.all():
        return CandidateModel()
    trees = BoostedTrees(rows[fit, 1:], rows[fit, 0])
    scores, right = trees(rows[~fit, 1:]), rows[~fit, 0]
    order = np.argsort(-scores, kind="stable")
    share = right[order].cumsum() / np.arange(1, len(order) + 1)
    last = np.flatnonzero((share >= precision) & (np.diff(scores[order], append=-1) < 0))
    return CandidateModel(trees, max(LEAST, float(scores[order][last[-1]])) if len(last) else math.inf)


def find_personal_data(text: str, model: CandidateModel) -> list[Span]:
    """Known patterns by kind, then candidates beside them that the model accepts."""
    spans, last = known_personal_data(text), 0
    for start, end in sorted(model.accepted(text, free_spans(candidates(text), [s[1:] for s in spans]))):
        if start >= last:
            spans.append(("model", start, end))
            last = end
    return spans


def personal_data_spans(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """``doc_id`` and ``spans``, the personal data of every text by kind and start.

    Offsets count code points and ends are exclusive.  Null and empty texts have
    an empty list; repeated rows give repeated rows.
    """
    def start():
        return lambda texts: [[[{"kind": k, "start": a, "end": b, "value_start": a}
                                for k, a, b in find_personal_data(t, model)] for t in texts]]

    return map_texts(docs, start, [("spans", "array<struct<kind:string,start:int,end:int,value_start:int>>")])
