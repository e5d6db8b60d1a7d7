"""Secrets in texts: known patterns, and formats inferred from labelled credentials.

All labelled credentials form a prefix tree with counts.  States whose ending and
next-character frequencies are statistically compatible are merged, which turns
the tree into a small probabilistic automaton per kind of credential.  Every
token of a text that is as long as a credential can be is then scored by how much
likelier an automaton writes it than ordinary text does.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiderow.llm.texts import bound_batches, free_spans, map_texts
from tiderow.session import run_folder

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Every match of it has one of these; looking for them first is much faster.
LABELS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "format")
#: Characters of tokens besides those of the labelled credentials.
TOKEN_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")
WORD = re.compile(r"[A-Za-z0-9+/_.=-]+")

#: A token is common when one text in so many holds it, and at least two different ones.
COMMON = 1000
#: Least log-likelihood ratio to ordinary tokens: they reach it less than once in a million.
EVIDENCE = math.log(1e6)
#: Least score of a credential, whatever the labelled ones reach.
LEAST_SCORE = 0.3
#: Characters seen before a pair of characters counts as much as how frequent the second is.
PRIOR = 20
#: Verdicts on tokens that a task remembers.
REMEMBERED = 1 << 17

#: The states of an automaton come from the beginnings that one labelled credential in so many shares.
SHARED = 300
#: Confidence of the test that two states differ.
ALPHA = 0.01
#: Probability that an automaton leaves for characters it has not seen in a state.
UNSEEN = 1e-4
#: Characters of ordinary tokens, all equally likely.
ORDINARY = math.log(1 / 65)

Span = tuple[str, int, int, int]


def known_secrets(text: str) -> list[Span]:
    """``(kind, start, end, value_start)`` of the known patterns, by start."""
    lower = text.lower()
    labelled = ASSIGN.finditer(text) if any(label in lower for label in LABELS) else ()
    spans = [("assign", m.start(), m.end(), m.start(2)) for m in labelled if m.end() - m.start(2) >= 6]
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        spans += [(kind, m.start(), m.end(), m.start()) for m in pattern.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


class OrdinaryTokens:
    """How ordinary text writes tokens: each character given the one before.

    ``pairs`` counts how often a character (a space at the start) comes before another.
    """

    def __init__(self, pairs: dict[tuple[str, str], int] | None = None):
        single, pairs, before = Counter(), pairs or {}, Counter()
        for (a, b), n in pairs.items():
            single[b] += n
            before[a] += n
        total = sum(single.values())
        self.any = {c: (n + 1) / (total + 65) for c, n in single.items()}
        self.unseen = 1 / (total + 65)
        self.pairs = {(a, b): math.log((n + PRIOR * self.any[b]) / (before[a] + PRIOR)) for (a, b), n in pairs.items()}
        self.before = before

    def __call__(self, token: str) -> float:
        """Log-likelihood of a token."""
        return sum(self.pairs[p] if (p := (a, b)) in self.pairs else
                   math.log(PRIOR * self.any.get(b, self.unseen) / (self.before[a] + PRIOR)) for a, b in zip(" " + token, token))


#: The state before a credential's first character, and the mark of its end.
ROOT, END = 0xCBF29CE484222325 >> 1, ""


def state_after(state: int, char: str) -> int:
    """The prefix tree's state behind ``char``: a digest of all characters so far (FNV-1a)."""
    return (state ^ ord(char)) * 0x100000001B3 & 0x7FFFFFFFFFFFFFFF


def count_prefixes(credentials: Iterable[str]) -> Counter:
    """How often each (state, character) of the prefix tree occurs, ends included."""
    counts = Counter()
    for credential in credentials:
        state = ROOT
        for char in credential:
            counts[state, char] += 1
            state = state_after(state, char)
        counts[state, END] += 1
    return counts


class Automaton:
    """Probabilistic automaton: how often a state is passed, ends and continues.

    It is learned from a list of credentials, or from the counts of their prefix tree.
    These may lack rare states: such a continuation is counted, but leads nowhere new.
    """

    def __init__(self, credentials: Sequence[str] = (), prefixes: dict[tuple[int, str], int] | None = None):
        self.passed: Counter = Counter()
        self.ended: Counter = Counter()
        self.next: defaultdict[int, dict[str, int | None]] = defaultdict(dict)
        self.count: Counter = Counter()  # of (state, character)
        self.plant(count_prefixes(credentials) if prefixes is None else prefixes)
        self.merge_states()
        self.describe(set().union(*credentials), min(map(len, credentials), default=1))
        #: Least score of a labelled credential, so that all but the oddest are found.
        scores = sorted(map(self.score, credentials))
        self.threshold = max(LEAST_SCORE, scores[len(scores) // 20]) if scores else math.inf
        self.ordinary, self.evidence = OrdinaryTokens(), EVIDENCE

    def plant(self, prefixes: dict[tuple[int, str], int]) -> None:
        """Number the states of the prefix tree in the order of their beginnings."""
        following = defaultdict(dict)
        for (state, char), n in prefixes.items():
            following[state][char] = n
        states, border = 0, [(ROOT, None, None)]
        while border:
            known, parent, by = border.pop()
            if parent is not None:
                self.next[parent][by] = states
            for char, n in sorted(following[known].items(), reverse=True):
                self.passed[states] += n
                if char == END:
                    self.ended[states] = n
                    continue
                self.count[states, char], self.next[states][char] = n, None
                if (child := state_after(known, char)) in following:
                    border.append((child, states, char))
            states += 1

    def describe(self, chars: set[str], least: int) -> None:
        """Set which tokens may be such a credential, by its characters and least length."""
        self.least = max(1, least)
        chars = {c for c in chars if not c.isspace()} | TOKEN_CHARS
        self.candidate = f"[{''.join(map(re.escape, sorted(chars)))}]{{{self.least},}}"

    def walk(self, credentials: Iterable[str]) -> Counter:
        """How often each (state, character) of the automaton occurs in ``credentials``, ends included."""
        counts = Counter()
        for credential in credentials:
            state = 0
            for char in credential:
                counts[state, char] += 1
                state = self.after(state, char)
            counts[state, END] += 1
        return counts

    def recount(self, counts: dict[tuple[int, str], int]) -> None:
        """Take the frequencies of all states from what :meth:`walk` counted."""
        self.passed, self.ended, self.count = Counter(), Counter(), Counter()
        for (state, char), n in counts.items():
            self.passed[state] += n
            if char == END:
                self.ended[state] = n
            else:
                self.count[state, char] = n

    def after(self, state: int, char: str) -> int:
        """The next state; a character that leads nowhere leaves the state as it is."""
        following = self.next[state].get(char) if state in self.next else None
        return state if following is None else following

    def ratio(self, token: str) -> float:
        """Log-likelihood ratio to tokens as the ordinary texts write them."""
        return (self.score(token) + ORDINARY) * len(token) - self.ordinary(token)

    def explains(self, token: str) -> bool:
        return len(token) >= self.least and self.score(token) >= self.threshold and self.ratio(token) >= self.evidence

    def differ(self, a: int, b: int, x: int, y: int) -> bool:
        """Whether x of a and y of b can't be draws at the same rate (Hoeffding)."""
        return abs(x / a - y / b) > math.sqrt(0.5 * math.log(2 / ALPHA)) * (a ** -0.5 + b ** -0.5)

    def compatible(self, red: int, blue: int) -> bool:
        pairs = [(red, blue)]
        while pairs:
            r, b = pairs.pop()
            n, m = self.passed[r], self.passed[b]
            if self.differ(n, m, self.ended[r], self.ended[b]):
                return False
            for char in self.next[r].keys() | self.next[b].keys():
                if self.differ(n, m, self.count[r, char], self.count[b, char]):
                    return False
                after = self.next[r].get(char), self.next[b].get(char)
                if None not in after:
                    pairs.append(after)
        return True

    def fold(self, red: int, blue: int) -> None:
        """Add the tree below ``blue`` to ``red``."""
        pairs = [(red, blue)]
        while pairs:
            r, b = pairs.pop()
            self.passed[r] += self.passed.pop(b, 0)
            self.ended[r] += self.ended.pop(b, 0)
            for char, child in self.next.pop(b, {}).items():
                self.count[r, char] += self.count.pop((b, char))
                if self.next[r].get(char) is None:
                    self.next[r][char] = child
                elif child is not None:
                    pairs.append((self.next[r][char], child))

    def merge_states(self) -> None:
        """Merge each state next to the kept ones into the first compatible one."""
        kept = [0]
        while True:
            border = [(-self.passed[child], state, char) for state in kept
                      for char, child in self.next[state].items() if child is not None and child not in kept]
            if not border:
                return
            _, state, char = min(border)
            child = self.next[state][char]
            same = next((k for k in kept if self.compatible(k, child)), None)
            if same is None:
                kept.append(child)
            else:
                self.next[state][char] = same
                self.fold(same, child)

    def score(self, token: str) -> float:
        """Log-likelihood ratio to ordinary tokens, per character."""
        state, total = 0, 0.0
        for char in token:
            seen = self.count.get((state, char), 0)
            total += math.log(max(UNSEEN, seen / max(1, self.passed[state]))) - ORDINARY
            state = self.after(state, char)
        return total / max(1, len(token))


def token_counts(docs: DataFrame) -> DataFrame:
    """``token, n, several``: every token outside known secrets, how many texts hold it, and whether these differ."""
    def tokens(text: str) -> set[str]:
        if known := known_secrets(text):
            words = {text[a:b] for a, b in free_spans([m.span() for m in WORD.finditer(text)], [s[1:3] for s in known])}
        else:
            words = set(WORD.findall(text))
        return {w.strip(".") for w in words} - {""}

    schema = pa.schema([("token", pa.string()), ("n", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Counter(batch.column(0).to_pylist())
            found = sorted(((crc32(text.encode()), n, tokens(text)) for text, n in texts.items()), key=lambda f: f[0])
            held, first, last = Counter(), {}, {}
            for digest, n, some in found:
                for _ in range(n):
                    held.update(some)
                last.update(dict.fromkeys(some, digest))
            for digest, _, some in reversed(found):
                first.update(dict.fromkeys(some, digest))
            yield pa.RecordBatch.from_pydict({"token": list(held), "n": list(held.values()), "first": [first[t] for t in held],
                                              "last": [last[t] for t in held]}, schema)

    bound_batches(docs)
    parts = docs.where("text is not null").select("text").mapInArrow(run, "token string, n bigint, first bigint, last bigint")
    return parts.groupBy("token").agg(F.sum("n").alias("n"), (F.min("first") < F.max("last")).alias("several"))


def pair_counts(tokens: DataFrame) -> dict[tuple[str, str], int]:
    """How often each character comes before another in ``token``, each token ``n`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = Counter()
        for batch in batches:
            for token, n in zip(*(c.to_pylist() for c in batch.columns)):
                for pair in zip(" " + token, token):
                    pairs[pair] += n
        yield pa.RecordBatch.from_pydict({"a": [a for a, _ in pairs], "b": [b for _, b in pairs], "n": list(pairs.values())},
                                         pa.schema([("a", pa.string()), ("b", pa.string()), ("n", pa.int64())]))

    found = tokens.select("token", "n").mapInArrow(run, "a string, b string, n bigint")
    return {(r.a, r.b): r.n for r in found.groupBy("a", "b").agg(F.sum("n").alias("n")).collect()}


def calibrate(formats: list[Automaton], docs: DataFrame) -> None:
    """Compare with the ordinary tokens of all ``docs`` from now on, and reject all but the oddest of them.

    Common tokens, numbers and words are ordinary.  Credentials that no pattern
    knows may be among the tokens, but hardly in many texts.
    """
    folder = run_folder(docs.sparkSession, "ordinary_tokens")
    token_counts(docs).write.option("compression", "zstd").parquet(folder)
    tokens, least = docs.sparkSession.read.parquet(folder), max(2, docs.where("text is not null").count() // COMMON)
    repeated = (F.col("several") & (F.col("n") >= least)) | F.col("token").rlike("^[0-9]+$")
    ordinary = OrdinaryTokens(pair_counts(tokens.where(repeated | F.col("token").rlike("^[A-Za-z]+$"))))
    for one in formats:
        one.ordinary = ordinary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = [(i, one.ratio(t)) for t in batch.column(0).to_pylist() for i, one in enumerate(formats)
                    if len(t) >= one.least and one.score(t) >= one.threshold]
            yield pa.RecordBatch.from_pydict({"format": [i for i, _ in some], "ratio": [r for _, r in some]},
                                             pa.schema([("format", pa.int32()), ("ratio", pa.float64())]))

    known = tokens.where(repeated).select("token")
    odd = known.count() // 10_000
    reached = known.mapInArrow(run, "format int, ratio double").where(F.col("ratio") >= EVIDENCE)
    for i, one in enumerate(formats):
        oddest = reached.where(F.col("format") == i).orderBy(F.desc("ratio")).limit(odd + 1)
        n, ratio = oddest.agg(F.count("*"), F.min("ratio")).first()
        if n > odd:
            one.evidence = ratio + 1e-9


def counted(credentials: DataFrame, count: Callable[[str, list[str]], dict[tuple[int, str], int]]) -> DataFrame:
    """``kind, state, char, n``: the sums of what ``count`` finds in credentials of a kind."""
    schema = pa.schema([("kind", pa.string()), ("state", pa.int64()), ("char", pa.string()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_kind = defaultdict(list)
            for kind, credential in zip(*(c.to_pylist() for c in batch.columns)):
                by_kind[kind].append(credential)
            for kind, some in by_kind.items():
                found = count(kind, some)
                yield pa.RecordBatch.from_pydict({"kind": [kind] * len(found), "state": [s for s, _ in found],
                                                  "char": [c for _, c in found], "n": list(found.values())}, schema)

    parts = credentials.select("kind", "credential").mapInArrow(run, "kind string, state bigint, char string, n bigint")
    return parts.groupBy("kind", "state", "char").agg(F.sum("n").alias("n"))


def by_kind_of(counts: DataFrame) -> dict[str, dict[tuple[int, str], int]]:
    found = defaultdict(dict)
    for r in counts.collect():
        found[r.kind][r.state, r.char] = r.n
    return found


def set_thresholds(formats: dict[str, Automaton], credentials: DataFrame) -> None:
    """Accept the scores that all but the oddest twentieth of each kind's credentials reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, some = (c.to_pylist() for c in batch.columns)
            yield pa.RecordBatch.from_pydict({"kind": kinds, "score": [formats[k].score(c) for k, c in zip(kinds, some)]},
                                             pa.schema([("kind", pa.string()), ("score", pa.float64())]))

    scores = credentials.select("kind", "credential").mapInArrow(run, "kind string, score double")
    near = defaultdict(list)  # scores that are equal to three digits are counted together
    for r in scores.groupBy("kind", F.floor(F.col("score") * 1000)).agg(F.min("score").alias("score"), F.count("*").alias("n")).collect():
        near[r.kind].append((r.score, r.n))
    for kind, some in near.items():
        odd = sum(n for _, n in some) // 20
        for score, n in sorted(some):
            if odd < n:
                formats[kind].threshold = max(LEAST_SCORE, score)
                break
            odd -= n


def learn_formats(labelled: DataFrame, docs: DataFrame | None = None) -> list[Automaton]:
    """One automaton per kind from ``kind, credential`` rows, calibrated on the ordinary tokens of ``docs``.

    Every different credential counts, for the states, their frequencies and the
    threshold.  Only what many of them share, and sums, reach the driver, so its
    memory doesn't grow with the table.  Null credentials don't count.
    """
    spark, folder = labelled.sparkSession, run_folder(labelled.sparkSession, "credentials")
    labelled.where("credential is not null and kind is not null").select("kind", "credential").distinct().write.parquet(folder)
    credentials = spark.read.parquet(folder)
    kinds = credentials.groupBy("kind").agg(F.count("*").alias("all"), F.min(F.char_length("credential")).alias("least"))
    facts = {r.kind: r for r in sorted(kinds.collect())}
    if not facts:
        return []
    bound_batches(credentials)
    folder = run_folder(spark, "credential_prefixes")
    counted(credentials, lambda _, some: count_prefixes(some)).write.parquet(folder)
    prefixes = spark.read.parquet(folder)
    passed = prefixes.groupBy("kind", "state").agg(F.sum("n").alias("passed"))
    shared = passed.join(F.broadcast(kinds), "kind").where(F.col("passed") * SHARED >= F.col("all")).select("kind", "state")
    found = by_kind_of(prefixes.join(shared, ["kind", "state"], "left_semi"))
    formats = {kind: Automaton(prefixes=found[kind]) for kind in facts}
    for kind, counts in by_kind_of(counted(credentials, lambda kind, some: formats[kind].walk(some))).items():
        formats[kind].recount(counts)
    chars = prefixes.groupBy("kind").agg(F.collect_set("char").alias("chars"))
    for r in chars.collect():
        formats[r.kind].describe(set(r.chars) - {END}, facts[r.kind].least)
    set_thresholds(formats, credentials)
    if docs is not None:
        calibrate(list(formats.values()), docs)
    return list(formats.values())


def labelled_by_pattern(docs: DataFrame) -> DataFrame:
    """``kind, credential``: values that the known patterns find in all texts."""
    def start():
        return lambda texts: [[[f"{s[0]} {t[s[3]:s[2]]}" for s in known_secrets(t)] for t in texts]]

    found = map_texts(docs, start, [("found", "array<string>")])
    return found.select(F.explode("found").alias("one")).select(
        F.substring_index("one", " ", 1).alias("kind"), F.expr("substring(one, instr(one, ' ') + 1)").alias("credential"))


class TokenJudge:
    """Finds tokens that a learned format explains, and remembers its verdicts."""

    def __init__(self, formats: list[Automaton]):
        by_pattern = defaultdict(list)
        for one in formats:
            by_pattern[one.candidate].append(one)
        self.groups = [(re.compile(pattern), some, {}) for pattern, some in by_pattern.items()]

    def __call__(self, text: str) -> list[tuple[int, int]]:
        found = []
        for pattern, formats, verdicts in self.groups:
            for m in pattern.finditer(text):
                token = m.group()
                if token not in verdicts:
                    if len(verdicts) >= REMEMBERED:
                        verdicts.clear()
                    verdicts[token] = self.explained(token, formats)
                found += [(m.start() + a, m.start() + b) for a, b in verdicts[token]]
        return found

    def explained(self, token: str, formats: list[Automaton]) -> list[tuple[int, int]]:
        """The whole token, without the full stop of a sentence, or else those of its dotted parts that are explained."""
        whole = len(token.rstrip("."))
        for end in dict.fromkeys((whole, len(token))):
            if any(f.explains(token[:end]) for f in formats):
                return [(0, end)]
        if "." not in token[:whole]:
            return []
        return [m.span() for m in re.finditer(r"[^.]+", token) if any(f.explains(m.group()) for f in formats)]


def find_secrets(text: str, formats: list[Automaton] | TokenJudge) -> list[Span]:
    """Known patterns, and tokens beside them that a learned format explains."""
    spans, last = known_secrets(text), 0
    judge = formats if isinstance(formats, TokenJudge) else TokenJudge(formats)
    for start, end in sorted(free_spans(judge(text), [s[1:3] for s in spans]), key=lambda s: (s[0], -s[1])):
        if start >= last:
            spans.append(("format", start, end, start))
            last = end
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame, formats: list[Automaton], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``spans``, the secrets of every text by start.

    Offsets count code points, ends are exclusive, and ``value_start`` is where
    the secret itself begins.  Null and empty texts have an empty list.
    """
    def start():
        judge = TokenJudge(formats)
        return lambda texts: [[[dict(zip(("kind", "start", "end", "value_start"), s)) for s in find_secrets(t, judge)]
                               for t in texts]]

    return map_texts(docs, start, [("spans", "array<struct<kind:string,start:int,end:int,value_start:int>>")], keep)


def span_list(spans: str, kinds: Iterable[str] | None = None) -> Column:
    """``kind:start:end`` of spans, comma-joined."""
    column = F.col(spans)
    if kinds is not None:
        column = F.filter(column, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, formats: list[Automaton], mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with the value of every secret in ``text`` replaced by ``mark``.

    Columns stay as they are; a null text stays null.
    """
    def start():
        judge = TokenJudge(formats)

        def redacted(text: str) -> str:
            out, at = [], 0
            for _, _, end, value in sorted(find_secrets(text, judge), key=lambda s: s[3]):
                if value >= at:
                    out += [text[at:value], mark]
                at = max(at, end)
            return "".join(out) + text[at:]
        return lambda texts: [list(map(redacted, texts))]

    others = tuple(docs.columns)
    done = map_texts(docs, start, [("redacted text", "string")], keep=others)
    text = F.when(F.col("text").isNotNull(), F.col("redacted text")).alias("text")
    return done.select(*(text if c == "text" else F.col(f"`{c}`") for c in others))
