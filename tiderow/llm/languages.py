"""Language of every word by a linear-chain conditional random field.

A word's features are its letter trigrams, its first and last letters (affixes)
and the word itself (lexicon).  Learned transitions say how readily a sentence
switches language.  The forward-backward algorithm gives every word of
code-switched text its probability per language; a document takes the language
with the largest share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiderow.llm.texts import map_texts

UNDETERMINED = "und"
#: Documents per language that the model is learned from.
SAMPLE = 300
#: Hashed features, training sentences, their words, and steps of the fit.
BUCKETS = 1 << 17
SENTENCES, WORDS, STEPS = 4000, 24, 15
#: A chain is a sentence or line.  Pieces of this many words run side by side, whatever the length of their chain.
PIECE = 128
#: Characters that are scored at once.
CHUNK = 1 << 19


@cache
def kinds_of_characters() -> np.ndarray:
    """1 for letters and 2 for sentence ends, by code point."""
    kinds = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    kinds[[ord(c) for c in "\n.!?。"]] = 2
    return kinds


def bucket(*parts: np.ndarray) -> np.ndarray:
    """Feature number of a tuple of code points."""
    key = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        key = (key + part) * np.uint64(0x9E3779B97F4A7C15)
    return (key >> np.uint64(64 - 17)).astype(np.int32)


@dataclass
class Words:
    """Features of the words of some texts."""

    trigrams: np.ndarray  # feature of each letter
    first: np.ndarray     # where each word's letters begin among them
    others: np.ndarray    # affixes and lexicon entry of each word
    text: np.ndarray      # the text each word is in
    chain: np.ndarray     # the sentence each word is in

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.trigrams], self.first) + weights[self.others].sum(1)


def read_words(texts: list[str]) -> Words:
    data = "\n".join(texts).lower() + "\n"
    # Lower-casing may lengthen a text, so texts are counted afterwards.
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    code = np.frombuffer(data.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    kind = kinds_of_characters()[code]
    letter = kind == 1
    code[~letter] = 0
    edge = np.flatnonzero(np.diff(letter, prepend=False))
    start, end = edge[::2], edge[1::2]
    at = np.flatnonzero(letter)
    # The text ends with a line end, so the neighbours of a letter exist; index -1 is that end.
    trigrams = bucket(code[at - 1], code[at], code[at + 1])
    two, last = np.minimum(start + 1, end - 1), np.maximum(end - 2, start)
    places = np.cumsum(code * np.uint64(0x9E3779B97F4A7C15) ^ (code << np.uint64(29)), dtype=np.uint64)
    lexicon = places[end - 1] - places[start - 1] if len(start) else start.astype(np.uint64)
    one = np.ones(len(start), np.uint64)
    others = np.stack([bucket(one, code[start], code[two]), bucket(one * 2, code[last], code[end - 1]),
                       bucket(one * 3, lexicon, (end - start).astype(np.uint64))], 1)
    return Words(trigrams, np.searchsorted(at, start), others, np.searchsorted(ends, start, "right"),
                 np.cumsum(kind == 2)[start])


def pass_on(write: np.ndarray, move: np.ndarray, begin: np.ndarray, lengths: np.ndarray,
            first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each piece of a chain is told by the words before it and by those after it.

    A matrix says how a piece turns what it is told into what the next one is told,
    so that only these matrices, and not the words, are gone through in order.
    """
    ahead, back = np.ones((2, len(begin), len(move)))
    among = np.repeat(count > 1, count)
    row, at = np.cumsum(among) - 1, begin[among]
    through = write[at][:, None, :] * np.eye(len(move))
    for t in range(1, PIECE if len(at) else 0):
        active = lengths[among] > t
        step = through[active] @ move * write[at[active] + t][:, None, :]
        through[active] = step / step.sum((1, 2), keepdims=True)
    for k in range(1, count.max(initial=0)):
        to = first[count > k] + k
        told = np.einsum("pi,pij->pj", ahead[to - 1], through[row[to - 1]]) @ move
        ahead[to] = told / told.sum(1, keepdims=True)
    for k in range(count.max(initial=0) - 1, 0, -1):
        to = first[count > k] + k
        told = np.einsum("pij,pj->pi", through[row[to]], back[to]) @ move.T
        back[to - 1] = told / told.sum(1, keepdims=True)
    return ahead, back


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word, and expected moves between labels.

    ``scores`` holds the words of all chains in order, ``lengths`` the words of
    each chain.  All chains, and all pieces of long ones, take their t-th step together.
    """
    write = np.exp(scores - scores.max(1, keepdims=True)) + 1e-12
    move = np.exp(moves)
    count = -(-lengths // PIECE)
    final = np.cumsum(count) - 1
    first = final - count + 1
    pieces = np.full(int(count.sum()), PIECE)
    pieces[final] = lengths - (count - 1) * PIECE
    begin = np.cumsum(pieces) - pieces
    told_ahead, told_back = pass_on(write, move, begin, pieces, first, count)

    order = np.argsort(-pieces, kind="stable")
    start = begin[order]
    active = np.searchsorted(-pieces[order], -np.arange(pieces.max(initial=0)), "left")
    ahead, back = np.empty_like(write), np.ones_like(write)
    back[begin + pieces - 1] = told_back
    for t, n in enumerate(active):
        at = start[:n] + t
        here = write[at] * (ahead[at - 1] @ move if t else told_ahead[order])
        ahead[at] = here / here.sum(1, keepdims=True)

    def step_back(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = write[at + 1] * back[at + 1]
        step = after @ move.T
        scale = (ahead[at] * step).sum(1, keepdims=True)
        return step / step.sum(1, keepdims=True), (ahead[at] / scale).T @ after * move

    expected = np.zeros_like(moves)
    for t in range(len(active) - 2, -1, -1):
        at = start[:active[t + 1]] + t
        back[at], some = step_back(at)
        expected += some
    expected += step_back(np.delete(begin, first) - 1)[1]  # moves from one piece to the next
    chance = ahead * back
    return chance / chance.sum(1, keepdims=True), expected


@dataclass
class LanguageModel:
    """Feature weights and transition scores of a conditional random field."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def label(self, texts: list[str]) -> list[tuple[str, float, np.ndarray]]:
        """Language, its share, and the label probabilities of the words, by text."""
        if not texts:
            return []
        words = read_words(texts)
        if not len(words.text) or not self.languages:
            return [(UNDETERMINED, 0.0, np.zeros((0, len(self.languages))))] * len(texts)
        chances, _ = forward_backward(words.scores(self.weights), chain_lengths(words), self.moves)
        bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
        out = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            share = chances[a:b].mean(0) if b > a else np.zeros(1)
            out.append((self.languages[share.argmax()] if b > a else UNDETERMINED, min(1.0, float(share.max())), chances[a:b]))
        return out

    def label_all(self, texts: list[str]) -> list[tuple[str, float, np.ndarray]]:
        """:meth:`label` in chunks of bounded size."""
        out, some, size = [], [], 0
        for text in texts:
            if some and size + len(text) > CHUNK:
                out += self.label(some)
                some, size = [], 0
            some.append(text)
            size += len(text)
        return out + self.label(some)


def chain_lengths(words: Words) -> np.ndarray:
    """Words of each sentence."""
    return np.diff(np.flatnonzero(np.diff(words.chain, prepend=-1)), append=len(words.chain))


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text, lang`` rows, at most ``sample`` documents a language.

    The documents whose id digests come first are used.  Training sentences are
    spliced from runs of words in different languages, so the labels of their
    words are known and switches occur.  Without labelled text the model knows
    no language and calls every text undetermined.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and text is not null").select("doc_id", "lang").distinct()
              .withColumn("n", F.row_number().over(first)).where(F.col("n") <= sample).select("doc_id"))
    rows = sorted((r.lang, r.doc_id, r.text) for r in docs.select("doc_id", "lang", "text").where("lang is not null and text is not null")
                  .join(F.broadcast(chosen.distinct()), "doc_id").dropDuplicates(["doc_id"]).collect())
    languages = sorted({lang for lang, _, _ in rows})
    n = len(languages)
    weights, moves = np.zeros((BUCKETS, n), np.float32), np.zeros((n, n))
    words = read_words([text for _, _, text in rows]) if rows else None
    if words is None or not len(words.text):
        return LanguageModel([], weights[:, :0], moves[:0, :0])
    label = np.searchsorted(languages, [lang for lang, _, _ in rows])[words.text]

    # Sentences: runs of eight words, each from a document of any language.
    rng, run = np.random.default_rng(0), 8
    by_label = [np.flatnonzero(label == k) for k in range(n)]
    known = [k for k in range(n) if len(by_label[k])]
    picked = rng.choice(known, (SENTENCES, WORDS // run))
    same = rng.random(picked.shape) < 0.7
    for i in range(1, picked.shape[1]):
        picked[:, i] = np.where(same[:, i], picked[:, i - 1], picked[:, i])
    start = np.array([by_label[k][rng.integers(len(by_label[k]))] for k in picked.ravel()])
    chosen_words = (np.minimum(start, len(label) - run)[:, None] + np.arange(run)).ravel()
    truth = np.eye(n)[label[chosen_words]]
    lengths = np.full(SENTENCES, WORDS)

    letters = np.diff(words.first, append=len(words.trigrams))[chosen_words]
    to = np.cumsum(letters)
    trigrams = words.trigrams[np.arange(to[-1]) + np.repeat(words.first[chosen_words] - to + letters, letters)]
    taken = Words(trigrams, to - letters, words.others[chosen_words], words.text[chosen_words], words.chain[chosen_words])
    true_moves = np.einsum("sti,stj->ij", *(truth.reshape(SENTENCES, WORDS, n)[:, s] for s in (slice(None, -1), slice(1, None))))

    # Each feature has a step of its own that shrinks with its past gradients.
    past, past_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(STEPS):
        chance, expected = forward_backward(taken.scores(weights), lengths, moves)
        slope = truth - chance
        up = np.stack([np.bincount(trigrams, np.repeat(slope[:, k], letters), BUCKETS)
                       + np.bincount(taken.others.ravel(), np.repeat(slope[:, k], taken.others.shape[1]), BUCKETS)
                       for k in range(n)], 1) / len(truth)
        up_moves = (true_moves - expected) / len(truth)
        past += up ** 2
        past_moves += up_moves ** 2
        weights += (0.3 * up / np.sqrt(past)).astype(np.float32)
        moves += 0.3 * up_moves / np.sqrt(past_moves)
    return LanguageModel(languages, weights, moves)


def document_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``lang_pred``, ``score`` and ``certainty`` (both 0 to 1) of every text.

    The score is the language's share of the words.  The certainty is the mean
    probability of each word's own language, so it is also high where languages mix.
    Texts that are null or have no letter are ``und`` with 0 for both.  Repeated rows
    give repeated rows, an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # as large as the feature table

    def start():
        def work(texts):
            found = shared.value.label_all(texts)
            return ([f[0] for f in found], [f[1] for f in found],
                    [min(1.0, float(f[2].max(1).mean())) if len(f[2]) else 0.0 for f in found])
        return work

    return map_texts(docs, start, [("lang_pred", "string"), ("score", "double"), ("certainty", "double")], keep)


def least_certainty(docs: DataFrame, model: LanguageModel) -> float:
    """The certainty below which a text is taken to be in none of the learned languages.

    ``docs`` are labelled texts that the model was not learned from.  The bound lies
    halfway between a mere guess and the lowest certainty of a text that is labelled
    right, so texts like these stay.  Without such texts it is 0.
    """
    found = document_languages(docs.where("lang is not null"), model, ("lang",))
    lowest = found.where("lang_pred = lang").agg(F.min("certainty")).first()[0]
    return 0.0 if lowest is None else (lowest + 1 / len(model.languages)) / 2
