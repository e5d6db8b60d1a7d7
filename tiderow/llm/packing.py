"""Pack documents into training sequences beside documents they resemble.

Documents are dealt to shards by content: a sketch of its terms places each near
its closest centres, so related documents of any files share a shard.
Each shard has an inverted index with BM25 weights.  The document
that opens a window is the query; its best unused neighbours fill the window,
and what doesn't fit of the last one opens the next.  Only the last window of a
shard may stay short.  Document frequencies are those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.llm.texts import bound_batches, map_texts
from tiderow.llm.vocabulary import TokenizerFile
from tiderow.session import run_folder

WINDOW = 1024
#: Documents and tokens of a shard; it closes when it reaches either.
SHARD_DOCS, SHARD_TOKENS = 2048, 8_000_000
#: Length of a sketch, most centres, and most sketches that centres and bounds are learned from.
SKETCH, CENTRES, SAMPLE = 48, 1024, 1 << 17
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Weights are multiples of this.
WEIGHT_STEP = 2.0 ** -36
#: A term is common if more than one document in so many holds it; common terms are summed in blocks.
COMMON, TERM_BLOCK = 16, 512
#: Ends every document.
END_ID = 0


def as_ids(data: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(d, "<u4") for d in data.to_pylist()]


def document_frequencies(tokens: DataFrame) -> tuple[np.ndarray, int, int]:
    """Documents per token id, all documents, and all their tokens.

    Tasks count for themselves; what reaches the driver is as long as the vocabulary.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, total, holding, seen = 0, 0, np.zeros(0, np.int32), np.zeros(0, np.int8)
        for batch in batches:
            texts = as_ids(batch.column(0))
            missing = max((int(ids.max()) for ids in texts), default=0) + 1 - len(seen)
            if missing > 0:
                holding, seen = np.pad(holding, (0, missing)), np.pad(seen, (0, missing))
            for ids in texts:
                docs, total = docs + 1, total + len(ids)
                seen[:] = 0
                seen[ids] = 1
                holding += seen
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"id": np.append(at, [-1, -2]), "n": np.append(holding[at].astype(np.int64), [docs, total])})

    counts = {r.id: r.n for r in tokens.select("ids").mapInArrow(run, "id bigint, n bigint")
              .groupBy("id").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").collect()}
    docs, total = counts.pop(-1, 0), counts.pop(-2, 0)
    found = np.zeros(max(counts, default=0) + 1)
    found[list(counts)] = list(counts.values())
    return found, docs, total


class Index:
    """Inverted index of one shard with BM25 weights."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        lengths = np.array([len(d) for d in docs])
        self.size = len(docs)
        # Half as wide keys sort about twice as fast; any vocabulary up to two million ids fits.
        kind = np.uint32 if len(rarity) * len(docs) < 1 << 32 else np.uint64
        key = np.concatenate(docs).astype(kind) * kind(len(docs)) + np.repeat(np.arange(len(docs), dtype=kind), lengths)
        pairs, count = np.unique(key, return_counts=True)
        term, doc = (x.astype(np.int64) for x in np.divmod(pairs, kind(len(docs))))
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / max(1, mean_length))
        # Sums of such multiples are exact in any order, so equal documents have equal scores.
        weight = np.rint(rarity[term] * count * (SATURATION + 1) / (count + norm[doc]) / WEIGHT_STEP) * WEIGHT_STEP
        first = np.flatnonzero(np.diff(term, prepend=-1))
        held = np.diff(first, append=len(term))
        # Terms of many documents are summed for all pairs of documents at once, others have a list.
        common = held * COMMON > self.size
        inside = np.repeat(common, held)
        self.shared = self.shared_scores(np.repeat(np.arange(common.sum()), held[common]), doc[inside], weight[inside])
        self.doc, self.weight = doc[~inside], weight[~inside]
        self.last = np.cumsum(held[~common])
        self.first = self.last - held[~common]
        by_doc = np.argsort(self.doc.astype(np.min_scalar_type(self.size)), kind="stable")
        self.terms = np.repeat(np.arange(len(self.first)), held[~common])[by_doc]
        self.begin = np.append(0, np.cumsum(np.bincount(self.doc, minlength=self.size)))

    def shared_scores(self, row: np.ndarray, doc: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Scores of all documents for each document, over the terms numbered by ``row`` in order."""
        total = np.zeros((self.size, self.size))
        for start in range(0, int(row[-1]) + 1 if len(row) else 0, TERM_BLOCK):
            some = slice(*np.searchsorted(row, [start, start + TERM_BLOCK]))
            weights = np.zeros((int(row[some][-1]) + 1 - start, self.size))
            holds = np.zeros_like(weights)
            weights[row[some] - start, doc[some]] = weight[some]
            holds[row[some] - start, doc[some]] = 1
            total += holds.T @ weights
        return total

    def scores(self, doc: int) -> np.ndarray:
        """BM25 scores of all documents of the shard for all terms of this one."""
        terms = self.terms[self.begin[doc]:self.begin[doc + 1]]
        parts = [slice(a, b) for a, b in zip(self.first[terms].tolist(), self.last[terms].tolist())]
        if not parts:
            return self.shared[doc].copy()
        return self.shared[doc] + np.bincount(np.concatenate([self.doc[p] for p in parts]),
                                              np.concatenate([self.weight[p] for p in parts]), self.size)


def term_signs(rarity: np.ndarray) -> np.ndarray:
    """Random signs of each term, as heavy as it is rare."""
    signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (len(rarity), SKETCH))
    return signs * np.sqrt(rarity).astype(np.float32)[:, None]


def distinct(ids: np.ndarray) -> np.ndarray:
    """``np.unique`` of one document; sorting is faster than its hash table here."""
    ids = np.sort(ids)
    return ids[np.append(ids[1:] != ids[:-1], True)[:len(ids)]]


def sketches(docs: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Random projections of the documents' terms; near where BM25 scores are high."""
    return np.array([signs.take(distinct(ids), 0).sum(0) for ids in docs], np.float32).reshape(-1, SKETCH)


class Placement:
    """Deals documents to shards of about equal size by the centres next to their sketches."""

    def __init__(self, sample: np.ndarray, shards: int):
        self.middle = sample.mean(0) if len(sample) else np.zeros(SKETCH, np.float32)
        near = self.directions(sample)
        self.centres = near[:min(CENTRES, 4 * shards)]
        for _ in range(8 if shards > 1 else 0):
            some = near[:16 * len(self.centres)]
            own = (some @ self.centres.T).argmax(1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, own, some)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(length > 0, sums / np.maximum(length, 1e-9), self.centres)
        # Centres next to each other get numbers next to each other.
        at, left = 0, np.ones(len(self.centres), bool)
        order = []
        while left.any():
            at = int(np.where(left, self.centres @ self.centres[at], -np.inf).argmax())
            left[at] = False
            order.append(at)
        self.centres = self.centres[order]
        places = np.sort(self.places(sample, 0)) if shards > 1 else np.zeros(0)
        self.bounds = places[np.arange(1, shards) * len(places) // shards] if len(places) else places

    def directions(self, sketch: np.ndarray) -> np.ndarray:
        sketch = sketch - self.middle
        return sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def places(self, sketch: np.ndarray, first: int) -> np.ndarray:
        """Nearest centre, then the second; a fraction by row number parts a crowd of equals."""
        n, rows = len(self.centres), np.arange(len(sketch))
        close = self.directions(sketch) @ self.centres.T
        nearest = close.argmax(1)
        close[rows, nearest] = -np.inf
        return nearest * float(n) + close.argmax(1) + (first + rows) * 0.6180339887498949 % 1

    def shards(self, sketch: np.ndarray, first: int) -> np.ndarray:
        if not len(self.bounds):
            return np.zeros(len(sketch), np.int64)
        return np.searchsorted(self.bounds, self.places(sketch, first), "right").astype(np.int64)


def deal_by_content(tokens: DataFrame, rarity: Broadcast, total: int, length: int) -> DataFrame:
    """``tokens`` and their ``shard``; the rows of a shard are next to each other."""
    # A quarter of a shard's room is left, since bounds come from a sample.
    shards = max(1, -(-4 * total // (3 * SHARD_DOCS)), -(-4 * length // (3 * SHARD_TOKENS)))
    if shards == 1:
        return tokens.withColumn("shard", F.lit(0).cast("bigint")).coalesce(1)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = term_signs(rarity.value)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"sketch": [s.tobytes() for s in sketches(as_ids(batch.column(0)), signs)]})

    wanted = min(SAMPLE, 64 * shards)
    some = tokens.select("ids").sample(min(1.0, wanted / total), seed=0).mapInArrow(sketched, "sketch binary").toArrow()
    sample = np.frombuffer(b"".join(some.column(0).to_pylist()), np.float32).reshape(-1, SKETCH)
    sample = np.random.default_rng(0).permutation(sample)
    placement = tokens.sparkSession.sparkContext.broadcast(Placement(sample, shards))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, signs = 0, term_signs(rarity.value)
        for batch in batches:
            shard = placement.value.shards(sketches(as_ids(batch.column(1)), signs), first)
            first += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], names=[*batch.schema.names, "shard"])

    kind = dict(tokens.dtypes)["doc_id"]
    return (tokens.mapInArrow(dealt, f"doc_id {kind}, ids binary, shard bigint")
            .repartition(shards, "shard").sortWithinPartitions("shard"))


def fill_windows(docs: list[np.ndarray], index: Index, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of every piece, in order."""
    used = np.zeros(len(docs), bool)
    following, doc, start, sequence, offset = 0, -1, 0, 0, 0
    scores = None
    for _ in range(len(docs)):
        if scores is None and offset and doc >= 0:
            scores = index.scores(seed)
        if offset and scores is not None:
            scores[used] = -1
            doc = int(scores.argmax())
        if not offset or used[doc] or scores[doc] <= 0:
            while used[following]:
                following += 1
            doc = following
        used[doc], start = True, 0
        if not offset:
            seed, scores = doc, None
        while start < len(docs[doc]):
            length = min(window - offset, len(docs[doc]) - start)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, seed, scores = sequence + 1, 0, doc, None


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, ids, doc_tokens, sequence_id, offset`` of every piece.

    ``ids`` are little-endian unsigned 32-bit integers.  Every document ends with
    id 0, also a null or empty one, and each of its ids lies in exactly one
    piece.  Repeated rows are packed like different documents.  The pieces of a
    sequence are in one partition, next to each other.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    tokenizer, end = TokenizerFile(spark, tokenizer_path), np.array([END_ID], "<u4").tobytes()

    def start():
        encode = tokenizer.encoder()
        return lambda texts: [[ids + end for ids in encode(texts)]]

    map_texts(docs, start, [("ids", "binary")]).write.option("compression", "zstd").parquet(folder)
    kind = dict(docs.dtypes)["doc_id"]
    tokens = spark.read.schema(f"doc_id {kind}, ids binary").parquet(folder)
    holding, total, length = document_frequencies(tokens)
    rarity = spark.sparkContext.broadcast(np.log1p((total - holding + 0.5) / (holding + 0.5)))
    mean_length = length / max(1, total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def packed(names: list, texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            pieces = list(fill_windows(texts, Index(texts, rarity.value, mean_length), window))
            for i in range(0, len(pieces), 10_000):
                doc, start, length, sequence, offset = zip(*pieces[i:i + 10_000])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([names[d] for d in doc], id_type), "start": pa.array(start, pa.int64()),
                    "ids": pa.array([texts[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
                    "doc_tokens": pa.array([len(texts[d]) for d in doc], pa.int64()),
                    "sequence_id": pa.array([first + s for s in sequence], pa.int64()),
                    "offset": pa.array(offset, pa.int64())})
            first += pieces[-1][3] + 1

        names, texts, size, id_type, open_shard = [], [], 0, pa.int64(), None
        for batch in batches:
            id_type = batch.column(0).type
            for name, ids, shard in zip(batch.column(0).to_pylist(), as_ids(batch.column(1)), batch.column(2).to_pylist()):
                if texts and shard != open_shard:
                    yield from packed(names, texts)
                    names, texts, size = [], [], 0
                open_shard = shard
                names.append(name)
                texts.append(ids)
                size += len(ids)
                if len(texts) == SHARD_DOCS or size >= SHARD_TOKENS:
                    yield from packed(names, texts)
                    names, texts, size = [], [], 0
        if texts:
            yield from packed(names, texts)

    bound_batches(docs)
    return deal_by_content(tokens, rarity, total, length).mapInArrow(run, f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
