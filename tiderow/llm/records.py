"""Token ids in length-delimited binary records, the files that training loaders stream.

A record is the length of its data in bytes (64 bits), a masked CRC-32C of that
length, the data, and a masked CRC-32C of the data, all little-endian.  The data
are one document's token ids as unsigned integers of 16 or 32 bits.  An index table beside
the files tells where each record lies, so records can also be read in any order.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiderow.llm.texts import bound_batches
from tiderow.llm.vocabulary import TokenizerFile

#: Bits of the CRC-32C polynomial, lowest power first, and what the mask adds.
POLYNOMIAL, MASK = np.uint32(0x82F63B78), np.uint32(0xA282EAD8)
#: Words (of 16 bits) that a checksum takes one by one before blocks are joined (a power of two).
BLOCK = 64
#: Words of a record besides its data, those before it, and bytes that are read at once.
FRAME, BEFORE, READ = 8, 6, 16 << 20


@cache
def skip(power: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``2 ** power`` zero words make of a checksum: a table for each half of its bits."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if power:
        bits = after(power - 1, after(power - 1, bits))
    else:
        for _ in range(16):
            bits = (bits >> np.uint32(1)) ^ (POLYNOMIAL * (bits & np.uint32(1)))
    tables = []
    for half in (bits[:16], bits[16:]):
        table = np.zeros(1, np.uint32)
        for bit in half:
            table = np.concatenate([table, table ^ bit])
        tables.append(table)
    return tables[0], tables[1]


def after(power: int, state: np.ndarray) -> np.ndarray:
    """Checksums after ``2 ** power`` further zero words."""
    low, high = skip(power)
    return low[state & np.uint32(0xFFFF)] ^ high[state >> np.uint32(16)]


def moved(state: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Checksums after as many zero words as given for each; changes them in place."""
    for power in range(int(words.max(initial=0)).bit_length()):
        some = (words >> power & 1) == 1
        if some.any():
            state[some] = after(power, state[some])
    return state


def masked_checksums(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive runs of words; ``sizes`` are at least 1.

    All runs advance together: each is cut into blocks that end with it, and the
    blocks' checksums are moved to the end of the run and added.
    """
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(ends[-1] * BLOCK, np.uint16)
    padded[np.arange(len(words)) + np.repeat(ends * BLOCK - np.cumsum(sizes), sizes)] = words
    state = np.zeros(ends[-1], np.uint32)
    for column in np.ascontiguousarray(padded.reshape(-1, BLOCK).T):
        state = after(0, state ^ column)
    moved(state, (np.repeat(ends, blocks) - 1 - np.arange(len(state))) * BLOCK)
    # A checksum starts with all bits set, which move on with every word.
    whole = ~(np.bitwise_xor.reduceat(state, ends - blocks) ^ moved(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes))
    return ((whole >> np.uint32(15)) | (whole << np.uint32(17))) + MASK


def framed(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Records of consecutive runs of words."""
    out = np.empty(len(words) + FRAME * len(sizes), "<u2")
    starts = (np.cumsum(sizes + FRAME) - sizes - FRAME)[:, None]
    lengths = (sizes * 2).astype("<u8").view("<u2")
    out[starts + np.arange(4)] = lengths.reshape(-1, 4)
    out[starts + np.arange(4, 6)] = masked_checksums(lengths, np.full(len(sizes), 4)).astype("<u4").view("<u2").reshape(-1, 2)
    out[data_places(sizes)] = words
    out[starts + sizes[:, None] + np.arange(6, 8)] = masked_checksums(words, sizes).astype("<u4").view("<u2").reshape(-1, 2)
    return out


def data_places(sizes: np.ndarray) -> np.ndarray:
    """Where the words of the data lie among those of their records."""
    return np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)) * FRAME + BEFORE, sizes)


def write_records(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str, id_bytes: int = 4) -> None:
    """Write the token ids of ``docs``, each document's followed by ``end_id``, to ``folder``.

    Files under ``records`` follow each other in ascending ``doc_id``, nulls first,
    as do the records in them.  The Parquet table ``index`` has, for each record,
    ``doc_id, file, position`` (its first byte), ``n_tokens``, ``id_bytes`` and ``start``
    (ids of all records before it).  Two ``id_bytes`` do for up to 65,536 ids.  A null text is an empty one, rows that repeat are
    records of their own, an empty table gives an empty index, and other columns
    don't matter.  ``folder`` must be new and shared by all executors.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(spark, tokenizer_path)
    bound_batches(docs)
    # The row's number parts rows with one id, however many there are.
    rows = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
            .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text"))
    end = array("I", [end_id]).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = tokenizer.encoder(), TaskContext.get().partitionId()
        files, root = FileSystem.from_uri(f"{folder}/records")
        files.create_dir(root)
        name = f"part-{part:06}.tfrecord"
        # A task that is repeated writes the same file again; only whole files get their name.
        unfinished = f"{root}/_{name}-{uuid.uuid4().hex}"
        position = start = 0
        with files.open_output_stream(unfinished) as out:
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids = [found + end for found in encode(batch.column(1).fill_null("").to_pylist())]
                sizes, values = np.array([len(found) // 4 for found in ids]), np.frombuffer(b"".join(ids), "<u4")
                if int(values.max()) >> 8 * id_bytes:
                    raise ValueError(f"token id {values.max()} needs more than {id_bytes} bytes")
                lengths = sizes * id_bytes // 2
                out.write(framed(values.astype(f"<u{id_bytes}").view("<u2"), lengths).tobytes())
                places, starts = (np.cumsum(s) - s for s in (2 * (lengths + FRAME), sizes))
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(places + position), pa.array(sizes), pa.array(starts + start)],
                    names=["doc_id", "part", "file", "position", "n_tokens", "start"])
                position, start = position + int(2 * (lengths + FRAME).sum()), start + int(sizes.sum())
        files.move(unfinished, f"{root}/{name}")

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, part int, file string, position bigint, n_tokens bigint, start bigint"
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/written")
    written = spark.read.schema(schema).parquet(f"{folder}/written")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    before = written.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    (written.join(before, "part").select("doc_id", "file", "position", "n_tokens", F.lit(id_bytes).alias("id_bytes"), (F.col("start") + F.col("before")).alias("start"))
     .write.parquet(f"{folder}/index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the records in ``folder``."""
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of the records that rows of the index name.

    ``ids`` are little-endian unsigned 32-bit integers.  Rows may come in any order,
    such as a shuffled one; neighbours in a file are read together.  Lengths and
    checksums are verified, and a damaged record ends the job.
    """
    bound_batches(index)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(f"{folder}/records")
        for batch in batches:
            names, (position, n, width) = batch.column(2).to_pylist(), (batch.column(i).to_numpy() for i in (3, 4, 5))
            sizes = n * width // 2
            ends = position + 2 * (sizes + FRAME)
            low = 0
            while low < len(names):
                high = low + 1
                while (high < len(names) and (names[high], width[high], position[high]) == (names[low], width[low], ends[high - 1])
                       and ends[high - 1] - position[low] < READ):
                    high += 1
                with files.open_input_file(f"{root}/{names[low]}") as file:
                    words = np.frombuffer(file.read_at(int(ends[high - 1] - position[low]), int(position[low])), "<u2")
                some = sizes[low:high]
                whole = len(words) == some.sum() + FRAME * len(some)
                data = words[data_places(some)] if whole else words
                if not whole or not np.array_equal(framed(data, some), words):
                    raise ValueError(f"damaged record in {names[low]} from byte {position[low]} on")
                ids = data.view(f"<u{width[low]}").astype("<u4")
                data = pa.Array.from_buffers(pa.large_binary(), high - low, [
                    None, pa.py_buffer(np.append(0, np.cumsum(4 * n[low:high])).astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], batch.column(1)[low:high], data], names=["doc_id", "start", "ids"])
                low = high

    return (index.select("doc_id", "start", "file", "position", "n_tokens", "id_bytes")
            .mapInArrow(read, f"doc_id {dict(index.dtypes)['doc_id']}, start bigint, ids binary"))
