"""Binary records: known checksums, exact round trips and damaged files."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiderow.llm import records as R

WORDS = "word_bpe_49k.json"


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], WORDS)


@pytest.mark.parametrize("data, crc", [(bytes(32), 0x8A9136AA), (b"\xff" * 32, 0x62A8AB43), (bytes(range(32)), 0x46DD794E)])
def test_checksums_are_the_published_ones(data, crc):
    masked = ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    assert R.masked_checksums(np.frombuffer(data, "<u2"), np.array([16])) == masked


def test_checksums_of_many_runs_equal_those_of_each():
    def plain(data: bytes) -> int:
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
        crc ^= 0xFFFFFFFF
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF

    sizes = np.array([1, 2, 63, 64, 65, 1, 700])
    words = np.random.default_rng(3).integers(0, 1 << 16, sizes.sum(), np.uint16)
    want = [plain(run.tobytes()) for run in np.split(words, np.cumsum(sizes)[:-1])]
    assert R.masked_checksums(words, sizes).tolist() == want


def documents(spark):
    # Made up for the test: odd texts, rows without an id, and repeated rows.
    texts = ["Hello  World\tit's 12 o'clock", "", None, "ÀÉ́ ́x ΣΑΣ ß y", "<|endoftext|> a<|endoftext|>b", "word " * 60_000,
             *(f"text {i} \n end" for i in range(200))]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, "nobody's", "x")] + [(6, "again and again", "x")] * 1500
    return spark.createDataFrame(rows, "doc_id bigint, text string, file string"), rows


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_records_hold_the_library_s_ids_in_order(spark, scratch, id_bytes):
    docs, rows = documents(spark)
    R.write_records(docs, tokenizer(), 2, f"{scratch}/records", id_bytes)
    index = R.read_index(spark, f"{scratch}/records")
    found = sorted(R.read_records(index, f"{scratch}/records").collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer())
    want = sorted((-1 if i is None else i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    assert [-1 if r.doc_id is None else r.doc_id for r in found] == [i for i, _ in want]
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found[:-1])]).tolist()
    shuffled = R.read_records(index.orderBy(F.rand(5)), f"{scratch}/records").collect()
    assert sorted(r.start for r in shuffled) == [r.start for r in found]


def test_a_damaged_record_ends_the_read(spark, scratch):
    R.write_records(documents(spark)[0].limit(50), tokenizer(), 2, f"{scratch}/records")
    for path in glob.glob(f"{scratch}/records/records/part-*"):
        with open(path, "r+b") as file:
            file.seek(17)
            file.write(b"\x99\x99")
    with pytest.raises(Exception, match="damaged record"):
        R.read_records(R.read_index(spark, f"{scratch}/records"), f"{scratch}/records").count()


def test_no_documents_give_no_records(spark, scratch):
    R.write_records(documents(spark)[0].where("false"), tokenizer(), 2, f"{scratch}/records")
    assert not R.read_records(R.read_index(spark, f"{scratch}/records"), f"{scratch}/records").count()
