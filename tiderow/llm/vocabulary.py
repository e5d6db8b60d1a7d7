"""Token ids of whole texts, as a tokenizer file's own library gives them."""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable

import regex
import tiktoken
from pyspark.sql import SparkSession

from tiderow.llm.byte_pairs import SPLIT_PATTERN

#: Words that a task remembers before it starts anew, and the longest of them.
REMEMBERED = 700_000
LONGEST_REMEMBERED = 100
#: A byte-level tokenizer never joins a space to the character before it.
WORD_START = re.compile(r"(?<=\S)(?= )")
GAP = re.compile(r"\s ")
#: Split pattern of a word-level tokenizer, which drops white space.
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Ends each word where words are encoded together.
WORD_END = "\0"
#: Characters outside scripts that every version of Unicode treats alike: Latin, Greek,
#: Cyrillic, usual punctuation, kana, Han and Hangul.
RARE = re.compile("[^\x01-\u052f\u1e00-\u1fff\u2010-\u2027\u20ac\u3040-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]")

Encode = Callable[[list[str]], list[bytes]]


#: Encoders of this process by tokenizer version, so that later tasks know the words of earlier ones.
ENCODERS: dict[str, Encode] = {}


class TokenizerFile:
    """A tokenizer file, read once and sent to the tasks; ``version`` is its digest."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self.version = hashlib.sha256(data).hexdigest()
        self.is_model = path.endswith(".model")
        self.data = spark.sparkContext.broadcast(data)

    def encoder(self) -> Encode:
        """The encoder of the process that asks."""
        if self.version not in ENCODERS:
            ENCODERS.clear()
            ENCODERS[self.version] = load_encoder(self.data.value, self.is_model)
        return ENCODERS[self.version]


def splits_at_words(config: dict) -> bool:
    """Whether words of a text can be encoded alone: byte-level BPE that splits
    by the usual pattern and neither changes nor adds characters."""
    before = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens") or []
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before.get("add_prefix_space") and not config.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added))


def drops_spaces(config: dict) -> bool:
    """Whether a text is its words in lower case, between which white space is dropped."""
    changes = [(c["type"], c.get("pattern")) for c in (config.get("normalizer") or {}).get("normalizers", [])]
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    added = config.get("added_tokens") or []
    return (steps[0].get("pattern") == {"Regex": SPACELESS_PATTERN} and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            and all(s.get("type") == "ByteLevel" and not s["add_prefix_space"] for s in steps[1:])
            and changes == [("NFC", None), ("Replace", {"Regex": r"\s+"}), ("Lowercase", None)]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added))


def words_of(text: str) -> list[str]:
    """Parts of a text that are encoded alone; all but the first begin with a space."""
    if GAP.search(text) or text[:1] == " ":
        return WORD_START.split(text)
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text else WORD_START.split(text)


def merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Ids of a byte-level BPE vocabulary by the tokens' bytes, or none if its
    merges don't come in the order of their ids.  The end of a word is a byte of its own."""
    model, end = config["model"], config["model"].get("end_of_word_suffix") or ""
    vocabulary, merges = model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    ids = [vocabulary.get(a + b, -1) for a, b in merges]
    if model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges") or ids != sorted(set(ids)):
        return None
    # Printable bytes stand for themselves; the others follow from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in config.get("added_tokens") or []}

    def to_bytes(token: str) -> bytes:
        inner = token.removesuffix(end) if end else token
        return bytes(map(byte.__getitem__, inner)) + (WORD_END.encode() if inner != token else b"")

    return {to_bytes(token): rank for token, rank in vocabulary.items() if token not in special}


def load_encoder(data: bytes, is_model: bool) -> Encode:
    """Function from texts to their ids as little-endian unsigned 32-bit integers.

    JSON files are read by ``tokenizers``, models by ``sentencepiece``.  No begin, end or added special tokens, no truncation and
    no padding; special strings inside texts are handled as the library does.
    """
    if is_model:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=data)
        return lambda texts: [array("I", ids).tobytes() for ids in pieces.encode(texts, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_all(texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    config = json.loads(data)
    special = [t["content"] for t in config.get("added_tokens") or []]
    ranks = merge_ranks(config)
    if ranks and drops_spaces(config):
        words = regex.compile(SPACELESS_PATTERN)
        by_end = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]*{WORD_END}", mergeable_ranks=ranks, special_tokens={})

        def encode_words(text: str) -> bytes:
            if RARE.search(text) or any(s in text for s in special):
                return encode_all([text])[0]
            # One letter has two lower-case forms, of which the library takes this one everywhere.
            plain = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            return array("I", by_end.encode_ordinary(WORD_END.join([*words.findall(plain), ""]))).tobytes()

        return lambda texts: list(map(encode_words, texts))
    if not splits_at_words(config):
        return encode_all
    if ranks:
        # The same vocabulary in the library that merges by rank; it knows no special strings.
        by_rank = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [encode_all([t])[0] if any(s in t for s in special)
                              else array("I", by_rank.encode_ordinary(t)).tobytes() for t in texts]
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > REMEMBERED:
            known.clear()
        split = list(map(words_of, texts))
        new = list(set().union(*split).difference(known))
        known.update(zip(new, encode_all(new), strict=True))
        out = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del known[word]
        return out

    return encode
