"""Operators on documents against plain versions, on invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from array import array

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiderow.llm import byte_pairs, languages, near_copies, packing, personal_data, secret_formats, token_counts

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Made up for the tests: no real credential, address or number.
SECRET = 'password = "a1b2c3d4e5f6a7b8c9"'
ODD = [None, "", " ", "word", "two  spaces \n and\tmore<|endoftext|>", "é日本\x1c x", "ab" * 3000, "a " * 9000,
       f"x {SECRET} y", "mail me.too@host.example.com, card 4111 1111 1111 1111, ip 10.0.0.255 or +1 (555) 010-2030"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, one row twice, and columns whose names operators use themselves."""
    rows = [(i, t, "n", "tokens") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id bigint, text string, n string, digest string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_byte_pairs_equal_the_library(docs, empty):
    ranks = byte_pairs.read_ranks(RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_pairs.PrefixEncoder(ranks)
    rng = random.Random(1)
    texts = ["".join(rng.choices(" ab\n\t's1!é日", k=rng.randrange(50))) for _ in range(2000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert list(array("I", ids)) == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    rows = byte_pairs.round_trip_digests(docs, RANKS).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        text = ODD[row.doc_id] or ""
        assert row.n_tokens == len(library.encode_ordinary(text))
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert not byte_pairs.encode_texts(empty, RANKS).count()


def test_token_counts_come_from_the_cache_the_second_time(spark, docs, empty, tmp_path):
    library, cache = Tokenizer.from_file(JSON), str(tmp_path / "cache")
    for _ in range(2):
        rows = token_counts.count_tokens(docs, JSON, cache).collect()
        assert len(rows) == len(ODD) + 1
        for row in rows:
            text = ODD[row.doc_id] or ""
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
        stored = spark.read.parquet(cache)
        assert stored.select("digest").distinct().count() == len({t or "" for t in ODD})
    assert not token_counts.count_tokens(empty, JSON, str(tmp_path / "other")).count()


def test_packing_keeps_every_id_once(docs, empty):
    library = Tokenizer.from_file(JSON)
    rows = sorted(packing.pack_documents(docs.distinct(), JSON, 64).collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in enumerate(ODD):
        ids = b"".join(r.ids for r in rows if r.doc_id == i)
        assert list(array("I", ids)) == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(sequences.values()) == 64 and sum(n < 64 for n in sequences.values()) <= 3
    assert not packing.pack_documents(empty, JSON).count()


def test_packing_prefers_similar_documents():
    docs = [packing.np.array(ids, "<u4") for ids in ([1, 2, 3, 0], [7, 8, 9, 0], [1, 2, 4, 0], [7, 8, 6, 0])]
    index = packing.Index(docs, packing.np.ones(10), 4)
    assert [p[0] for p in packing.fill_windows(docs, index, 8)] == [0, 2, 1, 3]


def test_packing_brings_related_documents_together(spark, monkeypatch):
    """Documents of a subject lie far apart in the table, yet share sequences."""
    monkeypatch.setattr(packing, "SHARD_DOCS", 40)
    rng = random.Random(11)  # invented subjects with words of their own
    words = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)] for _ in range(20)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[i % 20], k=40))) for i in range(600)], "doc_id bigint, text string")
    together = {}
    for r in packing.pack_documents(docs.repartition(5), JSON, 512).collect():
        together.setdefault(r.sequence_id, []).append(r.doc_id % 20)
    assert {d for some in together.values() for d in some} == set(range(20))
    assert sum(max(map(some.count, some)) for some in together.values()) >= 0.75 * sum(map(len, together.values()))


def test_packing_looks_documents_up_by_all_terms():
    rare = packing.np.arange(100, 130)
    docs = [packing.np.append(ids, 0).astype("<u4") for ids in ([*rare, *range(1, 60)], rare[:3], range(1, 60), [200])]
    rarity = packing.np.where(packing.np.arange(201) < 100, 1.0, 2.0)
    assert packing.Index(docs, rarity, 50).scores(0)[1:].argmax() == 1


def test_packing_scores_equal_plain_ones_and_read_short_lists(monkeypatch):
    """Common terms are summed for all documents at once, so a look-up reads lists of rare terms only."""
    monkeypatch.setattr(packing, "TERM_BLOCK", 7)
    np, rng = packing.np, random.Random(5)
    docs = [np.array([*(int(rng.paretovariate(0.6)) % 500 for _ in range(rng.randrange(80))), 0], "<u4") for _ in range(100)]
    docs.append(docs[3])
    rarity, mean = np.linspace(0.01, 9, 500), 40
    index = packing.Index(docs, rarity, mean)
    for i, own in enumerate(docs):
        want = []
        for other in docs:
            ids, norm = other.tolist(), 1.2 * (0.25 + 0.75 * len(other) / mean)
            want.append(sum(rarity[t] * ids.count(t) * 2.2 / (ids.count(t) + norm) for t in set(own.tolist()) & set(ids)))
        found = index.scores(i)
        assert np.allclose(found, want, rtol=0, atol=1e-8) and found[3] == found[100]
    assert 0 < max(index.last - index.first) <= len(docs) / packing.COMMON
    assert [packing.distinct(d).tolist() for d in docs] == [sorted(set(d.tolist())) for d in docs]
    assert not len(packing.distinct(docs[0][:0]))


def shingles(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_copies_equal_brute_force(spark, empty):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(12)]
    texts = [None, "", " \n", "One two", "one TWO", "É one", "é one"]
    for _ in range(250):  # invented copies with a few words changed
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = "changed"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = near_copies.near_copies(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert not near_copies.near_copies(empty).count()


@pytest.mark.parametrize("reach", [1, 3, 40])
def test_blocks_of_a_crowded_group_lose_no_link(spark, reach):
    """Numbers within ``reach`` are near: chains through all blocks, apart from a large group or without one."""
    numbers = [*range(0, 400, 2), *range(1000, 1100, 3), 2000, 2001]
    rows = spark.createDataFrame([(i, n, 7, 5) for i, n in enumerate(numbers)] + [(900, 5, 8, 1), (901, 6, 8, 1)],
                                 "doc_id bigint, number bigint, key int, blocks int")

    def near_of(data):
        values = near_copies.np.array(data)
        return lambda i, others: abs(values[others] - values[i]) <= reach

    data = rows.select("doc_id", F.col("number").alias("data"))
    found = near_copies.group_components(rows, lambda some: some.join(data, "doc_id"), near_of).collect()
    want, start = {900: 900, 901: 900}, 0
    for i, n in enumerate(numbers):
        start = start if i and n - numbers[i - 1] <= reach else i
        want[i] = start
    assert {i: i for i in want} | {r.id: r.component for r in found} == want


def test_known_secrets_and_redaction(docs, empty):
    formats = secret_formats.learn_formats(secret_formats.labelled_by_pattern(docs))
    clean = secret_formats.redact_secrets(docs, formats)
    assert clean.columns == docs.columns
    # The long run of hex digits counts as a secret too.
    changed = {6: "[SECRET]", 8: 'x password = "[SECRET]" y'}
    assert {r.doc_id: r.text for r in clean.collect()} == dict(enumerate(ODD)) | changed
    assert secret_formats.learn_formats(secret_formats.labelled_by_pattern(empty)) == []


def test_learned_formats_find_bare_credentials():
    rng = random.Random(3)  # invented keys
    keys = ["tok_" + "".join(rng.choices("0123456789ABCDEF", k=20)) for _ in range(400)]
    learned = secret_formats.Automaton(keys[:200])
    found = [secret_formats.find_secrets(f"see {k} there", [learned]) for k in keys[200:]]
    assert sum(spans == [("format", 4, 28, 4)] for spans in found) >= 180
    assert secret_formats.find_secrets("see user_name_of_the_year_2024 and 1234567890123456789", [learned]) == []


def test_short_and_dotted_credentials_are_found(spark):
    rng = random.Random(10)  # invented keys of 10 characters, and of three short dotted parts
    draw = lambda n: "".join(rng.choices("bcdfghjk23456789", k=n))
    make = {"short": lambda: draw(10), "dotted": lambda: ".".join((draw(5), draw(4), draw(5)))}
    words = ["".join(rng.choices(["ka", "lo", "mi", "tu", "ber", "ung"], k=rng.randrange(2, 7))) for _ in range(300)]
    prose = lambda: " ".join(rng.choices([*words, "2024", "1234567890", "www.example.com"], k=40))
    for kind, key in make.items():
        docs = spark.createDataFrame([(i, f'{prose()} token = "{key()}" {prose()}. {key()} {prose()}') for i in range(200)],
                                     "doc_id bigint, text string")
        formats = secret_formats.learn_formats(secret_formats.labelled_by_pattern(docs), docs)
        found = 0
        for _ in range(100):
            secret = key()
            found += secret_formats.find_secrets(f"see {secret}. Then", formats) == [("format", 4, 4 + len(secret), 4)]
        assert found >= 85, kind
        assert sum(len(secret_formats.find_secrets(prose(), formats)) for _ in range(100)) <= 2


def test_formats_are_learned_from_all_credentials(spark):
    rng = random.Random(4)  # invented keys; one in forty ends in a mark of its own
    keys = ["tok_" + "".join(rng.choices("0123456789ABCDEF", k=20)) + "=" * (i % 40 == 0) for i in range(4000)]
    few = ["few_" + "".join(rng.choices("xyz", k=9)) for _ in range(50)]
    rows = [("many", k) for k in [*keys, *keys[:50]]] + [("few", k) for k in few] + [("many", None), (None, "none")]
    labelled = spark.createDataFrame(rows, "kind string, credential string").repartition(3)
    small, large = secret_formats.learn_formats(labelled)
    assert (sum(small.ended.values()), sum(large.ended.values())) == (len(set(few)), 4000)
    assert sum(n for (_, char), n in large.count.items() if char == "=") == 100
    assert large.threshold == pytest.approx(sorted(map(large.score, keys))[200], abs=1e-3)
    assert sum(large.explains(k) for k in keys) >= 3800
    whole = secret_formats.Automaton(sorted(set(few)))  # few enough for a whole prefix tree
    assert (small.count, small.next, small.threshold) == (whole.count, whole.next, whole.threshold)


def test_ordinary_tokens_of_all_texts_count(spark):
    """Made-up texts: each holds a word of its own; one is in every tenth, one only in copies of one text."""
    texts = [f"word{i} {'common7' if i % 10 == 0 else 'x'}" for i in range(5000)] + ["copied7 x"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    tokens = {r.token: (r.n, r.several) for r in secret_formats.token_counts(docs).collect()}
    assert len(tokens) == 5003
    assert (tokens["common7"], tokens["copied7"], tokens["word4999"]) == ((500, True), (50, False), (1, False))


def test_personal_data_equals_the_plain_patterns(docs, empty):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def plain(text):
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == "card" and 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                        or kind == "phone" and 9 <= len(digits) <= 15):
                    yield kind, *m.span()

    rng = random.Random(4)
    parts = ["@", "a", ".", "1", "25", "-", " ", "+", "(", "é", "b.c", "1.2.3.4", "4111111111111111", "x@y.z"]
    for text in ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]:
        assert personal_data.known_personal_data(text) == list(plain(text))
    rows = personal_data.personal_data_spans(docs, personal_data.fit_candidates(docs)).collect()
    assert {r.doc_id: [s.kind for s in r.spans] for r in rows}[9] == ["email", "ip", "card", "phone"]
    assert personal_data.fit_candidates(empty).trees is None


def test_personal_data_in_other_formats(spark):
    """Formats that no known pattern defines are found, however often they occur unconfirmed."""
    rng = random.Random(9)  # all numbers and addresses are made up for the test
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    words = lambda: " ".join("".join(rng.choices("abdeiklmnorstu", k=5)) for _ in range(4))

    def card(right=True):
        return next(c for c in iter(lambda: "4" + digits(15), None) if personal_data.passes_luhn(c) == right)

    dotted = lambda number: ".".join(number[i:i + 4] for i in range(0, 16, 4))
    other = [lambda: f"1 ({digits(3)}) 555-{digits(4)}", lambda: f"{digits(3)}.555.{digits(4)}",
             lambda: f"una.{digits(2)} (at) mail{digits(1)} (dot) example (dot) com", lambda: dotted(card())]
    plain = [lambda: f"+1 ({digits(3)}) 555-{digits(4)}", lambda: f"ole.{digits(2)}@host{digits(1)}.example.com", card,
             lambda: card(False), lambda: f"2024-0{rng.randrange(1, 10)}-1{digits(1)} 12:{rng.randrange(10, 60)}:07"]
    texts = [f"{words()} {make()} {words()}" for make in (*plain, *other) for _ in range(120)]
    rng.shuffle(texts)
    model = personal_data.fit_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    for make in other:
        found = 0
        for _ in range(100):
            before, span = words() + " ", make()
            found += personal_data.find_personal_data(f"{before}{span}. {words()}", model) == [("model", len(before), len(before) + len(span))]
        assert found >= 90, (make(), found)
    for make in (lambda: dotted(card(False)), *plain[3:]):
        assert sum(bool(personal_data.find_personal_data(f"{words()} {make()} {words()}", model)) for _ in range(100)) <= 5


def test_boosted_trees_learn_a_rule():
    rng = personal_data.np.random.default_rng(5)
    rows = rng.random((3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    trees = personal_data.BoostedTrees(rows[:2000], labels[:2000])
    assert ((trees(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.93


def test_languages_of_held_out_and_switching_texts(spark, empty):
    rng = random.Random(6)  # two invented languages
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ber", "ung"]}
    words = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(n))
    docs = spark.createDataFrame([(i, words(lang := ("aa", "bb")[i % 2], 40), lang) for i in range(80)] + [(99, None, "aa")],
                                 "doc_id bigint, text string, lang string")
    model = languages.fit_languages(docs)
    tests = [words("aa", 30), words("bb", 30), words("aa", 15) + " " + words("bb", 15), "12 ! 3", ""]
    found = model.label_all(tests)
    assert [f[0] for f in found[:2]] == ["aa", "bb"] and [f[0] for f in found[3:]] == ["und"] * 2
    assert found[2][2].argmax(1)[:12].max() == 0 and found[2][2].argmax(1)[-12:].min() == 1
    assert languages.document_languages(docs, model).where("lang_pred = 'und'").count() == 1
    nothing = languages.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in languages.document_languages(docs, nothing).collect()} == {"und"}


def test_forward_backward_equals_enumeration():
    np = languages.np
    rng = np.random.default_rng(7)
    scores, moves = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    chance, _ = languages.forward_backward(scores, np.array([4, 1]), moves)
    exact = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        exact[np.arange(4), path] += weight
    assert np.allclose(chance[:4], exact / exact.sum(1, keepdims=True))


def test_long_sentences_are_labelled_as_a_whole(monkeypatch):
    np = languages.np
    rng = np.random.default_rng(9)
    lengths = np.array([1, 17, 4, 5, 40, 3])
    scores, moves = rng.normal(size=(lengths.sum(), 3)) * 3, rng.normal(size=(3, 3))
    whole = languages.forward_backward(scores, lengths, moves)
    monkeypatch.setattr(languages, "PIECE", 4)
    for got, want in zip(languages.forward_backward(scores, lengths, moves), whole, strict=True):
        assert np.allclose(got, want)


def test_many_repeated_rows(spark):
    # Made up for the test: one document logged thousands of times, beside near copies of it.
    text = " ".join(f"word{i}" for i in range(60)) + " mail jo@example.org, password: hunter2hunter"
    rows = [(1, text, "en")] * 5000 + [(2, text + " more", "en"), (3, text + " again", "en"), (4, "else", "de")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(4)
    groups = near_copies.near_copies(docs).groupBy("doc_id", "component_id").count().collect()
    assert sorted(map(tuple, groups)) == [(1, 1, 5000), (2, 1, 1), (3, 1, 1), (4, 4, 1)]
    assert personal_data.personal_data_spans(docs, personal_data.fit_candidates(docs)).count() == len(rows)
    assert languages.document_languages(docs, languages.fit_languages(docs)).count() == len(rows)
