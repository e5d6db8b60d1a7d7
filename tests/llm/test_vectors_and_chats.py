"""Operators on embeddings and conversations against brute force, on invented rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiderow.llm import neighbours
from tiderow.llm.chats import rendered_conversations
from tiderow.llm.components import connected_components
from tiderow.llm.near_vectors import near_vectors
from tiderow.llm.neighbours import VantagePointTree, nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    values = np.repeat(base, 8, 0) + rng.normal(size=(320, 16)) * rng.choice([0, 0.05, 0.2], (320, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(values.astype(np.float32))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [], 0)]
    return spark.createDataFrame([*rows, *odd, rows[3]], SCHEMA), values.astype(np.float32).astype(float)


def test_near_vectors_equal_brute_force(spark):
    rows, values = vectors(spark)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = np.arange(len(values))
    for _ in root:
        root = np.where(near, root, len(values)).min(1)
    got = {r.vec_id: r for r in near_vectors(rows).collect()}
    assert len(got) == len(values) + 5
    found = sum(got[i].n_links for i in range(len(values)))
    assert 0.97 * (near.sum() - len(values)) <= found <= near.sum() - len(values)
    assert np.mean([got[i].component_id == root[i] for i in range(len(values))]) >= 0.97
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert not near_vectors(rows.where("false")).count()


def test_rows_with_one_vector_link_with_each_other(spark):
    same, close, far = [1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [-3.0, 1.0, 0.0]
    rows = [*((i, same) for i in range(5, 3000)), (1, close), (2, far), (3, [0.0] * 3), (4, [0.0] * 3), (None, same)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert got == {i: (2995, 1, False) for i in range(5, 3000)} | {1: (2995, 1, True)} | {i: (0, i, True) for i in (2, 3, 4)}


def test_nearest_vectors_equal_brute_force(spark):
    rows, values = vectors(spark)
    got = nearest_vectors(rows, F.col("vec_id") % 20 == 0, 5).collect()
    for query in range(0, len(values), 20):
        score = values @ values[query]
        score[query] = -np.inf
        want = np.lexsort((np.arange(len(values)), -np.round(score, 12)))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == want.tolist()
    assert len(got) == 5 * 16
    assert not nearest_vectors(rows.where("false"), F.lit(True)).count()


def test_tree_prunes_and_stays_exact():
    rng = np.random.default_rng(2)
    values = rng.normal(size=(4000, 3))
    tree = VantagePointTree(np.arange(4000), values)
    place, _ = tree.search(np.full(50, -1), values[:50] * 2, 10, 1.0)
    want = np.argsort(-(values[:50] * 2) @ values.T, axis=1)[:, :10]
    assert (tree.ids[place] == want).all()
    place, _ = tree.search(np.full(50, -1), values[:50] * 2, 10, 2.0)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(tree.ids[place], want)]) > 0.5


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {200: 200, 300: 200}


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Invented chats: 2 continues 1 and 3 equals 2; 4 differs in its last turn.
    a, b, c, d = ("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("user", None)
    chats = {1: [a, b], 2: [a, b, c], 3: [a, b, c], 4: [a, b, d], 5: [(None, "alone")], 6: [a]}
    rows = [(i, t, *turn, "x") for i, turns in chats.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id bigint, turn bigint, role string, text string, part string")
    got = {r.conv_id: r for r in rendered_conversations(turns, "<", ">").collect()}
    assert {i: (r.n_turns, r.n_snapshots) for i, r in got.items()} == {2: (3, 2), 4: (3, 1), 5: (1, 1)}
    assert got[2].text == "<user\nhi>\n<assistant\nhello>\n<user\nbye>\n"
    assert not rendered_conversations(turns.where("false")).count()


def test_a_vector_of_another_length_hides_no_others(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 4)
    # Made up for the test: every fourth vector has a length that the others don't.
    rows = [(i, [1.0, i / 100] if i % 4 else [1.0, 2.0, 3.0]) for i in range(80)]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 1, 80)
    assert {r.vec_id for r in found.collect()} == {i for i in range(80) if i % 4 and i != 1}


@pytest.mark.parametrize("scale", [1e-9, 1.0, 1e9])
def test_neighbours_are_the_same_at_every_scale(spark, scale):
    _, values = vectors(spark)
    rows = spark.createDataFrame([(i, (v * scale).tolist()) for i, v in enumerate(values)], "vec_id bigint, embedding array<double>")
    got = nearest_vectors(rows, F.col("vec_id") % 40 == 0, 8).collect()
    for query in range(0, len(values), 40):
        score = np.einsum("j,ij->i", values[query], values)
        score[query] = -np.inf
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == np.lexsort((np.arange(len(values)), -np.round(score, 12)))[:8].tolist()


def test_a_vector_of_another_length_takes_no_links(spark):
    rows, _ = vectors(spark)
    # Made up for the test: a few vectors of another length, with ids of all kinds.
    odd = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(1000, 1040)], SCHEMA)
    got = {r.vec_id: r.n_links for r in near_vectors(rows.unionByName(odd)).collect()}
    assert all(got.pop(i) == 0 for i in range(1000, 1040))
    assert got == {r.vec_id: r.n_links for r in near_vectors(rows).collect()}


def test_near_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(700, 64))
    values = np.concatenate([base, base + 0.6 * rng.normal(size=base.shape)]) + 1.8
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93).sum() - len(unit)
    assert near > 500
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id bigint, embedding array<double>")
    assert near_vectors(rows, 0.93).agg(F.sum("n_links")).first()[0] >= 0.9 * near
