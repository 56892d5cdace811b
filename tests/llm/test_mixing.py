"""Mixing of sources: quotas against dealing seat by seat, and the laws of a mix."""

import numpy as np
import pytest

from orderlens.llm import mixing


def dealt(votes, seats, most):
    """One seat after the other to the highest quotient."""
    held = [0] * len(votes)
    for _ in range(seats):
        open_to = [i for i in range(len(votes)) if held[i] < most[i] and votes[i] > 0]
        if not open_to:
            break
        held[max(open_to, key=lambda i: (votes[i] / (2 * held[i] + 1), -i))] += 1
    return held


@pytest.mark.parametrize("seed", range(30))
def test_apportionment(seed):
    rng = np.random.default_rng(seed)
    votes = rng.integers(0, 6 if seed % 2 else 1000, rng.integers(1, 12)).astype(float)
    most, seats = rng.integers(0, 40, len(votes)), int(rng.integers(0, 150))
    assert mixing.apportion(votes, seats, most).tolist() == dealt(votes, seats, most)


def test_targets_by_hand():
    # 150 words to give: 75 each by weight, but the first source stops at 2 * 20.
    assert mixing.target_words([20, 80], [1, 1], 1.5, 2).tolist() == [40, 110]
    assert mixing.target_words([0, 0], [1, 2], 1.5, 2).tolist() == [0, 0]


def mix(spark, rows, weights, **options):
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, source string, name string, target int")
    return mixing.mix_sources(spark, docs, weights, **options).collect()


def test_laws_of_a_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", 50)
    rng = np.random.default_rng(4)
    rows = [(i, "word " * int(rng.integers(0, 200)), None if i % 7 == 0 else "big" if i % 2 else f"s{i % 5}") for i in range(600)]
    weights = {"big": 1, "s0": 3, "s1": 1, "s2": 2, "s3": 0, None: 1}
    got = mix(spark, rows, weights)
    assert len(got) == 600
    sizes, targets, taken = {}, {}, {}
    for row in got:
        assert row["size"] == len((rows[row["doc_id"]][1]).split())
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert row["taken"] == row["copies"] * row["size"] + sum(s["end"] - s["first"] for s in row["spans"])
        assert all(0 <= s["first"] < s["end"] <= row["size"] for s in row["spans"])
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["size"]
        taken[row["source"]] = taken.get(row["source"], 0) + row["taken"]
        targets[row["source"]] = row["target"]
    assert all(row["source_size"] == sizes[row["source"]] for row in got)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.01, abs=5)
        assert target <= 2 * sizes[source]
    again = {row["doc_id"]: row["taken"] for row in mix(spark, rows, weights)}
    assert again == {row["doc_id"]: row["taken"] for row in got}


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, " \t\n", "b"), (None, "x y", "b"), (4, "x y", "b"), (4, "x y", "b"), (5, "z z " * 20_000, "c")]
    got = sorted(((r["doc_id"] or 0, r["size"], r["taken"]) for r in mix(spark, rows, {"a": 1, "b": 1, "c": 1, None: 1})))
    assert [g[:2] for g in got] == [(0, 2), (1, 0), (2, 0), (3, 0), (4, 2), (4, 2), (5, 20_000)]
    assert [g[2] for g in got][:6] == [4, 0, 0, 0, 4, 4]
    assert got[-1][2] == pytest.approx(1.5 * 20_006 - 12, abs=2)
    assert all(r["taken"] == 0 for r in mix(spark, rows[:3], {"a": 1}))
    assert mix(spark, [], {}) == []
