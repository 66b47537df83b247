"""Integer clustering against computing every distance, over made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

from bookpulse.llm.clusters import cluster, with_inertia

COLUMNS = "vec_id long, embedding array<float>, cluster string, distance string"


def expected_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> tuple[dict, list[list[int]]]:
    draw = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in draw[:k]]

    def assign() -> dict[int, tuple[int, int]]:
        return {
            i: min((sum((a - b) ** 2 for a, b in zip(vector, centroid)), at) for at, centroid in enumerate(centroids))
            for i, vector in vectors.items()
        }

    for _ in range(rounds):
        nearest = assign()
        for at in range(len(centroids)):
            members = [vectors[i] for i, (_, own) in nearest.items() if own == at]
            if members:
                centroids[at] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), centroids


def test_clusters_equal_brute_force(spark):
    chance = random.Random(5)
    # coarse values make many ties
    usable = {i: [chance.randint(-3, 3) / 4 for _ in range(4)] for i in range(300)} | {300: [4e5, -4e5, 0.001, -0.001]}
    odd = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [math.nan] * 4, [math.inf] * 4, [1e30] * 4]
    rows = [(i, vector, "c", "d") for i, vector in [*usable.items(), *enumerate(odd, start=1000)]]
    got = with_inertia(cluster(spark.createDataFrame(rows, COLUMNS), k=9, rounds=4, dimensions=4)).collect()
    nearest, centroids = expected_clusters({i: [math.floor(256 * x) for x in v] for i, v in usable.items()}, 9, 4)
    assert {row["vec_id"]: (row["distance"], row["cluster"]) for row in got} == nearest
    assert len(got) == len(nearest)
    for row in got:
        assert row["centroid"] == centroids[row["cluster"]]
        assert row["cluster_inertia"] == sum(d for d, own in nearest.values() if own == row["cluster"])
        assert row["inertia"] == sum(d for d, _ in nearest.values())


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, 0.5], "", ""), (1, [0.5, 0.5], "", ""), (2, [0.0, 1.0], "", "")]
    got = cluster(spark.createDataFrame(rows, COLUMNS), k=9, dimensions=2).collect()
    assert sorted((row["vec_id"], row["distance"]) for row in got) == [(1, 0), (1, 0), (2, 0)]
    assert not with_inertia(cluster(spark.createDataFrame([], COLUMNS))).collect()
