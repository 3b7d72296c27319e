"""Vector codes compared with a plain version that measures all distances."""

import hashlib

import numpy as np

from strata.llm import vectorcodes


def _plain(vectors, parts, entries, rounds):
    points = np.floor(np.array(vectors) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distance = np.stack([((points[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)], axis=1)
        chosen = distance.argmin(axis=2)
        if not last:
            for p in range(parts):
                for e in set(chosen[:, p].tolist()):
                    members = points[chosen[:, p] == e, p]
                    books[p, e] = [int(s) // len(members) for s in members.sum(axis=0)]
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    return ["".join(f"{i:02x}" for i in row) for row in chosen], distance.min(axis=2).sum(axis=1), digest


def test_codes_equal_the_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 16)).round(2)
    vectors[50:150] = vectors[3]  # a vector that a quarter of the rows share
    labels = [None if i % 5 == 0 else i % 3 for i in range(400)]
    rows = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(1000, None, 1, "x"), (1001, [], 1, "x"), (1002, [float("nan")] * 16, 1, "x"), (1003, [None] * 16, 1, "x"),
           (1004, [float("inf")] * 16, None, "x"), (1005, [1.0] * 8, 1, "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string")
    found = {r.vec_id: r for r in vectorcodes.compress(frame.repartition(7)).collect()}
    codes, errors, digest = _plain(vectors, 8, 16, 6)
    assert sorted(found) == list(range(400))
    assert [found[i].code for i in range(400)] == codes and [found[i].error for i in range(400)] == errors.tolist()
    sums = {k: sum(int(e) for e, label in zip(errors, labels, strict=True) if label == k) for k in set(labels)}
    assert all(found[i].label_error == sums[labels[i]] for i in found) and {r.codebooks_sha256 for r in found.values()} == {digest}


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(2, [1.0, 2.0, 3.0], 1), (1, [0.0, 5e9, -5e9], None), (1, [0.0, 5e9, -5e9], None)],
                                  "vec_id long, embedding array<double>, label int")
    found = vectorcodes.compress(frame).collect()
    assert sorted((r.vec_id, r.error, r.label_error) for r in found) == [(1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert vectorcodes.compress(frame.limit(0)).count() == 0


def test_candidates_hold_the_nearest_of_many_entries():
    rng = np.random.default_rng(1)
    entries, points = rng.integers(-500, 500, (150, 3)), rng.integers(-600, 600, (2000, 3))
    book = vectorcodes.Codebook(entries)
    best, distance = book.nearest(points)
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    masks = book.candidates(points, np.full(len(points), 100))
    inside = (abs(points[:, None] - entries) <= 100).all(axis=2)
    found = (masks[:, np.arange(150) // 64] >> (np.arange(150) % 64).astype(np.uint64)) & np.uint64(1)
    assert (found == inside).all()
