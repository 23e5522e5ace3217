"""Vector codes against the same steps taken one vector at a time."""

import hashlib
import math
import random
import struct

import pytest

from reelhouse.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def expected(rows: list[tuple]) -> dict[int, tuple]:
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    def cut(v):
        return [v[p * width:(p + 1) * width] for p in range(16)]
    books = [list(b) for b in zip(*(cut(v) for _, v, _ in kept[:64]))]
    def nearest(part, entries):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), k) for k, e in enumerate(entries))
    for _ in range(2):
        for p in range(16):
            groups = {}
            for _, v, _ in kept:
                part = cut(v)[p]
                groups.setdefault(nearest(part, books[p])[1], []).append(part)
            for k, found in groups.items():
                books[p][k] = [sum(c) // len(found) for c in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = [(i, label, [nearest(part, books[p]) for p, part in enumerate(cut(v))]) for i, v, label in kept]
    errors = {}
    for _, label, found in coded:
        errors[label] = errors.get(label, 0) + sum(e for e, _ in found)
    return {i: ("".join(f"{k:02x}" for _, k in found), sum(e for e, _ in found), errors[label], digest) for i, label, found in coded}


@pytest.mark.parametrize("count", [5, 64, 400])
def test_equals_coding_vectors_one_by_one(spark, count):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-0.5, 0.0, rng.gauss(0, 0.3)]) for _ in range(32)], rng.choice([None, 1, 2]), "x") for i in range(count)]
    rows += [(9000, None, 1, ""), (9001, [None] * 32, 1, ""), (-1, [math.nan] * 32, 1, ""), (-2, [math.inf] * 32, None, "")]
    rows = [(i, v and [None if x is None else as_float32(x) for x in v], l, c) for i, v, l, c in rows]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(rows)


def as_float32(value: float) -> float:
    """The value as a 32-bit float holds it."""
    return struct.unpack("f", struct.pack("f", value))[0]


def test_odd_vectors_have_defined_codes(spark):
    rows = [(1, [1e30] * 17, None, ""), (1, [1e30] * 17, None, ""), (None, [0.5] * 3, 4, ""), (2, [], 4, "")]
    found = sorted(compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert len(found) == 4 and {r["code"] for r in found} == {"00" * 16} and {r["error"] for r in found} == {0}
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
