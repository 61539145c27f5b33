"""Near-duplicate groups against brute force over small made-up rows."""

import random

import numpy as np

from tillhouse.llm.embedding_dedup import near_duplicate_vectors


def components(links, ids):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((20, 16))
    rows = [(i, [float(x) for x in centres[i % 20] + 0.12 * draw.standard_normal(16)], i % 2) for i in range(300)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, rows[0][1], None), (404, [1.0, None], 0),
           (405, [1.0, 2.0], 0), (406, [2.0, 4.0], 0)]
    table = spark.createDataFrame([(*x, "y") for x in rows + odd], "vec_id long, embedding array<double>, label int, kept string")
    units = np.array([x[1] for x in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = [(a, b) for a in range(300) for b in range(a) if (a - b) % 2 == 0 and units[a] @ units[b] >= 0.98] + [(405, 406)]
    want = components(links, [x[0] for x in rows + odd])
    got = {x["vec_id"]: (x["n_links"], x["component_id"], x["kept"]) for x in near_duplicate_vectors(table).collect()}
    assert got == {i: (sum(i in x for x in links), c, c == i) for i, c in want.items()}
    assert near_duplicate_vectors(table.limit(0)).count() == 0
