"""Near-duplicate vectors against all pairs. Vectors are random, made up for the test."""

import math

import numpy as np

from cadence.llm import embeddings


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 32))
    vectors = [c + rng.standard_normal(32) * s for c in centres for s in (0, 0, 0.05, 0.2, 0.3)] + [centres[0] + rng.standard_normal(32) * 0.02 for _ in range(700)]
    labels = [i // 5 % 3 if i < 300 else 0 for i in range(len(vectors))]
    rows = [(i, [float(x) for x in v], k) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(5000, None, 1), (5001, [0.0] * 32, 1), (5002, [math.nan] * 32, 1), (5003, [1.0, None], 1), (5004, rows[0][1], None),
           (None, rows[0][1], 0), (5005, [1.0, 0.0], 1), (5006, [], 1), (5007, [math.inf] * 32, 1)]
    found = embeddings.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    assert len(found) == len(rows) + len(odd)
    unit = np.array([np.float32(v) for v in vectors], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(near, False)
    root = np.arange(len(rows))
    while (new := np.minimum(root, np.where(near, root, len(rows)).min(axis=1))).tolist() != root.tolist():
        root = new
    got = {r.vec_id: r for r in found}
    share = sum(got[i].n_links for i in range(len(rows))) / near.sum()
    assert 0.99 <= share <= 1 and all(got[i].n_links <= near[i].sum() for i in range(len(rows)))
    assert np.mean([got[i].component_id == root[i] for i in range(len(rows))]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i, _, _ in odd)
