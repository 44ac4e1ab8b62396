import numpy as np

from appgrove.llm.embeddings import IndexSettings, near_duplicate_vectors


def _brute_force(rows):
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    ids, labels = np.array([r[0] for r in usable]), np.array([r[2] for r in usable])
    units = np.array([r[1] for r in usable], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels) & (ids[:, None] != ids)
    groups = ids.copy()
    for _ in range(len(ids)):
        new = np.minimum(groups, np.where(linked, groups, 1 << 40).min(axis=1))
        if (new == groups).all():
            break
        groups = new
    found = {r[0]: (0, r[0]) for r in rows}
    return found | {int(i): (int(n), int(g)) for i, n, g in zip(ids, linked.sum(axis=1), groups, strict=True)}


def test_links_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    rows = []
    for i in range(900):
        vector = centres[rng.integers(60)] + rng.normal(size=16) * rng.choice([0.02, 0.12, 0.3])
        rows.append((i, vector.astype(np.float32).tolist(), int(rng.integers(3))))
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(40)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] + [0.0] * 15]
    rows += [(2000 + i, vector, 1) for i, vector in enumerate(bad)] + [(3000, rows[5][1], None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").selectExpr("*", "'x' as links")
    expected = _brute_force(rows)
    settings = IndexSettings(recall=1.0, queries=900, per_cell=20, block=16)
    found = near_duplicate_vectors(table, settings).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_rare_links_of_a_sparse_table_are_found(spark):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(6000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    noise = rng.normal(size=(200, 64))
    noise -= (noise * rows[:200]).sum(axis=1, keepdims=True) * rows[:200]
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    rows[200:400] = 0.94 * rows[:200] + np.sqrt(1 - 0.94**2) * noise
    table = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(rows)], "vec_id bigint, embedding array<double>, label int")
    found = near_duplicate_vectors(table, IndexSettings(per_cell=2))
    assert found.where("n_links > 0").count() >= 0.98 * 400
