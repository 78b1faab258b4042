"""Near vectors against all pairs."""

import numpy as np
import pytest

from weft.llm import covertree


def _expected(rows, min_cosine):
    """{id: (links, smallest reachable id)} by comparing every two vectors of a group."""
    def usable(v):
        return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v)
    scaled = {i: np.array(v) / np.abs(v).max() for i, v, g in rows if usable(v) and g is not None}
    units = {i: v / np.linalg.norm(v) for i, v in scaled.items()}
    groups = {i: (g, len(v or [])) for i, v, g in rows}
    links = {i: [j for j in units if i in units and i != j and groups[i] == groups[j] and units[i] @ units[j] >= min_cosine]
             for i in groups}
    found = {}
    for i in groups:
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        found[i] = len(links[i]), min(seen)
    return found


@pytest.fixture(scope="module")
def vectors():
    """Spread vectors, loose and tight groups of near copies, chains, exact copies and unusable rows."""
    random = np.random.default_rng(4)
    rows = list(random.normal(size=(150, 6)))
    for spread in (0.3, 0.1, 0.02, 0.001, 1e-7):
        rows += list(random.normal(size=6) + spread * random.normal(size=(40, 6)))
    angles = np.arange(60) * 0.15
    rows += list(np.column_stack([np.cos(angles), np.sin(angles), np.zeros((60, 4))]))
    rows += [rows[200]] * 10 + [rows[210] * 1e200, rows[210] * 1e-200]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [None, 1.0, 1.0, 1.0, 1.0, 1.0], [float("inf")] + [1.0] * 5, [1.0, 2.0]]
    found = [([float(x) for x in v], [1, 1, 2][i % 3]) for i, v in enumerate(rows)] + [(v, 1) for v in odd]
    found += [(found[200][0], None), ([1.0, 2.0], 1)]
    order = random.permutation(len(found))
    return [(int(n), *found[i]) for n, i in enumerate(order)]


@pytest.mark.parametrize("block", [covertree.BLOCK, 50])
@pytest.mark.parametrize("min_cosine", [0.98, 0.9])
def test_links_equal_all_pairs(spark, vectors, block, min_cosine):
    rows = spark.createDataFrame([(*r, "x") for r in vectors], "vec_id bigint, embedding array<double>, label int, node string")
    found = covertree.near_vectors(rows, min_cosine, block=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == _expected(vectors, min_cosine)
    assert len(found) == len(vectors)


def test_tree_levels_are_nested_balls():
    random = np.random.default_rng(5)
    vectors = np.concatenate([random.normal(size=(300, 5)), 1 + 0.05 * random.normal(size=(300, 5))])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    order, level = covertree.build_tree(vectors)
    assert sorted(order) == list(range(600))
    tree = covertree.Tree(vectors[order], level, np.ones(600, int))
    for radius, reach in zip(covertree.RADII, tree.reach):
        assert reach.max() <= radius + 1e-9
    assert len(tree.starts[0]) == 1 and len(tree.starts[-1]) == 600


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    assert covertree.near_vectors(empty, 0.98).count() == 0
