"""Near-duplicate vectors and connected components against brute force, on made-up rows."""

import random

import numpy as np

from meteoflux.llm.components import connected_components
from meteoflux.llm.near_vectors import near_vectors

VECTORS = "vec_id long, embedding array<float>, label int"


def test_components_of_chains_stars_and_loops(frame):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)]
    links += [(5000, 5000), (6001, 6000), (6001, 6000), (None, 1)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(
        frame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, **{1000 + i: 1000 for i in range(200)},
                   6000: 6000, 6001: 6000}
    assert connected_components(frame([], "a long, b long")).count() == 0


def test_vectors_link_like_by_brute_force(frame):
    rng = np.random.default_rng(6)
    rows = []
    for centre in rng.normal(size=(25, 24)):
        rows += [(centre + rng.normal(size=24) * s, int(rng.integers(2))) for s in
                 (0, 0, .1, .1, .2, .2, .3, .3)]
    data = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    one = data[0][1]
    data += [(900, None, 0), (901, [0.0] * 24, 0), (902, [*one[:-1], None], 0), (904, [], 0),
             (903, [*one[:-1], float("nan")], 0), (905, one, None), (906, one[:-1], data[0][2])]
    sound = {i: np.array(v, float) for i, v, label in data[:len(rows)]}
    links = {i: {j for j in sound if j != i and data[i][2] == data[j][2] and sound[i] @ sound[j] / (
        np.linalg.norm(sound[i]) * np.linalg.norm(sound[j])) >= 0.93} for i in sound}
    for block_rows in (2000, 6):
        got = {r["vec_id"]: r for r in near_vectors(frame(data, VECTORS), block_rows=block_rows).collect()}
        assert len(got) == len(data)
        total = sum(map(len, links.values()))
        assert sum(got[i]["n_links"] for i in sound) >= 0.98 * total
        assert all(got[i]["n_links"] <= len(links[i]) for i in sound)
        for i in range(900, 907):
            assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
        for i in sound:
            if got[i]["n_links"]:
                assert got[i]["component_id"] <= i
                assert all(got[j]["component_id"] == got[i]["component_id"] for j in links[i]) \
                    or sum(got[j]["n_links"] for j in links) < total
    assert near_vectors(frame([], VECTORS)).count() == 0
