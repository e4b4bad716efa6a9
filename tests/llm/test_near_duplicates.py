import random

import numpy as np
import pytest
import xxhash

from panelcast.llm.components import connected_components
from panelcast.llm.embeddings import near_vectors
from panelcast.llm.simhash import fingerprint, near_duplicates, near_pairs


def smallest_reachable(nodes, links):
    """Components by repeated merging."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_hubs_and_random_links(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (9, 8)]
    links += [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(90)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert got == {n: expected[n] for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 3, 4, 5])
def test_grid_join_finds_exactly_the_near_pairs(spark, bits):
    draw = random.Random(bits)
    prints = {0, 2**64 - 1, 1, 2**63}
    for _ in range(60):
        centre = draw.getrandbits(64)
        prints |= {centre} | {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 7))) for _ in range(6)}
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    got = {tuple(r) for r in near_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), bits).collect()}
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
    assert got == expected


def test_fingerprint_by_definition():
    def plain(text):
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).replace("\n", " ").split(" ") if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", " \n", "One", "One two", "É É É é", "a b c a b c a b c", "x\u00a0y z\nQ  r s t"):
        assert fingerprint(text) == plain(text)


def test_document_groups(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long, "x"), (3, long, "x"), (4, long + " end", None), (9, None, "x"), (8, "", "x"), (7, "other words here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got[5] == got[3] and got[3][1] == 3
    assert got[9] == got[8] == ("0" * 16, 8)
    near = (int(got[4][0], 16) ^ int(got[3][0], 16)).bit_count() <= 3
    assert got[4][1] == (3 if near else 4)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_all_cosines(spark, data_root):
    draw = np.random.default_rng(2)
    rows, number = [], 0
    for label in (0, 1):
        for centre in draw.standard_normal((40, 32)):
            for spread in (0, 0, 0.1, 0.25, 0.3):
                rows.append((number, [float(x) for x in centre + spread * draw.standard_normal(32)], label))
                number += 1
    rows += [(number, None, 0), (number + 1, [0.0] * 32, 0), (number + 2, [float("nan")] + [1.0] * 31, 0),
             (number + 3, [None] + [1.0] * 31, 0), (number + 4, rows[0][1], None), (number + 5, [1e200] * 32, 1),
             (number + 6, [1e-200] * 32, 1), (number + 7, [], 1), (number + 8, [1.0, 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = []
    sound = [(i, np.array(v) / max(map(abs, v)), label) for i, v, label in rows
             if v and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    for i, v, a in sound:
        for j, w, b in sound:
            if i < j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links.append((i, j))
    group = smallest_reachable([r[0] for r in rows], links)
    # Small blocks, so that links run between blocks as well.
    for r in near_vectors(vectors, block_vectors=30).collect():
        assert r["n_links"] == sum(r["vec_id"] in link for link in links)
        assert r["component_id"] == group[r["vec_id"]] and r["kept"] == (r["vec_id"] == r["component_id"])
    assert near_vectors(vectors.limit(0)).count() == 0


def test_vectors_without_an_id_and_with_a_repeated_one(spark):
    near, far = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0]
    rows = [(None, near), (7, [1.0, 0.0, 0.12]), (9, near), (7, far), (None, [-1.0, -1.0, 5.0]), (None, None)]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, near_vectors(vectors).collect()), key=str)
    assert got == sorted([(None, 2, 7, False), (7, 2, 7, True), (9, 2, 7, False), (7, 0, 7, True), (None, 0, None, True),
                          (None, 0, None, True)], key=str)
