"""Vector codes against a plain search over all entries, on made-up vectors."""

import hashlib
import random

from meteoflux.llm import queries
from meteoflux.llm.vector_codes import encode_vectors

VECTORS = "vec_id long, embedding array<float>, label int, code string"  # the last name clashes


def plain_codes(vectors, parts, entries, rounds):
    """{id: (code, error)} and the digest of the codebooks, by trying every entry."""
    whole = {i: [int(x * 256 // 1) for x in v] for i, v in vectors.items()}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, some in members.items():
                book[k] = [sum(column) // len(some) for column in zip(*some)]
    codes = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return ({i: ("".join(f"{k:02x}" for _, k in c), sum(e for e, _ in c)) for i, c in codes.items()},
            hashlib.sha256(text.encode()).hexdigest())


def test_codes_equal_those_of_a_plain_search(frame):
    rng = random.Random(11)
    vectors = {i: [rng.choice([-0.5, 0.25, 0.0, rng.gauss(0, .2)]) for _ in range(12)] for i in range(700)}
    vectors |= {i: vectors[i - 700] for i in range(700, 760)}  # ties and copies
    vectors = {i: [float(x) for x in v] for i, v in vectors.items()}
    rows = [(i, v, i % 3 or None, "x") for i, v in vectors.items()]
    odd = [(2000, None, 1, None), (2001, [1.0] * 11 + [None], 1, None), (2002, [float("nan")] * 12, 1, None),
           (2003, [float("inf")] * 12, 1, None), (2004, [], 1, None), (2005, [0.5] * 7, None, None),
           (2006, [1e30] * 7, None, None)]
    df = frame(rows + odd, VECTORS)
    stored = {r["vec_id"]: r["embedding"] for r in df.where("vec_id < 2000").collect()}
    want, digest = plain_codes(stored, 4, 20, 2)
    got = {r["vec_id"]: r for r in encode_vectors(df, 4, 20, 2).collect()}
    assert {i: (got[i]["code"], got[i]["error"]) for i in want} == want
    assert {got[i]["codebooks_sha256"] for i in want} == {digest}
    assert got.keys() - want.keys() == {2004, 2005, 2006}
    assert [got[i]["error"] for i in (2004, 2005, 2006)] == [0, 0, 0]
    assert encode_vectors(frame([], VECTORS)).count() == 0


def test_query_sums_errors_by_label(spark, small):
    rows = queries.compressed_vectors(spark, small).collect()
    table = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    want, digest = plain_codes({r["vec_id"]: r["embedding"] for r in table}, 16, 64, 2)
    label = {r["vec_id"]: r["label"] for r in table}
    assert {r["vec_id"]: (r["code"], r["error"]) for r in rows} == want
    for r in rows:
        assert r["codebooks_sha256"] == digest
        assert r["label_error"] == sum(want[i][1] for i in want if label[i] == label[r["vec_id"]])
