"""The manifest against a plain tree of the same rows."""

import hashlib

import pytest

from tallyspark.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, rank int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The top of a tree and the siblings of each node up to it."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            siblings[i] += nodes[k - k % 8:k] + nodes[k + 1:k - k % 8 + 8]
            at[i] = k // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def plain(rows):
    """(lang, doc_id) -> leaf, subroot, root and digest of the proof."""
    found, tops = {}, []
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    proofs = [climb([leaf_of(r) for r in tree]) for tree in trees]
    root, upper = climb([top for top, _ in proofs])
    for tree, (top, siblings), last in zip(trees, proofs, upper):
        for r, own in zip(tree, siblings):
            found[r[2], r[0]] = (leaf_of(r), top, root, digest("".join(own + last)))
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "de": 64, "é": 65}, {"en": 4700, "": 3, None: 513}])
def test_proofs(spark, sizes):
    rows = []
    for k, (lang, n) in enumerate(sizes.items()):
        ids = [(-1) ** i * i * (1 + 10 ** 15 * (i % 7 == 0)) + k for i in range(n)]
        rows += [(i, None if i % 5 else "web", lang, i % 11 or None, (None, "", "Ünï A", "x" * 300)[i % 4], "clash", i % 3) for i in ids]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    # Every third text is changed after the manifest was made.
    changed = spark.createDataFrame([(*r[:4], (r[4] or "") + "!" if r[0] % 3 == 0 else r[4], *r[5:]) for r in rows], SCHEMA)
    expected = plain(rows)
    got = manifest.build_manifest(table).verify(changed).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == expected[r.lang, r.doc_id]
        assert r.verified == (r.folded_root == r.root) == (r.doc_id % 3 != 0)


def test_repeated_missing_and_unknown_ids(spark):
    rows = [(1, "a", "en", 1, "one", "", 0)] * 3 + [(2, "a", "en", 1, t, "", 0) for t in ("two", "other")] + [(None, "a", "en", 1, t, "", 0) for t in "xyzz"]
    made = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))
    got = made.verify(spark.createDataFrame(rows + [(3, "a", "en", 1, "new", "", 0), (1, "a", "fr", 1, "one", "", 0)], SCHEMA)).collect()
    ok = sorted((str(r.doc_id), r.lang, r.verified) for r in got)
    assert ok == sorted([("1", "en", True)] * 3 + [("2", "en", False), ("2", "en", True)] + [("None", "en", True)] * 4 + [("3", "en", False), ("1", "fr", False)])
    assert len({r.root for r in got if r.root}) == 1


def test_no_documents(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert manifest.build_manifest(table).verify(table).collect() == []
