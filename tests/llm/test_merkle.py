"""The manifest against a tree that is built node by node in Python."""

import hashlib

from cumulus.llm import merkle
from pyspark.sql import functions as F


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The top of a tree, and each leaf's siblings per level: before and after its node."""
    paths, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, under) in enumerate(run):
                for i in under:
                    paths[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
        nodes = [(sha(*[d for d, _ in run]), [i for _, under in run for i in under]) for run in runs]
    return nodes[0][0], paths


def test_manifest_equals_a_tree_built_by_hand(spark):
    texts = [None, "", "a\nb", "é", "x" * 5000, "same", "same"]
    # Groups of 29, 10, 4, 3 and 1 rows, one of them without a name; ids repeat and one is missing.
    groups = ["hot"] * 29 + [None] * 10 + ["Z"] * 4 + ["é"] * 3 + [""]
    rows = [(None if k == 7 else k // 2 * 5 % 23, s, texts[k % 7], "x") for k, s in enumerate(groups)]
    docs = spark.createDataFrame(rows, "id long, key string, text string, path string")
    digest = merkle.leaf(F.col("id"), F.col("text"))
    found = merkle.manifest(docs, digest, "key", "id", ["id", "key", "text", "path"])
    # A row changed after the manifest was made must lead to another root.
    changed = merkle.leaf(F.col("row.id"), F.concat("row.text", F.lit("!")))
    got = found.select("row.*", "leaf", "subroot", "root", merkle.proof(F.col("path")).alias("proof"),
                       (merkle.fold(F.col("leaf"), found["path"]) == F.col("root")).alias("whole"),
                       (merkle.fold(changed, found["path"]) == F.col("root")).alias("forged")).collect()

    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha(text(r[0]), text(r[2]))
    names = sorted(set(groups), key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in names]
    trees = [tree([leaf(r) for r in m]) for m in members]
    root, above = tree([top for top, _ in trees])
    expected = [(*r, leaf(r), top, root, sha(*[b + a for b, a in [*path, *up]]))
                for m, (top, paths), up in zip(members, trees, above) for r, path in zip(m, paths)]
    assert sorted(map(str, (tuple(r)[:8] for r in got))) == sorted(map(str, expected))
    assert all(r["whole"] for r in got)
    assert all(bool(r["forged"]) == (r["text"] is None) for r in got)  # a missing text stays missing
    assert merkle.manifest(docs.limit(0), digest, "key", "id", ["id"]).count() == 0
