"""The dataset manifest against a tree built in plain Python. All rows are made up here."""

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from weatherlake.llm import dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, path string, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def joined(nodes, paths):
    """The last node over ``nodes`` (hash, rows below it), noting the siblings passed by each row."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for at, (_, members) in enumerate(run):
                for member in members:
                    paths[member].append(("".join(h for h, _ in run[:at]), "".join(h for h, _ in run[at + 1:])))
        nodes = [(digest("".join(h for h, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return nodes[0]


def plain_manifest(rows):
    groups, paths, subroots = defaultdict(list), defaultdict(list), {}
    for row in sorted(rows):
        groups[row[1]].append(row)
    tops = []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        tops.append(joined([(leaf_of(r, r[4]), [r[0]]) for r in groups[source]], paths))
        subroots |= dict.fromkeys(tops[-1][1], tops[-1][0])
    root = joined(tops, paths)[0]
    want = {}
    for row in rows:
        text = row[4]
        if text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
            text = text.replace("\n", "")
        node = leaf_of(row, text)
        for before, after in paths[row[0]]:
            node = digest(before + node + after)
        proof = digest("".join(b + a for b, a in paths[row[0]]))
        want[row[0]] = (leaf_of(row, row[4]), subroots[row[0]], root, proof, node, node == root)
    return want


def written(spark, path, rows):
    spark.createDataFrame([(*r, 1, "clash", "clash") for r in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    pick = random.Random(4)
    sizes = {"hot": 760, "é": 28, None: 9, "": 4, "two": 2, "one": 1, "Z": 3}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    pick.shuffle(sources)
    texts = ["", None, "a\nb\n", "no break", "日本\n語", "long \n" * 4000]
    rows = [(3 * i - 50, s, pick.choice(["en", None]), pick.choice([7, None]), texts[i % 6]) for i, s in enumerate(sources)]
    got = dataset_manifest.document_manifest(spark, written(spark, tmp_path / "some", rows)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain_manifest(rows) and len(got) == len(rows)


def test_manifest_of_one_row_and_of_none(spark, tmp_path):
    rows = [(5, None, None, None, "only\none")]
    got = dataset_manifest.document_manifest(spark, written(spark, tmp_path / "one", rows)).collect()
    assert [tuple(r[1:]) for r in got] == [plain_manifest(rows)[5]] and got[0].root == got[0].leaf
    assert dataset_manifest.document_manifest(spark, written(spark, tmp_path / "none", [])).collect() == []


def test_rows_without_key_and_repeated_rows_are_proven_too(spark):
    rows = spark.createDataFrame([(None, "a", "x"), (1, "a", "y"), (1, "a", "y"), (1, "a", "z"), (2, None, "w")], "id int, g string, leaf string")
    found = dataset_manifest.manifest(rows, "id", "g")
    got = found.select("root", dataset_manifest.folded(F.col("leaf"), F.col("path")).alias("to")).collect()
    assert len(got) == 5 and all(r.to == r.root for r in got) and len({r.root for r in got}) == 1
    pair = digest("".join((digest("xyy"), digest("z"))))
    assert got[0].root == digest("w" + pair)
