"""The Merkle manifest against a plain Python version, and proofs of changed rows."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from demandcast.llm.manifest import fold_proof, merkle_manifest, proof_text, row_hash

SCHEMA = "doc_id long, lang string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def levels_over(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i : i + 8])) for i in range(0, len(last), 8)])
    return levels


def siblings(levels, at):
    found = ""
    for level in levels[:-1]:
        start = at // 8 * 8
        found += "".join(level[start:at] + level[at + 1 : start + 8])
        at //= 8
    return found


def expected(rows):
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[1]].append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in langs:
        by_lang[lang].sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row)))
    trees = [levels_over([leaf_of(row) for row in by_lang[lang]]) for lang in langs]
    top = levels_over([tree[-1][0] for tree in trees])
    return [
        (row[0], tree[0][at], tree[-1][0], top[-1][0], digest(siblings(tree, at) + siblings(top, k)))
        for k, (lang, tree) in enumerate(zip(langs, trees, strict=True))
        for at, row in enumerate(by_lang[lang])
    ]


def manifest(docs):
    leaves = docs.select("doc_id", "lang", row_hash(*[F.col(c) for c in docs.columns]).alias("leaf"))
    return merkle_manifest(leaves, "lang", ["doc_id"])


def proofs(docs):
    found = manifest(docs).select("doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")), 256))
    return sorted(map(tuple, found.collect()), key=str)


def test_manifest_of_trees_of_all_sizes(spark):
    sizes = {None: 1, "": 3, "de": 8, "en": 1100, "é": 65, "fr": 513}
    rows = [(i, lang, f"text {i % 7}" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", "without id"), (3, "en", "text 3"), (3, "en", "text 3")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert proofs(docs) == sorted(expected(rows), key=str)


def test_single_row_is_its_own_root(spark):
    row = manifest(spark.createDataFrame([(1, None, "a")], SCHEMA)).first()
    assert row.leaf == row.subroot == row.root == leaf_of((1, None, "a")) and row.proof == []


def test_empty_table_has_an_empty_manifest(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_proof_holds_for_the_row_alone(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}") for i in range(20)], SCHEMA)
    changed = F.sha2(F.col("leaf").cast("binary"), 256)
    found = manifest(docs).select("root", fold_proof(F.col("leaf"), F.col("proof")).alias("own"), fold_proof(changed, F.col("proof")).alias("other"))
    assert all(row.own == row.root != row.other for row in found.collect())


def test_output_names_in_the_input_are_replaced(spark):
    leaves = spark.createDataFrame([(1, "en", leaf_of((1,)), "old", "kept")], "doc_id long, lang string, leaf string, root string, tree string")
    row = merkle_manifest(leaves, "lang", ["doc_id"]).first()
    assert row.root == row.leaf and row.tree == "kept"
