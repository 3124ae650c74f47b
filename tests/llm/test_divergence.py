"""Source divergence against a plain Python version."""

import re
from collections import Counter

import numpy as np

from demandcast.llm import divergence
from demandcast.llm.divergence import Strip, source_divergence, strip_differences

SCHEMA = "doc_id long, text string, lang string, source string, share int"
FOLDED = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shares(counts, terms):
    total = sum(counts[t] for t in terms)
    return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(terms)) for t in terms}


def expected(rows, least_docs, most_terms):
    docs = [(lang or "", source or "", re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(FOLDED))) for _, text, lang, source, _ in rows]
    found = []
    for lang in {doc[0] for doc in docs}:
        held, total, sources = Counter(), Counter(), {}
        for _, source, terms in (doc for doc in docs if doc[0] == lang):
            held.update(set(terms))
            total.update(terms)
            sources.setdefault(source, Counter()).update(terms)
        kept = [t for t in held if held[t] >= least_docs]
        of_lang, of_source = shares(total, kept), {s: shares(c, kept) for s, c in sources.items()}
        for source, own in of_source.items():
            apart = {o: sum(abs(own[t] - other[t]) for t in kept) for o, other in of_source.items() if o != source}
            above = {t: own[t] - of_lang[t] for t in kept if sources[source][t] and own[t] > of_lang[t]}
            for part, items, most in (("pair", apart, None), ("term", above, most_terms)):
                ranked = sorted(items.items(), key=lambda item: (-item[1], item[0].encode()))[:most]
                found += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return sorted(found)


def odd_rows():
    words = ["Der", "the", "THE", "été", "x", "日本", "a-b", "c3d", "naïve", "Zug"]
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words, rng.integers(0, 12)))
        rows.append((i, None if i % 40 == 0 else text, [None, "", "en", "de"][i % 4], f"s{i % 13}" if i % 17 else None, i))
    return rows + [rows[7]] * 3 + [(900, "x " * 30_000, "en", "long", 0), (901, "42 !", "rare", "only", 0), (902, "", "rare", "none", 0)]


def test_divergence_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert sorted(map(tuple, source_divergence(docs, 10, 4).collect())) == expected(rows, 10, 4)


def test_empty_table_has_no_divergence(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trees_walked_together_give_exact_differences(monkeypatch):
    monkeypatch.setattr(divergence, "LEAF", (2, 4))
    rng = np.random.default_rng(1)
    for groups, others, terms in [(1, 1, 1), (5, 3, 9), (8, 8, 64), (7, 8, 50)]:
        strips, tables = [], []
        for n in (groups, others):
            unseen = rng.integers(1, 9, n)
            table, cells = np.repeat(unseen[:, None], terms, 1), rng.random((n, terms)) < 0.1
            table[cells] = rng.integers(10, 99, cells.sum())
            strips.append(Strip(unseen, *np.nonzero(cells), table[cells], terms, 8, 64))
            tables.append(table)
        plain = np.abs(tables[0][:, None] - tables[1][None]).sum(axis=2)
        assert (strip_differences(*strips, 8, 64) == plain).all()
