"""Toxicity: fuzzy lookup against plain edit distances, and labels learned from made-up texts."""

import itertools
import random

from demandcast.llm.toxicity import END, FuzzyLexicon, ToxicityModel, learn_toxicity, score_toxicity

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, toxic int"


def edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_lookup_finds_all_words_within_one_edit():
    terms = ["abc", "abca", "bcab", "cab"]
    lexicon = FuzzyLexicon({(term + END, k): 2.0 - k for term in terms for k in (0, 1)})
    for n in range(6):
        for letters in itertools.product("abc", repeat=n):
            word = "".join(letters)
            # The first letter must be right.
            least = min((edits(term, word) for term in terms if word[:1] == term[0]), default=9)
            found = lexicon.find(word)
            assert (found[1] if found else 9) == (least if least <= 1 else 9), word


def test_stems_match_any_ending():
    lexicon = FuzzyLexicon({("rotten", 0): 3.0, ("rotten", 1): 1.0})
    assert lexicon.find("rottenness") == ("rotten", 0) and lexicon.find("r0ttenly") == ("rotten", 1)
    assert lexicon.find("rot") is None and lexicon.find("") is None


def made_up(n, seed):
    """Texts made up for the test: insults are toxic, the same words quoted in a report are not."""
    rng = random.Random(seed)
    plain = ["table", "river", "green", "seven", "walks", "under", "paper", "music", "stone", "light"]
    rows, labels = [], []
    for i in range(n):
        words, kind = rng.choices(plain, k=30), i % 4
        insult = rng.choice(["blockhead", "nitwit", "dunderhead"])
        if kind == 0:
            words[12:14] = ["you", insult]
        elif kind == 1:
            words[10:16] = ["witness", "quoted", "word", f'"{insult}"', "in", "court"]
        rows.append((seed * 100_000 + i, " ".join(words), "extra"))
        labels.append((rows[-1][0], int(kind == 0)))
    return rows, labels


def test_quoted_and_misspelled_terms(spark):
    rows, labels = made_up(800, 1)
    model = learn_toxicity(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    held_out, truth = made_up(200, 2)
    odd = [
        (1, "go home you blockhaed nittwit of green paper", ""),
        (2, None, ""),
        (3, "", ""),
        (4, "river " * 50_000, ""),
        (None, "you dunderhead", ""),
        (5, "you dunderhead", ""),
        (5, "you dunderhead", ""),
    ]
    scored = score_toxicity(spark.createDataFrame(held_out + odd, DOCS), model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(held_out) + len(odd) and all(0 <= row.score <= 1 for row in scored)
    assert sum((scores[doc_id] >= 0.5) == bool(toxic) for doc_id, toxic in truth) >= 195
    assert scores[1] > 0.5 and scores[5] == scores[None] > 0.5
    assert scores[2] == scores[3] < 0.5 and scores[4] < 0.5


def test_without_labels_every_text_scores_alike(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([], LABELS))
    assert len({row.score for row in score_toxicity(docs, model).collect()}) == 1
    one_label = learn_toxicity(docs, spark.createDataFrame([(1, 0), (2, None)], LABELS))
    assert one_label.finds == {} and score_toxicity(docs.limit(0), ToxicityModel()).collect() == []
