"""Corpus operators on small tables made up for these tests, compared with plain Python."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import decontamination, languages, lattice_model, mixing, near_duplicates, nearest_vectors, packed_ids
from demandcast.llm import repeated_passages, shards, token_counts
from demandcast.llm.components import connected_components
from demandcast.llm.vocabulary import Vocabulary
from demandcast.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, size string, _part string, count string"
WORDS = ["river", "stone", "under", "the", "old", "bridge", "light", "morning", "a", "quiet", "walks", "seven", "green", "hills", "of", "home"]


def prose(seed: int, n: int) -> str:
    numbers = random.Random(seed)
    return " ".join(numbers.choice(WORDS) + numbers.choice(["", "", "s", "ly", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Normal, odd and repeated texts; the last columns clash with names that the operators use."""
    base = prose(1, 120)
    rows = {k: prose(k, 30 + 7 * k) for k in range(2, 30)}
    rows |= {30: None, 31: "", 32: " \t\n ", 33: "word", 34: "Émile ÀÉ 日本語 \x00!", 35: "x" * 3000, 36: "the " * 4000, 40: base, 41: base, 42: base + " end", 43: "Start " + base.upper()}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 9 == 0 else "en", None if k % 7 == 0 else f"s{k % 3}", "x", "y", "z") for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary() -> Vocabulary:
    pieces = ["▁", "▁the", "▁ri", "ver", "er", "s", "ly", "▁st", "one", "on", "e", "r", "i", "v", "t", "h", "o", "n", "l", "y", "a"]
    return Vocabulary({piece: -float(k % 7) for k, piece in enumerate(pieces)}, True)


def segmentations(text, pieces):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            for rest in segmentations(text[end:], pieces):
                yield [text[:end], *rest]


def test_word_hashes_tell_words_apart_and_fold_case():
    text = "The the THE other\tth e é É".encode()
    hashes = word_hashes(text)
    assert len(hashes) == len(text.split()) and hashes[0] == hashes[1] == hashes[2]
    assert len(set(hashes.tolist())) == 6
    assert len(word_hashes(b"")) == len(word_hashes(b" \n")) == 0


def test_token_counts_match_the_tokenizers_library(docs, empty, texts):
    from tokenizers import Tokenizer, models

    pieces = vocabulary()
    reference = Tokenizer(models.Unigram([("<unk>", min(pieces.scores.values())), *pieces.scores.items()], 0, False)).model
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, pieces).collect()}
    for doc_id, text in texts.items():
        tokens = reference.tokenize("▁" + text.replace(" ", "▁")) if text else []
        assert got[doc_id] == sum(len(t.value.encode()) if t.id == 0 else 1 for t in tokens), doc_id
    assert token_counts.count_tokens(empty, pieces).count() == 0


def test_shards_are_contiguous_gapless_and_balanced(docs, empty):
    rows = sorted(shards.assign_shards(shards.document_sizes(docs), 4).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = Counter()
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        sizes[shard] = sum(r["size"] for r in own)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    whole = shards.shard_documents(docs, 4)
    assert {r.doc_id: r.shard for r in whole.collect()} == {r.doc_id: r.shard for r in rows}
    assert shards.shard_documents(empty, 4).count() == 0


def test_scores_sum_over_all_segmentations():
    pieces = Vocabulary({k: 1 / 40 for k in vocabulary().scores}, True)
    score = lattice_model.Spelling(pieces, 1e-4).log10_probability()
    expected = sum(math.prod(pieces.scores[p] for p in cut) for cut in segmentations("▁rivers", pieces.scores))
    assert score(b"rivers") == pytest.approx(math.log10(expected))
    assert score(b"x" * 500) == pytest.approx(math.log10(1 / 40) - 4 * 500)


def test_long_words_take_part_in_fitting(spark):
    """Each fitted piece of one long word has the share of its characters, as in a short one."""
    pieces = Vocabulary({"▁": -1.0, "a": -2.0, "b": -3.0}, True)
    for times in (10, 1000):
        words = spark.createDataFrame([(("aab日" * times).encode(), 1)], "word binary, count long")
        fitted = lattice_model.fit_spelling(words, pieces)
        assert fitted.pieces.scores["a"] == pytest.approx(2 * fitted.pieces.scores["b"], rel=0.01)
        assert 256 * fitted.byte == pytest.approx(fitted.pieces.scores["b"], rel=0.3)


def test_likelihoods_count_training_words_only(docs, empty, texts):
    training = F.col("doc_id") % 3 != 0
    rows = {r.doc_id: r for r in lattice_model.score_documents(docs, vocabulary(), training).collect()}
    words = {k: (t or "").lower().split() for k, t in texts.items() if k != 34}
    learned = Counter(w for k, t in texts.items() if k % 3 for w in (t or "").encode().lower().decode().split())
    ends = sum(k % 3 != 0 for k in texts)
    total, different = sum(learned.values()) + ends, len(learned) + 1
    for k, own in words.items():
        base = sum(math.log10((n + 1) / (total + different + 1)) for n in [*(learned[w] for w in own), ends])
        assert rows[k].base_score == pytest.approx(base)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(own) + 1, sum(learned[w] > 0 for w in own) + 1, total)
        assert math.isfinite(rows[k].score) and rows[k].score < 0
    assert lattice_model.score_documents(empty, vocabulary(), training).count() == 0


def test_passages_across_documents_are_found_and_cut(spark, empty):
    passage = prose(99, 55)
    rows = [(k, f"{prose(k + 500, 90)} {passage if k % 4 == 0 else ''} {prose(k + 900, 60)}") for k in range(40)] + [(50, None), (51, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in found.collect()} == {(k, 0) for k in range(4, 40, 4)}
    cut = {r.doc_id: r.text for r in repeated_passages.cut_passages(docs, found).collect()}
    assert all(cut[k] == text if k % 4 or k in (0,) or k >= 50 else len(cut[k]) < len(text) - 80 for k, text in rows)
    assert repeated_passages.repeated_passages(empty).count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_packed_ids_unpack_anywhere(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001)
    packed = packed_ids.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (packed_ids.unpack(packed, width, 0, 1001) == ids).all()
    assert (packed_ids.unpack(packed, width, 333, 700) == ids[333:700]).all()


def test_written_ids_are_those_of_the_tokenizer(spark, docs, empty, texts, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    packed_ids.write_packed_ids(docs, tokenizer, 2, scratch_dir + "/ids")
    rows = sorted(packed_ids.read_packed_ids(spark, scratch_dir + "/ids").collect(), key=lambda r: r.doc_id)
    start, reference = 0, Tokenizer.from_file(path)
    for row in rows:
        ids = [*reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    packed_ids.write_packed_ids(empty, tokenizer, 2, scratch_dir + "/none")
    assert len(rows) == len(texts) and packed_ids.read_packed_ids(spark, scratch_dir + "/none").count() == 0


def components(links, ids):
    low = {i: i for i in ids}
    while changed := [(a, b) for a, b in links if low[a] != low[b]]:
        for a, b in changed:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(5, k) for k in range(6, 60)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components(links, got)


def test_near_duplicates_match_all_pairs(spark, docs, empty, texts):
    numbers = random.Random(3)
    edited = dict(texts)
    for k in range(100, 160):  # a large group of copies, each with words of its own
        words = prose(1, 120).split()
        for _ in range(numbers.choice([1, 2, 4])):
            words[numbers.randrange(120)] = f"w{numbers.random()}"
        edited[k] = " ".join(words)
    table = spark.createDataFrame(list(edited.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(table, size=4).collect()}
    sets = {}
    for k, text in edited.items():
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(links, sets)
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in rows.items()} == {k: (len(s), expected[k], expected[k] == k) for k, s in sets.items()}
    assert near_duplicates.drop_near_duplicates(docs).filter("doc_id in (40, 41, 42, 43)").count() == 1
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_mix_comes_near_its_targets_and_repeats_itself(spark, empty):
    rows = [(k, prose(k, 5 + k % 40), f"s{k % 5}" if k % 5 else None) for k in range(900)] + [(900, None, "s1"), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_documents(docs).collect()
    taken, targets = Counter(), {}
    for r in mix:
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
        assert r.copies <= 3
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in mix))
    assert all(abs(taken[s] - t) <= 90 for s, t in targets.items())
    assert sorted(mix, key=str) == sorted(mixing.mix_documents(docs.repartition(7)).collect(), key=str)
    whole = Counter(r.doc_id for r in mixing.take_mix(docs).collect())
    assert whole == Counter({r.doc_id: r.copies for r in mix if r.copies})
    assert mixing.take_mix(empty).count() == 0


def test_nearest_vectors_are_exact(spark):
    numbers = np.random.default_rng(4)
    rows = [(int(k), [float(x) for x in v]) for k, v in enumerate(numbers.normal(0, 0.3, (700, 20)).round(1))]
    rows += [(700, rows[0][1]), (701, None), (702, [1.0, None]), (703, [float("nan")]), (704, [float("inf"), 1.0]), (705, [0.5])]
    vectors = nearest_vectors.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
    whole = {k: np.floor(256 * np.float32(np.array(v + [0.0] * (20 - len(v)))).astype(float)) for k, v in rows if k < 701 or k == 705}
    expected = set()
    for q in range(0, 701, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert nearest_vectors.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_changed_benchmark_items_are_found(spark, empty):
    items = [(k, prose(3000 + k, 15 + k)) for k in range(40)] + [(99, None), (98, "...")]
    rows, leaks = [(1000, None), (1001, "")], set()
    for k in range(200):
        text = prose(5000 + k, 150).split()
        if k < 40:
            item = items[k][1].upper().split()
            item[len(item) // 2 :: 12] = ["changed"] * len(item[len(item) // 2 :: 12])
            text[70:70] = item
            leaks.add((k, k))
        rows.append((k, ", ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()}
    assert found <= leaks and len(found) >= 0.95 * len(leaks)
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {k for k, _ in rows} - {k for k, _ in found}
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == decontamination.find_items(empty, benchmark).count() == 0


@pytest.mark.parametrize("share", [0.1, 0.2])
@pytest.mark.parametrize("change", ["changed", "dropped", "added"])
def test_every_item_within_the_tolerance_is_found(spark, share, change):
    """The items and their spoilt copies are made up; the edits are spread evenly, which leaves the shortest runs."""
    items = [(k, " ".join(f"w{(k * 31 + i * 7) % 400}" for i in range(3 + k))) for k in range(1, 90)]
    rows = []
    for k, text in items:
        words = text.split()
        edits = int(share * len(words))
        for e in reversed(range(edits)):
            at = (e + 1) * len(words) // (edits + 1)
            words[at : at + (change != "added")] = [] if change == "dropped" else [f"new{e}"]
        rows.append((k, f"{prose(k, 50)} {' '.join(words)} {prose(k + 100, 50)}"))
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_items(docs, benchmark).collect()}
    assert {k: found.get((k, k)) for k, _ in items} == {k: int(share * len(text.split())) for k, text in items}


def test_languages_and_their_spans(spark, empty):
    german = "der schnelle braune fuchs springt über den faulen hund und läuft durch die stadt nach hause".split()
    english = "the quick brown fox jumps over the lazy dog and runs through the town on its way back".split()
    russian = "быстрая лиса прыгает через ленивую собаку и бежит домой".split()
    numbers, rows = random.Random(2), []
    for k in range(240):
        lang, words = [("de", german), ("en", english), ("ru", russian)][k % 3]
        rows.append((k, " ".join(numbers.choices(words, k=20)), lang))
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(1, " ".join(german), "x"), (2, " ".join(russian), "x"), (3, " ".join(english * 2 + german), "x"), (4, None, "x"), (5, "12 !", None), (6, "日本語", "x")]
    got = {r.doc_id: r for r in languages.identify_languages(spark.createDataFrame(tests, "doc_id long, text string, lang string"), model).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4, 5)] == ["de", "ru", "en", "und", "und"]
    assert [s.lang for s in got[3].spans] == ["en", "de"] and 0.5 < got[3].score < 0.8
    assert abs(got[3].spans[1].word - 36) <= 1
    assert got[6].lang_pred in model.languages and got[6].score == 0
    kept = languages.keep_identified(spark.createDataFrame(tests, "doc_id long, text string, lang string"), model)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3}
    nothing = languages.learn_languages(empty)
    assert {r.lang_pred for r in languages.identify_languages(spark.createDataFrame(tests, "doc_id long, text string, lang string"), nothing).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_large_table(spark):
    greek, dutch = "η γρήγορη αλεπού πηδά πάνω από τον σκύλο", "de snelle bruine vos springt over de luie hond en loopt naar huis"
    rows = [(k, prose(k, 30), "en") for k in range(3000)] + [(k, greek, "el") for k in range(3000, 3003)] + [(k, dutch, "nl") for k in range(3003, 3006)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs, sample=100)
    assert model.languages == ["el", "en", "nl"]
    assert [model.label(text)[:2] for text in (greek, dutch, prose(1, 30))] == [("el", 1.0), ("nl", 1.0), ("en", 1.0)]


def test_texts_in_several_learned_languages_are_kept(spark):
    parts = {
        "de": "der schnelle braune fuchs springt über den faulen hund und läuft nach hause",
        "el": "η γρήγορη αλεπού πηδά πάνω από τον τεμπέλη σκύλο και τρέχει στο σπίτι",
        "ru": "быстрая лиса прыгает через ленивую собаку и бежит домой через город",
    }
    model = languages.learn_languages(spark.createDataFrame([(k, t, lang) for k, (lang, t) in enumerate(parts.items())], "doc_id long, text string, lang string"))
    mixed = " ".join(parts.values())
    assert model.label(mixed)[1] < 0.5
    tests = spark.createDataFrame([(1, mixed), (2, "日本語 " * 9 + "hund"), (3, "12 !"), (4, None)], "doc_id long, text string")
    assert [r.doc_id for r in languages.keep_identified(tests, model).collect()] == [1]


def test_pipeline_keeps_columns_and_drops_copies(spark, docs, texts, scratch_dir):
    import corpus_pipeline

    folder = scratch_dir + "/tables"
    docs.write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(1, texts[20])], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    stage = docs
    for name, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, folder)
        assert stage.columns == docs.columns, name
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert 20 not in ids and len(ids & {40, 41, 42, 43}) <= 1 and not ids & {30, 31, 32}
    assert all(re.search(r"\w", r.text) and 0 <= r.shard < 40 for r in rows)


def test_numbers_that_look_like_letters_have_no_language(spark):
    rows = spark.createDataFrame([(1, "\u00bd \u2461 \u00b2", "en"), (2, "the river", "en")], "doc_id long, text string, lang string")
    model = languages.learn_languages(rows.filter("doc_id = 2"))
    assert {r.doc_id: r.lang_pred for r in languages.identify_languages(rows, model).collect()} == {1: "und", 2: "en"}


def test_marks_stay_in_their_words():
    assert languages.words_of("हिन्दी भाषा, e\u0301te\u0301 a²b ½ x_y 7") == ["हिन्दी", "भाषा", "e\u0301te\u0301", "a", "b", "x", "y"]
    assert languages.words_of(None) == languages.words_of("²½ 12") == []


def test_word_likelihoods_are_sums_over_trigrams(spark, monkeypatch):
    """Also where one call takes several steps, or forgets earlier words."""
    texts = {"en": "the cat sat on the mat", "de": "die Katze saß auf der Matte"}
    model = languages.learn_languages(spark.createDataFrame([(1, texts["en"], "en"), (2, texts["de"], "de")], "doc_id long, text string, lang string"))
    counts = {lang: Counter(f"<{w.lower()}>"[i : i + 3] for w in text.split() for i in range(len(w))) for lang, text in texts.items()}
    different = len(counts["en"] | counts["de"])
    words = ["the", "Matte", "İx", "quartz", "a"]
    want = [[sum(math.log((counts[lang][f"<{w.lower()}>"[i : i + 3]] + 1) / (counts[lang].total() + different + 1)) for i in range(len(w.lower()))) for lang in model.languages] for w in words]
    monkeypatch.setattr(languages, "TRIGRAMS_AT_ONCE", 4)
    assert np.allclose(model.likelihoods(words)[0], want)
    before = [model.label(text) for text in texts.values()]
    monkeypatch.setattr(languages, "REMEMBERED_SCORES", 8)
    model._known.clear()
    assert [model.label(text) for text in texts.values()] == before


def test_texts_in_unlearned_languages_of_the_same_script_go(spark):
    """Texts made up from common words of each language."""
    common = {
        "en": "the and that with from this have which their would there been water people time light house under between morning".split(),
        "it": "che della sono con questa nella anche come quando tempo acqua casa gente luce sotto mattina fiume ponte verde sempre".split(),
        "pl": "oraz jest przez nie wszystko czas woda ludzie dom pod rano rzeka most zielony zawsze kiedy takie jeszcze szczyt mgla".split(),
    }
    numbers = random.Random(6)
    text = lambda lang, n=30: " ".join(numbers.choices(common[lang], k=n))
    learned = [(k, text(lang), lang) for k, lang in enumerate(["en", "it"] * 400)]
    model = languages.learn_usual_texts(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    mixed, code = text("en") + " " + text("it"), "".join(numbers.choices("abcdef0123456789", k=40))
    junk = " ".join("".join(numbers.choices("qwxzkjvbp", k=7)) for _ in range(30))
    tests = [(1, text("en")), (2, text("it")), (3, mixed), (4, text("en", 3)), (5, text("en", 8) + " key=" + code), (6, text("pl")), (7, junk), (8, None), (9, "\u00bd 12")]
    kept = languages.keep_identified(spark.createDataFrame(tests, "doc_id long, text string"), model)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5]
