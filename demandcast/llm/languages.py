"""Languages of texts, also of texts that mix several.

Words are runs of letters. The script of a word leaves the languages written in it as
candidates, letter trigrams score the word for each, and a Viterbi search with a penalty
for every switch labels the text's spans.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# About so many labelled documents of each language are learned from, and so many of its trigrams are kept.
SAMPLE_DOCUMENTS = 20_000
MOST_TRIGRAMS = 200_000
# Parts in which the most frequent trigrams of a language are picked, so that no task ranks all of them.
TRIGRAM_PARTS = 64
# What a switch of language costs, in natural log units, and the most that one word can say.
SWITCH_PENALTY = 12.0
WORD_LIMIT = 8.0
# A language is written in a script if this share of its words is.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
_SIGNS = [chr(code) for code in range(0x80, 0x20000)]
# Fractions, circled and raised numbers, which the pattern would take for letters.
_NUMBERS = "".join(sign for sign in _SIGNS if sign.isnumeric() and not sign.isalpha() and not sign.isdecimal())
# Accents and vowel signs that follow their letter, and the invisible joiners between letters.
_MARKS = "".join(sign for sign in _SIGNS if unicodedata.category(sign).startswith("M")) + "\u200c\u200d"
_LETTERS = re.compile(r"[^\W\d_]+")
_MARKED_LETTERS = re.compile(rf"[^\W\d_{_NUMBERS}]+(?:[{_MARKS}]+[^\W\d_{_NUMBERS}]*)*")
_RARE = frozenset(_NUMBERS + _MARKS)
# Codes such as keys and dates, which belong to no language.
_CODES = re.compile(r"(?<!\S)[^\s\d]*+\d\S*")
# A text is foreign if it fits its language worse than the mean by so many standard deviations,
# which are known from at least so many texts.
FOREIGN, LEAST_TEXTS = 6.0, 50
# Words that a task remembers: as many as fit so many scores, and trigrams that are summed at once.
REMEMBERED_SCORES, TRIGRAMS_AT_ONCE = 1_600_000, 1_000_000
# First code point and name of the letters' script, from there to the next row.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "other"), (0x20000, "han"),
]
SCRIPT_NAMES = list(dict.fromkeys(name for _, name in SCRIPTS))
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_OF_START = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


def words_of(text: str | None) -> list[str]:
    """Runs of letters in a text, with the marks on them."""
    text = text or ""
    # The second pattern is right for every text, but ten times slower.
    plain = text.isascii() or _RARE.isdisjoint(text)
    return (_LETTERS if plain else _MARKED_LETTERS).findall(text)


def scripts_of(words: list[str]) -> np.ndarray:
    """Place in ``SCRIPT_NAMES`` of the script of each word's first letter."""
    first = np.fromiter((ord(word[0]) for word in words), dtype=np.int64, count=len(words))
    return _SCRIPT_OF_START[np.searchsorted(_SCRIPT_STARTS, first, side="right") - 1]


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter trigrams of all words with their ends marked, as numbers, and the place of each one's word."""
    marked = f"<{'><'.join(words).lower()}>"
    signs = np.frombuffer(marked.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    inside = (signs[:-2] != ord(">")) & (signs[1:-1] != ord(">"))
    numbers = signs[:-2] << 42 | signs[1:-1] << 21 | signs[2:]
    return numbers[inside], (np.cumsum(signs == ord("<")) - 1)[:-2][inside]


@dataclass
class LanguageModel:
    """Trigram counts per language, and the languages of each script.

    ``grams`` holds all trigrams in order. Those of place ``k`` have the entries ``starts[k]``
    to ``starts[k + 1]`` of ``owners`` (a language that has it) and ``gains`` (the log of its
    count plus 1), so a trigram takes room only for the languages that have it.
    """

    languages: list[str]
    grams: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    gains: np.ndarray
    totals: np.ndarray  # log of each language's trigrams
    scripts: np.ndarray  # one row per script, one column per language
    # Per language: mean fit of its texts, their variance and that of their words.
    usual: dict[str, tuple[float, float, float]] = field(default_factory=dict)
    _places: dict[str, int] = field(default_factory=dict, repr=False)
    _known: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    def likelihoods(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of every word in every language, and the words' numbers of trigrams."""
        numbers, word = trigrams(words)
        sums = np.zeros((len(words), len(self.languages)))
        for start in range(0, len(numbers) if len(self.grams) else 0, TRIGRAMS_AT_ONCE):
            some, of = numbers[start : start + TRIGRAMS_AT_ONCE], word[start : start + TRIGRAMS_AT_ONCE]
            place = np.minimum(np.searchsorted(self.grams, some), len(self.grams) - 1)
            found = self.grams[place] == some
            begin, owners = self.starts[place[found]], np.diff(self.starts)[place[found]]
            entry = np.repeat(begin - np.cumsum(owners) + owners, owners) + np.arange(owners.sum())
            cell = np.repeat(of[found] - of[0], owners) * len(self.languages) + self.owners[entry]
            part = sums[of[0] : of[-1] + 1]
            part += np.bincount(cell, self.gains[entry], minlength=part.size).reshape(part.shape)
        lengths = np.bincount(word, minlength=len(words))
        return sums - lengths[:, None] * self.totals, lengths

    def places(self, words: list[str]) -> np.ndarray:
        """Where ``_known`` describes each word, until the next call.

        ``scores`` are relative to the best candidate, which has 0; a word in a script of none
        of the languages says nothing. ``fits`` are mean log probabilities of the trigrams,
        ``letters`` the words' lengths, and ``written`` tells whether their script is learned.
        """
        new = [word for word in dict.fromkeys(words) if word not in self._places]
        if not self._known or len(self._places) + len(new) > len(self._known["letters"]):
            self._places.clear()
            new = list(dict.fromkeys(words))
            room = max(REMEMBERED_SCORES // len(self.languages), len(new))
            scores, fits = (np.zeros((room, len(self.languages)), dtype=np.float32) for _ in range(2))
            self._known = {"scores": scores, "fits": fits, "letters": np.zeros(room, dtype=np.int64), "written": np.zeros(room, dtype=bool)}
        if new:
            start, end = len(self._places), len(self._places) + len(new)
            sums, lengths = self.likelihoods(new)
            may = self.scripts[scripts_of(new)]
            best = np.where(may, sums, -np.inf).max(axis=1, keepdims=True)
            written = may.any(axis=1)
            best[~written] = 0.0
            relative = np.where(may, np.maximum(sums - best, -WORD_LIMIT), -WORD_LIMIT)
            self._known["scores"][start:end] = np.where(written[:, None], relative, 0.0)
            self._known["fits"][start:end] = sums / lengths[:, None]
            self._known["letters"][start:end] = np.fromiter(map(len, new), dtype=np.int64, count=len(new))
            self._known["written"][start:end] = written
            self._places.update(zip(new, range(start, end), strict=True))
        return np.fromiter(map(self._places.__getitem__, words), dtype=np.int64, count=len(words))

    def spans(self, places: np.ndarray) -> list[tuple[int, int, int]]:
        """Best labelling of one or more words as ``(language, first word, end)`` in order."""
        scores = self._known["scores"][places].astype(np.float64)
        main = int(scores.sum(axis=0).argmax())
        gained = np.cumsum(np.vstack([np.zeros(len(self.languages)), scores - scores[:, [main]]]), axis=0)
        if (gained - np.minimum.accumulate(gained, axis=0)).max() <= SWITCH_PENALTY:
            return [(main, 0, len(places))]  # no stretch in another language is worth a switch
        totals, came = scores[0].tolist(), []
        for row in scores[1:].tolist():
            best = max(totals)
            source, switched = totals.index(best), best - SWITCH_PENALTY
            came.append([k if total >= switched else source for k, total in enumerate(totals)])
            totals = [max(total, switched) + score for total, score in zip(totals, row, strict=True)]
        label, end, spans = totals.index(max(totals)), len(places), []
        for at in range(len(came), 0, -1):
            before = came[at - 1][label]
            if before != label:
                spans.append((label, at, end))
                label, end = before, at
        return [(label, 0, end), *reversed(spans)]

    def known_share(self, text: str | None) -> float:
        """Share of a text's letters in spans that read like a learned language.

        Codes don't count, unless there is nothing else. Repeated words count once.
        """
        words = words_of(_CODES.sub(" ", text or "")) or words_of(text)
        if not words or not self.languages:
            return 0.0
        places = self.places(words)
        letters, written = self._known["letters"][places], self._known["written"][places]
        known = 0
        for language, start, end in self.spans(places):
            readable = written[start:end]
            if readable.any() and self.languages[language] in self.usual:
                mean, of_texts, of_words = self.usual[self.languages[language]]
                different = np.unique(places[start:end][readable])
                if self._known["fits"][different, language].mean(dtype=float) < mean - FOREIGN * math.sqrt(of_texts + of_words / len(different)):
                    continue
            known += int(letters[start:end][readable].sum())
        return known / int(letters.sum())

    def label(self, text: str | None) -> tuple[str, float, list[dict]]:
        """Language of most letters, its share of all letters, and the labelled spans."""
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0, []
        places = self.places(words)
        letters, written = self._known["letters"][places], self._known["written"][places]
        found, shares = self.spans(places), Counter()
        for language, start, end in found:
            shares[language] += int(letters[start:end].sum())
        best = min(shares, key=lambda k: (-shares[k], k))
        score = max(0, shares[best] - int(letters[~written].sum())) / int(letters.sum())
        return self.languages[best], score, [{"lang": self.languages[k], "word": a, "words": b - a} for k, a, b in found]


def learn_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from about ``sample`` documents of every ``lang``, chosen by a hash of id and text.

    A language with no more documents than that is learned from all of them, however large
    the others are. Only sums leave the tasks: one row per language and trigram.
    """
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000_000)) / 1_000_000_000
    chosen = labelled.join(F.broadcast(sizes), "lang").filter(place * F.col("documents") < sample).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(words_of(text))
            for lang, counts in words.items():
                if counts:
                    different, n = list(counts), np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
                    numbers, word = trigrams(different)
                    for kind, values, of in (("script", scripts_of(different), n), ("trigram", numbers, n[word])):
                        value, place = np.unique(values, return_inverse=True)
                        sums = np.bincount(place, of).astype(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(value)), pa.array([kind] * len(value)), pa.array(value), pa.array(sums)], names=["lang", "kind", "value", "n"])

    counts = chosen.mapInArrow(count, "lang string, kind string, value long, n long").groupBy("kind", "value", "lang").agg(F.sum("n").alias("n"))
    part = Window.partitionBy("lang", "kind", F.pmod(F.xxhash64("value"), F.lit(TRIGRAM_PARTS))).orderBy(F.desc("n"), "value")
    frequent = counts.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= MOST_TRIGRAMS // TRIGRAM_PARTS).collect()
    languages = sorted({row["lang"] for row in frequent})
    place = {lang: k for k, lang in enumerate(languages)}
    written = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for row in frequent:
        if row["kind"] == "script":
            written[row["value"], place[row["lang"]]] = row["n"]
    rows = sorted((row["value"], place[row["lang"]], row["n"]) for row in frequent if row["kind"] == "trigram")
    numbers, owners, n = np.array(rows, dtype=np.int64).reshape(-1, 3).T
    grams, starts = np.unique(numbers, return_index=True)
    totals = np.log(np.bincount(owners, n, minlength=len(languages)) + len(grams) + 1)
    scripts = (written > 0) & (written >= SCRIPT_SHARE * written.sum(axis=0))
    return LanguageModel(languages, grams, np.append(starts, len(rows)), owners, np.log(n + 1), totals, scripts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every whole text: ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters, ``score`` its share of all letters.
    ``spans`` lists language, first word and number of words in order. A text that is
    null or has no letters is ``und`` with the score 0, as is any text if nothing was
    learned. A text in scripts of no learned language gets the first one, with the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("lang", pa.string()), ("word", pa.int32()), ("words", pa.int32())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            labels = [known.label(text) for text in batch.column("text").to_pylist()]
            predicted, scores, spans = zip(*labels, strict=True) if labels else ([], [], [])
            columns = [pa.array(predicted, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, span)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "lang_pred", "score", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {doc_id}, lang_pred string, score double, spans array<struct<lang: string, word: int, words: int>>")


def learn_usual_texts(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """:func:`learn_languages` on four fifths of ``docs``, and how well the others fit their language.

    About a tenth of ``sample`` texts per language tell the usual fit. A language with
    fewer than ``LEAST_TEXTS`` of them has none, and takes any text in its script.
    """
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id", "text"), F.lit(5))
    model = learn_languages(docs.filter(fold > 0), sample)
    others = docs.filter((fold == 0) & F.col("lang").isin(model.languages) & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = others.groupBy("lang").agg(F.count("*").alias("documents"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000_000)) / 1_000_000_000
    chosen = others.join(F.broadcast(sizes), "lang").filter(place * F.col("documents") < sample / 10).select("lang", "text")

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = list(set(words_of(_CODES.sub(" ", text))))
                places = model.places(words) if words else np.zeros(0, dtype=np.int64)
                places = places[model._known["written"][places]] if words else places
                if len(places):
                    found = model._known["fits"][places, model.languages.index(lang)].astype(float)
                    rows.append((lang, len(places), float(found.mean()), float(found.var())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["lang", "words", "fit", "variance"])

    found = chosen.mapInArrow(fits, "lang string, words long, fit double, variance double").groupBy("lang")
    summary = found.agg(F.count("*").alias("texts"), F.avg("fit").alias("mean"), F.var_pop("fit").alias("of_texts"), F.avg("variance").alias("of_words"))
    model.usual = {row["lang"]: (row["mean"], row["of_texts"], row["of_words"]) for row in summary.collect() if row["texts"] >= LEAST_TEXTS}
    return model


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """``docs`` of which all learned languages together have at least ``least_score`` of the letters.

    A text may mix any number of them: its spans are labelled first, and a span counts if it
    reads like its language (see :func:`learn_usual_texts`) and stands in a learned script.
    Texts without letters go, and so do those mostly in other languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            yield batch.filter(pa.array([known.known_share(text) >= least_score for text in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
