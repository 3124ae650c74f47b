"""Toxicity of texts by a learned lexicon, found in spite of misspellings and judged in context.

Terms that mark toxic documents are learned from labelled ones: whole words, or stems that
occur with many endings. They form a trie. A word is looked up by walking the trie and the
automaton of all words within one edit at the same time; the joint states are built once,
when first needed. Each way of finding a term has its own weight, as a misspelled stem
often is another, harmless word. The words around a find weigh too, so that a term that is
quoted or reported counts less than one hurled at somebody.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.words import Memo
from demandcast.storage import checkpointed

# The end of a word; a term without it is a stem.
END = "\n"
STEM = range(4, 13)
# A term stands in this share of the toxic documents, at least in LEAST_DOCS, and is so much likelier there.
LEAST_SHARE, LEAST_DOCS, LEAST_WEIGHT = 0.005, 3, 2.0
# Terms shorter than this must be spelled right.
LEAST_FUZZY = 5
WINDOW, QUOTED = 5, '"'
LEAST_WINDOWS, MOST_CONTEXT = 20, 3.0
_QUOTES = "\"'`´«»“”„‘’‹›"
_MARKS = "!#$%&()*+,-./:;<=>?@[\\]^_{|}~…¡¿" + _QUOTES
FEATURES = ["strongest", "all_terms", "frequency", "length"]


class FuzzyLexicon:
    """Finds the terms of a lexicon in words, with at most one letter changed, missing or added.

    ``weights`` gives the value of a term by how it was found: ``(term, edits)``. The first
    letter must be right.
    """

    def __init__(self, weights: dict[tuple[str, int], float], most_states: int = 100_000):
        self.weights, self.most_states = weights, most_states
        self.trie: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in sorted({term for term, _ in weights}):
            node = 0
            for letter in term:
                if letter not in self.trie[node]:
                    self.trie[node][letter] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][letter]
            self.ends[node] = term
        # The end of a word can't be misspelled.
        self.letters = [[child for letter, child in following.items() if letter != END] for following in self.trie]
        self._states: dict[frozenset, tuple] = {}

    def _state(self, places: set[tuple[int, int]]) -> tuple[dict, frozenset, tuple | None]:
        """Joint state of trie and automaton: its known moves, its places and the best term that ends here."""
        places = places | {(child, 1) for node, edits in places if node and not edits for child in self.letters[node]}
        key = frozenset(places)
        if key not in self._states:
            finds = [(self.ends[node], edits) for node, edits in places if node in self.ends]
            best = max((f for f in finds if f in self.weights), key=lambda f: (self.weights[f], -f[1], f[0]), default=None)
            self._states[key] = ({}, key, best)
        return self._states[key]

    def _move(self, state: tuple, letter: str) -> tuple:
        following = set()
        for node, edits in state[1]:
            if letter in self.trie[node]:
                following.add((self.trie[node][letter], edits))
            if node and not edits and letter != END:
                following.add((node, 1))
                following.update((child, 1) for child in self.letters[node])
        state[0][letter] = self._state(following)
        return state[0][letter]

    def find(self, word: str) -> tuple[str, int] | None:
        """Term of the greatest weight in ``word`` and its edits, or None."""
        if len(self._states) > self.most_states:
            self._states.clear()
        state, best = self._state({(0, 0)}), None
        for letter in word + END:
            state = state[0].get(letter) or self._move(state, letter)
            if state[2] and (best is None or self.weights[state[2]] > self.weights[best]):
                best = state[2]
            if not state[1]:
                break
        return best


def bare(word: str) -> str:
    """A word in small letters without the marks around it."""
    return word.lower().strip(_MARKS)


def terms_of(word: str) -> list[str]:
    """The word itself and its stems."""
    return [word[:n] for n in STEM if n <= len(word)] + [word + END] * (len(word) >= STEM[0])


def finds_in(text: str, lookup: Callable[[str], tuple[str, int] | None]) -> tuple[list[tuple[tuple[str, int], set[str]]], int]:
    """Every find in ``text`` with the words around it, and the number of words.

    ``QUOTED`` is among those words if quotation marks stand on both sides.
    """
    words, finds = text.split(), []
    for at, find in enumerate(map(lookup, words)):
        if find:
            before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
            around = {bare(word) for word in before + after} - {""}
            word = words[at]
            head, tail = word[: len(word) - len(word.lstrip(_MARKS))], word[len(word.rstrip(_MARKS)) :]
            if any(q in _QUOTES for q in " ".join(before) + head) and any(q in _QUOTES for q in tail + " ".join(after)):
                around.add(QUOTED)
            finds.append((find, around))
    return finds, len(words)


@dataclass
class ToxicityModel:
    """Weights of finds and of the words around them, and of the four numbers that sum up a text."""

    finds: dict[tuple[str, int], float] = field(default_factory=dict)
    context: dict[str, float] = field(default_factory=dict)
    coefficients: list[float] = field(default_factory=lambda: [0.0] * len(FEATURES))
    intercept: float = 0.0


def _weight(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log of how much likelier something is in toxic documents than in clean ones."""
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))


def _counted(rows: DataFrame, keys_of: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """``key``, ``toxic`` and ``clean``: documents of each label that have a key, counted in every task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = keys_of(), (Counter(), Counter())

        def found() -> pa.RecordBatch:
            seen = list(counts[0] | counts[1])
            return pa.RecordBatch.from_pydict({"key": seen, "toxic": [counts[1][k] for k in seen], "clean": [counts[0][k] for k in seen]})

        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic].update(keys(text))
                if len(counts[0]) + len(counts[1]) > 1_000_000:
                    yield found()
                    counts = (Counter(), Counter())
        if counts[0] or counts[1]:
            yield found()

    return rows.mapInArrow(count, "key string, toxic long, clean long").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _word_terms() -> Callable[[str], set[str]]:
    """Terms of a text; words in quotation marks are left out, as they say little about the text's own tone."""
    quoted = lambda word: word[0] in _QUOTES and word[-1] in _QUOTES
    stems = Memo(lambda word: [] if quoted(word) else terms_of(bare(word)))
    return lambda text: {term for word in set(text.split()) for term in stems[word]}


def _closed_terms(found: dict[str, tuple[int, int, float]]) -> dict[str, float]:
    """The longest form of every term, without terms that only repeat a shorter one.

    ``found`` has toxic and clean documents and the weight of every term.
    """
    longest = dict(found)
    for term, (toxic, _, _) in found.items():
        shorter = term[:-1]
        if shorter in found and toxic >= 0.9 * found[shorter][0]:
            longest.pop(shorter, None)
    kept: dict[str, float] = {}
    for term in sorted(longest, key=len):
        if not any(term[:n] in kept and kept[term[:n]] > longest[term][2] - 1 for n in range(STEM[0], len(term))):
            kept[term] = longest[term][2]
    return kept


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = 200_000) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic`` as 0 or 1) marks.

    About ``most_docs`` labelled documents are used, chosen by their ids if there are more.
    Rows with a null id, label or text are left out, and equal texts of one label count once.
    If one of the labels is missing, every text gets the share of toxic ones.
    """
    marked = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    share = most_docs / max(most_docs, marked.count())
    chosen = marked.filter(F.pmod(F.xxhash64("doc_id"), 1_000_000) < share * 1_000_000)
    rows = docs.filter("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = checkpointed(rows.withColumn("digest", F.xxhash64("text")).dropDuplicates(["digest", "toxic"]).select("text", "toxic"))
    totals = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    model = ToxicityModel(intercept=math.log((toxic + 0.5) / (clean + 0.5)) if totals else -5.0)
    if not toxic or not clean:
        return model

    often = F.col("toxic") >= max(LEAST_DOCS, LEAST_SHARE * toxic)
    likelier = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    terms = _counted(rows, _word_terms).filter(often & (likelier >= LEAST_WEIGHT)).collect()
    lexicon = _closed_terms({row["key"]: (row["toxic"], row["clean"], _weight(row["toxic"], row["clean"], toxic, clean)) for row in terms})
    spelled = {(term, 0): weight for term, weight in lexicon.items()}
    # Misspelled terms are worth half as much until they have been seen.
    misspelled = {(term, 1): weight / 2 for term, weight in lexicon.items() if len(term.strip(END)) >= LEAST_FUZZY}

    def find_keys() -> Callable[[str], set[str]]:
        fuzzy = FuzzyLexicon(spelled | misspelled)
        lookup = Memo(lambda word: fuzzy.find(bare(word))).__getitem__

        def keys(text: str) -> set[str]:
            finds, _ = finds_in(text, lookup)
            return {f"{edits}{term}" for (term, edits), _ in finds} | {"c" + word for _, around in finds for word in around}

        return keys

    seen = F.substring("key", 1, 1).isin("0", "1") | (F.col("toxic") + F.col("clean") >= LEAST_WINDOWS)
    finds, context = spelled | misspelled, {}
    # Around a find, words are compared with those of all finds.
    evidence = {row["key"]: (row["toxic"], row["clean"]) for row in _counted(rows, find_keys).filter(seen).collect()}
    found = [sum(n[k] for key, n in evidence.items() if key[0] in "01") for k in (0, 1)]
    for key, (in_toxic, in_clean) in evidence.items():
        if key[0] == "c":
            weight = _weight(in_toxic, in_clean, *found)
            # Two standard errors from no effect at all.
            if abs(weight) > 2 * math.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5)):
                context[key[1:]] = weight
        elif key[0] == "1":
            # The weight before any document was seen counts like one toxic document.
            prior = misspelled.get((key[1:], 1), 0.0)
            finds[key[1:], 1] = min(_weight(in_toxic, in_clean, toxic, clean), 2 * prior)
    model.finds, model.context = {find: weight for find, weight in finds.items() if weight > 0.5}, context

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_summed_up(rows, model, "toxic"))
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-3, maxIter=50).fit(vectors)
    model.coefficients, model.intercept = list(map(float, fitted.coefficients)), float(fitted.intercept)
    return model


def _summed_up(rows: DataFrame, model: ToxicityModel, *kept: str) -> DataFrame:
    """The ``kept`` columns, ``FEATURES`` and the found ``terms`` of every text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, context = shared.value.finds, shared.value.context
        fuzzy = FuzzyLexicon(weights)
        lookup = Memo(lambda word: fuzzy.find(bare(word))).__getitem__
        for batch in batches:
            features, terms = [], []
            for text in batch.column("text").to_pylist():
                finds, length = finds_in(text or "", lookup)
                best: dict[str, float] = {}
                total = 0.0
                for find, around in finds:
                    beside = sum(context.get(word, 0.0) for word in around)
                    value = max(0.0, weights[find] + max(-MOST_CONTEXT, min(MOST_CONTEXT, beside)))
                    best[find[0]], total = max(value, best.get(find[0], 0.0)), total + value
                features.append((max(best.values(), default=0.0), sum(best.values()), total / math.sqrt(length + 1), math.log1p(length)))
                terms.append([term.strip(END) for term in best])
            columns = [pa.array(column, pa.float64()) for column in zip(*features, strict=True)] or [pa.array([], pa.float64())] * len(FEATURES)
            columns = [batch.column(c) for c in kept] + columns + [pa.array(terms, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *FEATURES, "terms"])

    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} double" for c in FEATURES]
    return rows.select(*kept, "text").mapInArrow(sum_up, ", ".join([*fields, "terms array<string>"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and the lexicon ``terms`` found in every whole text.

    A null or empty text has no terms and gets the score of a text without any. Every row
    is scored by itself, repeated ones too; other columns are ignored.
    """
    total = F.lit(model.intercept)
    for name, coefficient in zip(FEATURES, model.coefficients, strict=True):
        total = total + F.lit(coefficient) * F.col(name)
    return _summed_up(docs, model, "doc_id").select("doc_id", (1 / (1 + F.exp(-total))).alias("score"), "terms")
