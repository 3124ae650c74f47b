"""Language-model scores that sum over all subword segmentations.

A text is a row of words and one end. The spelling of a word has the sum over all ways to
cut it into pieces of an existing subword vocabulary, each way weighing the product of its
piece probabilities. Those are fitted to the different words of all training texts by
expectation maximisation. The probability of a word is interpolated by absolute
discounting from its count in the training texts of one language, its count in all of
them, and its spelling. The probability of a text is the sum over all languages, so its
own language need not be known.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.vocabulary import SPACE, Vocabulary
from demandcast.llm.words import text_bytes
from demandcast.storage import checkpointed

# The most frequent words, which tasks look up without a shuffle; all others are joined.
FREQUENT_WORDS = 100_000
FITTING_ROUNDS = 3
# Expected count that every piece has before fitting, so that none is impossible.
PIECE_PRIOR = 0.01
# Different words counted in a task before they are passed on.
MOST_COUNTED = 400_000
# Taken from the count of every word seen and given to the next wider model.
DISCOUNT = 0.75
# Languages with counts of their own; all rarer ones count as one.
MOST_LANGUAGES = 16
BYTES = 256
# Smaller path sums are taken in log space.
LEAST_SUM = 1e-250


@dataclass(frozen=True)
class Spelling:
    """Piece probabilities and the probability of any single byte outside the pieces."""

    pieces: Vocabulary
    byte: float

    def matches(self) -> Callable[[str], list]:
        """Return a function listing ``(last place, (length, piece, probability))`` in order of the last place."""
        matches_in = self.pieces.automaton(lambda piece, p: (len(piece), piece, p)).iter if self.pieces.scores else lambda text: ()
        single = {piece for piece in self.pieces.scores if len(piece) == 1}

        def matches(text: str) -> list:
            found = list(matches_in(text))
            if strange := set(text) - single:
                as_bytes = {c: self.byte ** len(c.encode("utf-8", "replace")) for c in strange}
                found += [(at, (1, None, as_bytes[c])) for at, c in enumerate(text) if c in strange]
                found.sort(key=itemgetter(0))
            return found

        return matches

    def log10_probability(self) -> Callable[[bytes], float]:
        """Return a function giving the log10 of the summed probability of a word."""
        matches = self.matches()

        def score(word: bytes) -> float:
            text = SPACE + word.decode("utf-8", "replace")
            edges = matches(text)
            total = path_sums(text, edges)[-1]
            return math.log10(total) if total > LEAST_SUM else log10_path_sums(text, edges)[-1]

        return score


def path_sums(text: str, edges: list) -> list[float]:
    """Forward recursion: the summed probability of all segmentations up to each place."""
    sums = [1.0] + [0.0] * len(text)
    for last, (length, _, p) in edges:
        sums[last + 1] += sums[last + 1 - length] * p
    return sums


def log10_plus(one: float, other: float) -> float:
    """Log10 of the sum of two numbers given by theirs, of which one may be zero."""
    top = max(one, other)
    return top + math.log10(1 + 10 ** (min(one, other) - top))


def log10_path_sums(text: str, edges: list) -> list[float]:
    """The same sums in log space, for texts whose sum is too small for a double."""
    logs = [0.0] + [-math.inf] * len(text)
    for last, (length, _, p) in edges:
        logs[last + 1] = log10_plus(logs[last + 1], logs[last + 1 - length] + math.log10(p))
    return logs


def expected_pieces(text: str, edges: list) -> Iterator[tuple[str | None, float]]:
    """How often each match is expected in a segmentation of ``text``, which may have any length."""
    sums = path_sums(text, edges)
    if sums[-1] > LEAST_SUM:
        after = [0.0] * len(text) + [1 / sums[-1]]  # backward: all ways on from each place
        for last, (length, piece, p) in reversed(edges):
            onward = after[last + 1] * p
            after[last + 1 - length] += onward
            yield piece, onward * sums[last + 1 - length]
    else:
        logs = log10_path_sums(text, edges)
        after = [-math.inf] * len(text) + [-logs[-1]]
        for last, (length, piece, p) in reversed(edges):
            onward = after[last + 1] + math.log10(p)
            after[last + 1 - length] = log10_plus(after[last + 1 - length], onward)
            yield piece, 10 ** (onward + logs[last + 1 - length])


def count_words(docs: DataFrame, languages: int) -> DataFrame:
    """``word`` (lower-case UTF-8), its ``counts`` by language and the ``count`` of all in training.

    ``docs`` has ``text`` (UTF-8) and ``language``, a number for training documents and
    null for others, whose words are listed with the count 0. Tasks count before they
    shuffle, so a frequent word is a few rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            for language, words in seen.items():
                columns = [pa.array(list(words), pa.binary()), pa.array([language] * len(words), pa.int32()), pa.array(list(words.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "language", "count"])
            seen.clear()

        seen: dict[int | None, Counter] = {}
        for batch in batches:
            for text, language in zip(batch.column("text").to_pylist(), batch.column("language").to_pylist(), strict=True):
                words = text.lower().split()
                seen.setdefault(language, Counter()).update(dict.fromkeys(words, 0) if language is None else words)
                if sum(map(len, seen.values())) > MOST_COUNTED:
                    yield from counted()
        yield from counted()

    counted = docs.select("text", "language").mapInArrow(count, "word binary, language int, count long")
    by_language = [F.sum(F.when(F.col("language") == k, F.col("count")).otherwise(0)) for k in range(languages)]
    return counted.groupBy("word").agg(F.array(*by_language).alias("counts"), F.sum("count").alias("count"))


def fit_spelling(words: DataFrame, vocabulary: Vocabulary, rounds: int = FITTING_ROUNDS) -> Spelling:
    """Fit piece probabilities to ``words`` with a count, each taken once.

    It starts from the vocabulary's own order of scores. Every round sends one expected
    count per piece to the driver, which is bounded by the vocabulary.
    """
    by_score = sorted(vocabulary.scores, key=vocabulary.scores.get, reverse=True)
    expected = {piece: 1.0 / (rank + 1) for rank, piece in enumerate(by_score)}
    strange = 0.01
    learned = words.filter("count > 0").select("word")

    def spelling() -> Spelling:
        total = sum(expected.values()) + strange + PIECE_PRIOR * (len(by_score) + BYTES)
        pieces = {piece: (expected.get(piece, 0.0) + PIECE_PRIOR) / total for piece in by_score}
        return Spelling(Vocabulary(pieces, True), (strange / BYTES + PIECE_PRIOR) / total)

    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(spelling())

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matches, counts = shared.value.matches(), defaultdict(float)
            for batch in batches:
                for word in batch.column("word").to_pylist():
                    text = SPACE + word.decode("utf-8", "replace")
                    for piece, expected in expected_pieces(text, matches(text)):
                        counts[piece] += expected
            names = pa.array(list(counts), pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(list(counts.values()), pa.float64())], names=["piece", "expected"])

        summed = learned.mapInArrow(expect, "piece string, expected double").groupBy("piece").agg(F.sum("expected").alias("expected"))
        expected = {row["piece"]: row["expected"] for row in summed.toLocalIterator()}
        strange = expected.pop(None, 0.0)
    return spelling()


def _most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The most frequent words, ``most`` at the utmost.

    A histogram of the counts in steps of about 4% gives the least count, so no task has to
    send its own most frequent words to find those of all.
    """
    step = F.floor(F.log2("count") * 16)
    held = 0
    for row in words.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        held += row["words"]
        if held > most:
            return words.filter(step > row["step"])
    return words


def score_documents(docs: DataFrame, vocabulary: Vocabulary, training: Column) -> DataFrame:
    """Score every whole text with a model of the documents where ``training`` holds.

    Returns per document: ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (log10 under add-one counts) and
    ``score`` (log10 under this model). The column ``lang`` is read in training only. A
    null or empty text is an end alone. Rows are scored one by one, also when ids repeat.
    Without training documents every word is scored by its spelling.
    """
    spark = docs.sparkSession
    lang = F.coalesce("lang", F.lit(""))
    common = [row[0] for row in docs.filter(training).groupBy(lang).count().orderBy(F.desc("count"), lang).limit(MOST_LANGUAGES).collect()]
    language = F.coalesce(F.array_position(F.array(*map(F.lit, common)), lang), F.lit(0)) if common else F.lit(0)
    kinds = len(common) + 1
    numbered = docs.select(text_bytes(F.col("text")).alias("text"), F.when(training, language.cast("int")).alias("language"))
    counts = checkpointed(count_words(numbered, kinds))

    # Ends, words and different words: of every language, then of all.
    documents = {row[0]: row[1] for row in numbered.filter("language is not null").groupBy("language").count().collect()}
    ends = np.array([documents.get(k, 0) for k in range(kinds)] + [sum(documents.values())], dtype=np.float64)
    columns = [F.col("counts")[k] for k in range(kinds)] + [F.col("count")]
    row = counts.agg(*map(F.sum, columns), *[F.count_if(c > 0) for c in columns]).first()
    n_words, different = np.array([x or 0 for x in row], dtype=np.float64).reshape(2, -1)
    tokens, types = n_words + ends, different + (ends > 0)
    shared = spark.sparkContext.broadcast(fit_spelling(counts, vocabulary))

    def log10_mixed(seen: np.ndarray, wider: np.ndarray) -> np.ndarray:
        """Log10 probability by language of words with these counts (last column: of all)."""
        for some in (slice(-1, None), slice(0, -1)):
            kept = np.maximum(seen[:, some] - DISCOUNT, 0) / (tokens[some] + 1)
            given = np.log10((DISCOUNT * types[some] + 1) / (tokens[some] + 1)) + wider
            with np.errstate(divide="ignore"):
                top = np.maximum(np.log10(kept), given)
                wider = top + np.log10(kept * 10**-top + 10 ** (given - top))
        return wider

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = shared.value.log10_probability()
        for batch in batches:
            spelled = np.array([spelling(word) for word in batch.column("word").to_pylist()]).reshape(-1, 1)
            by_language = np.array(batch.column("counts").to_pylist(), dtype=np.float64).reshape(-1, kinds)
            seen = np.hstack([by_language, batch.column("count").to_numpy().reshape(-1, 1)])
            scores = pa.array(list(log10_mixed(seen, spelled)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("count"), scores], names=["word", "count", "scores"])

    words = checkpointed(counts.mapInArrow(weigh, "word binary, count long, scores array<double>"))
    top = _most_frequent(words.filter("count > 1"), FREQUENT_WORDS).collect()
    table = np.array([[math.log10(row["count"] + 1), *row["scores"]] for row in top]).reshape(-1, kinds + 1)
    frequent = spark.sparkContext.broadcast(({bytes(row["word"]): k for k, row in enumerate(top)}, table))
    # The end has no spelling; without training documents it is as likely as not.
    end = np.append(math.log10(ends[-1] + 1), log10_mixed(ends.reshape(1, -1), np.log10([[0.5]]))[0])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = frequent.value
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words, found, times, rare = text.lower().split(), [], [], {}
                for word, n in Counter(words).items():
                    if (at := known.get(word)) is None:
                        rare[word] = n
                    else:
                        found.append(at)
                        times.append(n)
                base, *by_language = end + (np.array(times, dtype=np.float64) @ scores[found] if found else 0.0)
                rows.append((len(words) + 1, sum(times) + int(ends[-1] > 0), base, by_language, list(rare), list(rare.values())))
            columns = list(zip(*rows, strict=True)) or [[]] * len(types_out)
            arrays = [pa.array(c, kind) for c, kind in zip(columns, types_out, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), *arrays], names=names)

    names = ["doc_id", "row", "n_tokens", "n_known", "base", "scores", "rare", "times"]
    types_out = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.list_(pa.binary()), pa.list_(pa.int64())]
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_bytes(F.col("text")).alias("text"))
    partial = checkpointed(
        texts.mapInArrow(look_up, f"doc_id {doc_id}, row long, n_tokens long, n_known long, base double, scores array<double>, rare array<binary>, times array<long>")
    )
    rare = partial.select("row", F.explode(F.arrays_zip("rare", "times")).alias("of")).select("row", F.col("of.rare").alias("word"), F.col("of.times").alias("n"))
    joined = rare.join(words, "word").groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("more_base"),
        F.array(*[F.sum(F.col("n") * F.col("scores")[k]) for k in range(kinds)]).alias("more_scores"),
    )

    def plus(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(F.col(b), F.lit(0))

    train_tokens = int(tokens[-1])
    base = plus("base", "more_base") - F.col("n_tokens") * math.log10(max(1, train_tokens + int(types[-1]) + 1))
    share = F.array(*[F.lit(float(np.log10((n + 1) / (ends[-1] + kinds)))) for n in ends[:-1]])
    no_more = F.coalesce("more_scores", F.array_repeat(F.lit(0.0), kinds))
    by_language = F.zip_with(F.zip_with("scores", no_more, lambda x, y: x + y), share, lambda x, y: x + y)
    together = F.aggregate("all", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - F.array_max("all")))
    return (
        partial.join(joined, "row", "left")
        .withColumn("all", by_language)
        .select(
            "doc_id", "n_tokens", plus("n_known", "more_known").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
            base.alias("base_score"), (F.array_max("all") + F.log10(together)).alias("score"),
        )
    )
