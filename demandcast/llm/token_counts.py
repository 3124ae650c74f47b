"""Count the tokens of whole texts without building them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from demandcast.llm.vocabulary import SPACE, Vocabulary
from demandcast.llm.words import Memo

# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0


def piece_counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    """Count the pieces of the best segmentation of a text under ``vocabulary``.

    The automaton lists every piece that ends at a position, longest first. For each
    position only the best score and its piece count are kept. Of equal scores the
    longest last piece wins, as in unigram tokenizers. A character that is no piece by
    itself may also stand as unknown: it counts as its UTF-8 bytes if the vocabulary has
    byte pieces, else a run of unknown characters counts as one.
    """
    matches_in = vocabulary.automaton().iter if vocabulary.scores else lambda text: iter(())
    unknown = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY

    def count(text: str) -> int:
        best, used, strange = [0.0], [0], [False]
        matches = iter(matches_in(text))
        last, piece = next(matches, (-1, None))
        for end in range(1, len(text) + 1):
            top, pieces, single, odd = float("-inf"), 0, False, False
            while last == end - 1:
                length, score = piece
                score += best[end - length]
                if score > top:
                    top, pieces = score, used[end - length] + 1
                single = single or length == 1
                last, piece = next(matches, (-1, None))
            if not single and best[-1] + unknown > top:
                top, odd = best[-1] + unknown, True
                if vocabulary.byte_fallback:
                    pieces = used[-1] + len(text[end - 1].encode("utf-8", "replace"))
                else:
                    pieces = used[-1] + (not strange[-1])
            best.append(top)
            used.append(pieces)
            strange.append(odd)
        return used[-1]

    return count


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` of every whole text.

    Spaces become marks and one mark stands before the text, as the vocabulary expects.
    A null or empty text has no characters and no tokens. Every row is counted by
    itself, repeated ones too; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = shared.value.chunk_pattern().findall
        pieces = Memo(piece_counter(shared.value)).__getitem__
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            counts = [sum(map(pieces, chunks(SPACE + text.replace(" ", SPACE)))) if text else 0 for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_chars", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, n_tokens long")
