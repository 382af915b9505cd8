"""Token counts under a unigram vocabulary, without producing the tokens.

The vocabulary is that of a given tokenizer file.  A piece scores the logarithm of its share of
all pieces when the file's own tokenizer splits the corpus, so a sum of scores is the
log-probability of a segmentation.

A word's best segmentation maximises the sum of its pieces' scores.  The scores of
its prefixes do not depend on what follows, so all distinct words of a batch share
one trie of prefixes, and the search runs once for every node.  Words are visited
in sorted order, which walks the trie depth first: only the current path is kept.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.text import split_words, text_slices

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
UNSEEN_COUNT = 0.5
MAX_KNOWN = 1_000_000


class UnigramCounter:
    """Counts tokens for a vocabulary of pieces and scores (higher is better).

    A character that no piece covers costs ``UNKNOWN_PENALTY`` more than the worst
    piece and counts as one token for each of its UTF-8 bytes.  Of equally good
    segmentations the one with fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.known, self.counts = pa.array([], pa.string()), np.zeros(0, np.int64)

    def word_counts(self, words: list[str]) -> list[int]:
        """Token counts of distinct words; each starts a new word of its text."""
        out = [0] * len(words)
        get, longest, unknown = self.pieces.get, self.longest, self.unknown
        path, scores, counts = "", [0.0], [0]
        for at in sorted(range(len(words)), key=words.__getitem__):
            word = WORD_START + words[at]
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, fewest = scores[end - 1] + unknown, counts[end - 1] + len(word[end - 1].encode())
                for start in range(max(0, end - longest), end):
                    score = get(word[start:end])
                    if score is not None:
                        score += scores[start]
                        if score > best or score == best and counts[start] + 1 < fewest:
                            best, fewest = score, counts[start] + 1
                scores.append(best)
                counts.append(fewest)
            path = word
            out[at] = counts[-1]
        return out

    def _remembered(self, words: pa.Array) -> np.ndarray:
        """Token counts of distinct words; only words not met before are searched, and the first ``MAX_KNOWN`` remembered."""
        place = pc.index_in(words, value_set=self.known)
        new = words.filter(place.is_null())
        counts = np.append(self.counts, np.array(self.word_counts(new.to_pylist()), np.int64))
        at = np.array(place.fill_null(0), np.int64)
        at[np.asarray(place.is_null())] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new[:max(MAX_KNOWN - len(self.known), 0)]])
        self.counts = counts[:len(self.known)]
        return counts[at]

    def text_counts(self, texts: pa.Array) -> np.ndarray:
        """Token counts of whole texts; 0 for null and blank ones."""
        out = np.zeros(len(texts), np.int64)
        for low, high in text_slices(texts):
            words, starts = split_words(texts.slice(low, high - low))
            coded = words.dictionary_encode()
            table = self._remembered(coded.dictionary)
            upto = np.append(0, np.cumsum(table[coded.indices.to_numpy(zero_copy_only=False)]))
            out[low:high] = np.diff(upto[starts])
        return out


@lru_cache(maxsize=2)
def _processor(model_path: str):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=model_path)


def learn_scores(docs: DataFrame, model_path: str) -> dict[str, float]:
    """Log-probability of every piece of a sentencepiece file in the texts of ``docs``.

    All texts count; tasks add up what they read, so one number per piece and task is shuffled.
    Pieces that never occur get ``UNSEEN_COUNT``; control and byte pieces are left out.
    """
    model = _processor(model_path)
    pieces = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]

    def count(batches):
        totals = np.zeros(model_size, np.int64)
        for batch in batches:
            for low, high in text_slices(batch.column(0), 16 << 20):
                words, _ = split_words(batch.column(0).slice(low, high - low))
                found = words.value_counts()
                ids = _processor(model_path).encode(found.field("values").to_pylist())
                times = np.repeat(found.field("counts").to_numpy(), [len(i) for i in ids])
                np.add.at(totals, np.fromiter(chain.from_iterable(ids), np.int64), times)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(totals[seen])], names=["piece", "n"])

    model_size = model.vocab_size()
    found = dict(docs.select("text").mapInArrow(count, "piece int, n long").groupBy("piece").agg(F.sum("n")).collect())
    counts = np.array([found.get(i, UNSEEN_COUNT) for i in pieces], float)
    return dict(zip(map(model.id_to_piece, pieces), np.log(counts / counts.sum()).tolist()))


def token_count(text: Column, scores: dict[str, float], spark: SparkSession) -> Column:
    """Number of tokens of a text column under ``scores``; words are split at ASCII white space.

    Null and blank texts have none, and rows that repeat a text have the same number.  A text is
    held whole in one task, with about ten times its size.
    """
    # A worker keeps the counter, and with it the words it has met, for all of its tasks.
    sent = spark.sparkContext.broadcast(UnigramCounter(scores))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.text_counts(texts))

    return count(text)
