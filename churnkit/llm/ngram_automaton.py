"""Language-model scores of whole texts from a word-pair automaton learned on the corpus.

The model is a weighted backoff automaton.  Its states are the words (and the start of a
text), each with an arc for every word seen behind it in training.  A word without an arc
takes the failure arc to the root, whose arcs are the single words.  With counts ``c`` and
``m`` = ``PRIOR_WEIGHT`` the probabilities are

    root:   p(w)      = (c(w) + 1) / (N + V + 1)
    arc:    p(w | v)  = (c(v w) + m p(w)) / (c(v) + m)
    failure:            m / (c(v) + m)

and those of all words behind a state, with one for "any unknown word", add up to 1.

The automaton of a large corpus fits no single machine.  Texts are therefore cut into
blocks; each block asks for the counts of the states and arcs that its texts can reach,
hash buckets add up the counts of all blocks and answer, and every block builds its own
part of the automaton and walks its texts through it.  Blocks and buckets keep their size
when the corpus grows; there are only more of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import mix, split_words, text_slices, word_hashes
from churnkit.session import reliable_checkpoint

PRIOR_WEIGHT = 500.0
BLOCK_BYTES = 8 << 20
_END, _START = np.uint64(0x5E11D0FA7E87), np.uint64(0x57A127)
_BLOCK = "block long, doc_ids array<long>, sizes binary, learn binary, words binary, vocabulary binary"
_REQUEST = "kind int, bucket long, block long, keys binary, counts binary"
_ANSWER = "kind int, bucket long, block long, totals binary, tokens long, types long"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers with their equal-ranked bytes side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(data: bytes, length: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    if not length:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data, length * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, length).T).view(kind).ravel()


def _cut_blocks(batches):
    """One row per block: each text as numbers of words, ended by the end token, and the words' hashes."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for low, high in text_slices(batch.column("text"), BLOCK_BYTES):
            part = batch.slice(low, high - low)
            words, starts = split_words(pc.ascii_lower(part.column("text")))
            hashes = np.insert(word_hashes(words), starts[1:], _END)
            vocabulary, tokens = np.unique(hashes, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([(np.diff(starts) + 1).astype(np.int64).tobytes()]),
                pa.array([np.asarray(pc.fill_null(part.column("learn"), False)).astype(np.uint8).tobytes()]),
                pa.array([_pack(tokens.astype(np.uint32))]), pa.array([vocabulary.tobytes()])],
                names=["block", "doc_ids", "sizes", "learn", "words", "vocabulary"])
            number += 1


class _Block:
    """The texts of one block as paths through the automaton.

    ``state`` and ``word`` number the vocabulary, whose last entry is the start of a text;
    ``arc`` numbers the distinct steps.  ``keys`` are the hashes that counts are asked for.
    """

    def __init__(self, row: dict):
        self.doc_ids, self.block = row["doc_ids"], row["block"]
        sizes = np.frombuffer(row["sizes"], np.int64)
        self.first = np.cumsum(sizes) - sizes
        self.learn = np.repeat(np.frombuffer(row["learn"], np.uint8), sizes)
        self.sizes = sizes
        self.vocabulary = np.append(np.frombuffer(row["vocabulary"], np.uint64), _START)
        self.word = _unpack(row["words"], int(sizes.sum()), np.uint32).astype(np.int64)
        self.state = np.roll(self.word, 1)
        self.state[self.first] = len(self.vocabulary) - 1
        steps, self.arc = np.unique(self.state * len(self.vocabulary) + self.word, return_inverse=True)
        self.arc_state, self.arc_word = np.divmod(steps, len(self.vocabulary))

    def requests(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashes and training counts of the block's states (with the start) and arcs."""
        states = np.bincount(self.word, self.learn, len(self.vocabulary))
        states[-1] = self.learn[self.first].sum()
        arcs = mix(mix(self.vocabulary[self.arc_state]) + self.vocabulary[self.arc_word])
        return [(self.vocabulary, states), (arcs, np.bincount(self.arc, self.learn, len(arcs)))]

    def scores(self, states: np.ndarray, arcs: np.ndarray, tokens: int, types: int, prior: float) -> pa.Table:
        """Walk all texts through the automaton with these total counts of states and arcs."""
        root = (states + 1) / (tokens + types + 1)
        failure = prior / (states + prior)
        from_root = root[self.arc_word]
        seen = (arcs + prior * from_root) / (states[self.arc_state] + prior)
        weight = np.log10(np.where(arcs > 0, seen, failure[self.arc_state] * from_root))
        walk = lambda steps: np.add.reduceat(steps, self.first)
        return pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "n_tokens": self.sizes,
                         "n_known": walk((states[self.word] > 0).astype(np.int64)),
                         "base_score": walk(np.log10(root)[self.word]), "score": walk(weight[self.arc])})


def _bucket_edges(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys' buckets (their top bits) and where each starts."""
    if not bits:
        return np.zeros(1, np.int64), np.array([0, len(keys)])
    buckets, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    return buckets.astype(np.int64), np.append(starts, len(keys))


def _ask(bits: int):
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for kind, (keys, counts) in enumerate(_Block(row).requests()):
                    order = np.argsort(keys)
                    keys, counts = keys[order], counts[order].astype(np.uint32)
                    buckets, edges = _bucket_edges(keys, bits)
                    spans = list(zip(edges[:-1], edges[1:]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([kind] * len(spans), pa.int32()), pa.array(buckets), pa.array([row["block"]] * len(spans)),
                        pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                        pa.array([(b - a).astype(np.int64).tobytes() + _pack(counts[a:b]) for a, b in spans], pa.binary())],
                        names=["kind", "bucket", "block", "keys", "counts"])

    return ask


def _with_length(data: bytes, kind: type) -> np.ndarray:
    return _unpack(data[8:], int(np.frombuffer(data[:8], np.int64)[0]), kind)


def _answer(asked: pa.Table) -> pa.Table:
    """Add up the counts of one bucket over all blocks, and give each block the totals of what it asked for."""
    counts = [_with_length(x, np.uint32) for x in asked["counts"].to_pylist()]
    keys = [np.cumsum(_unpack(x, len(n), np.uint64), dtype=np.uint64) for x, n in zip(asked["keys"].to_pylist(), counts)]
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(known)).astype(np.uint64)
    words = totals[known != _START]
    cuts = np.cumsum([len(n) for n in counts])[:-1]
    once = lambda total: pa.array([total] + [0] * (len(counts) - 1), pa.int64())
    return pa.table({"kind": asked["kind"], "bucket": asked["bucket"], "block": asked["block"],
                     "totals": pa.array([np.int64(len(x)).tobytes() + _pack(x) for x in np.split(totals[place], cuts)], pa.binary()),
                     "tokens": once(int(words.sum())), "types": once(int((words > 0).sum()))})


def _score(tokens: int, types: int, prior: float):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _Block(block.to_pylist()[0])
        found = sorted(answers.select(["kind", "bucket", "totals"]).to_pylist(), key=lambda x: (x["kind"], x["bucket"]))
        totals = []
        for kind, (keys, _) in enumerate(texts.requests()):
            own = np.zeros(len(keys))
            own[np.argsort(keys)] = np.concatenate([_with_length(x["totals"], np.uint64) for x in found if x["kind"] == kind])
            totals.append(own)
        return texts.scores(*totals, tokens, types, prior)

    return score


def score_texts(docs: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, learn); the model learns from the rows where ``learn`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``: the log10 probability of the whole text by the
    root alone and by the automaton.  Words are runs of characters other than ASCII white space,
    with A to Z lower-cased.  A null or blank text is just an end.  Rows with repeated or missing
    ids are scored one by one, a null ``learn`` counts as false, and other columns are ignored.
    A text longer than ``BLOCK_BYTES`` is a block of its own and needs about 30 times its size in
    memory.  Words are told apart by 64-bit hashes.
    """
    blocks = reliable_checkpoint(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "learn")
                                 .mapInArrow(_cut_blocks, _BLOCK), "ngram-blocks")
    bits = max(blocks.count() - 1, 0).bit_length()
    asked = blocks.mapInArrow(_ask(bits), _REQUEST)
    answers = reliable_checkpoint(asked.groupBy("kind", "bucket").applyInArrow(_answer, _ANSWER), "ngram-counts")
    learned = answers.where("kind = 0").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    scored = (blocks.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(_score(*learned, prior_weight), _SCORES))
    return scored.withColumn("train_tokens", F.lit(learned[0]).cast("long"))
