"""Which languages a text is written in, as a mixture inferred from byte trigrams.

Each language is a distribution over hashed trigrams.  A text is cut into short
pieces, each written in one unknown language; expectation-maximisation estimates
the share of every language.  Languages that raise the likelihood by less than a
penalty are taken out one by one, which leaves the text's language set.  A background
of independent letters tells text that fits no learned language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import padded_bytes, run_starts, text_slices

BUCKETS = 1 << 16
PIECE_GRAMS = 48
EM_STEPS = 8
PENALTY = 6.0
#: Text whose ``fit`` is lower is in no learned language; models of a few hundred texts are too vague to tell.
MIN_FIT = -1.0
UNKNOWN = "und"
_SPACE = np.uint8(32)
_LETTERS = np.array([i if i >= 128 or chr(i).isalpha() else 32 for i in range(256)], np.uint8)
RESULT = "struct<lang: string, score: double, languages: array<struct<lang: string, share: double>>, fit: double>"


def _bucket(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    code = (first.astype(np.uint32) << 16) | (second.astype(np.uint32) << 8) | third
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of lower-cased texts and how many each text has; other than letters counts as a space."""
    data, edges = padded_bytes(pc.utf8_lower(texts))
    data = _LETTERS[data]
    if len(data) < 3:
        return np.zeros(0, np.uint16), np.zeros(len(texts), np.int64)
    first, second = data[:-2], data[1:-1]
    full = np.append((first != _SPACE) | (second != _SPACE), [False, False])
    grams = _bucket(first, second, data[2:])[full[:-2]]
    return grams, np.add.reduceat(full, edges[:-1], dtype=np.int64) if len(texts) else np.zeros(0, np.int64)


def background(letters: np.ndarray) -> np.ndarray:
    """Log-probability of every trigram bucket in text of independent letters, given how often each byte occurs.

    Half of it is spread evenly over all buckets, for scripts that were never learned.
    """
    used = np.flatnonzero(letters).astype(np.uint8)
    share = letters[used] / max(letters.sum(), 1)
    out = np.full(BUCKETS, 0.5 / BUCKETS)
    second, third = np.repeat(used, len(used)), np.tile(used, len(used))
    pairs = np.outer(share, share).ravel() * (0.5 / max(1 - letters[_SPACE] ** 2 / max(letters.sum(), 1) ** 2, 1e-9))
    for first, p in zip(used, share):
        chosen = (second != _SPACE) if first == _SPACE else np.ones(len(second), bool)
        out += np.bincount(_bucket(np.full(chosen.sum(), first), second[chosen], third[chosen]), p * pairs[chosen], BUCKETS)
    return np.log(out).astype(np.float32)


@dataclass
class LanguageModel:
    """Log-probability of every trigram bucket (columns) in every language (rows), and in text of no language."""

    languages: list[str]
    log_probabilities: np.ndarray
    no_language: np.ndarray

    def _shares(self, likelihood: np.ndarray, owner: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        pieces = np.diff(np.append(starts, len(owner)))[:, None]
        for _ in range(EM_STEPS):
            weighted = shares[owner] * likelihood
            weighted /= weighted.sum(axis=1, keepdims=True)
            shares = np.add.reduceat(weighted, starts, axis=0) / pieces
        return shares

    def mixtures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The share of every language in each text, all zero where it has no letters, and how well they fit it."""
        out, fit = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        grams, counts = trigrams(texts)
        used = np.flatnonzero(counts)
        if not len(used) or not self.languages:
            return out, fit
        counts = counts[used]
        cuts = run_starts(counts, PIECE_GRAMS)
        logs = np.column_stack([np.add.reduceat(row[grams], cuts, dtype=np.float64) for row in self.log_probabilities])
        likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -60))
        pieces = -(-counts // PIECE_GRAMS)
        gain = logs.max(axis=1) - np.add.reduceat(self.no_language[grams], cuts, dtype=np.float64)
        fit[used] = np.add.reduceat(gain, np.cumsum(pieces) - pieces) / (counts + PIECE_GRAMS)
        allowed = np.ones((len(used), len(self.languages)))
        shares = np.zeros_like(allowed)
        todo = np.arange(len(used))
        while len(todo):
            inside = np.repeat(np.isin(np.arange(len(used)), todo, assume_unique=True), pieces)
            some, size = likelihood[inside], pieces[todo]
            owner, starts = np.repeat(np.arange(len(todo)), size), np.cumsum(size) - size
            found = self._shares(some, owner, starts, allowed[todo])
            shares[todo] = found
            spread = found[owner] * some
            whole = spread.sum(axis=1)
            left = np.maximum(1 - found, 1e-12)[owner]
            loss = np.add.reduceat(np.log(whole)[:, None] - np.log(np.maximum(whole[:, None] - spread, 1e-300) / left), starts, axis=0)
            loss[allowed[todo] == 0] = np.inf
            weakest = loss.argmin(axis=1)
            drop = (allowed[todo].sum(axis=1) > 1) & (loss.min(axis=1) < PENALTY)
            allowed[todo[drop], weakest[drop]] = 0
            todo = todo[drop]
        out[used] = shares
        return out, fit

    def predict(self, texts: pa.Array) -> list[dict]:
        """Main language, its share, and all languages of each text, largest share first."""
        out = []
        for low, high in text_slices(texts, 4 << 20):
            part = texts.slice(low, high - low)
            lettered = pc.fill_null(pc.match_substring_regex(part, r"\pL"), False).to_pylist()
            for shares, fit, real in zip(*self.mixtures(part), lettered):
                order = [i for i in np.argsort(-shares, kind="stable") if shares[i] > 0] if real else []
                found = [{"lang": self.languages[i], "share": min(float(shares[i]), 1.0)} for i in order]
                top = found[0] if found else {"lang": None if real and not self.languages else UNKNOWN, "share": 0.0}
                out.append({"lang": top["lang"], "score": top["share"], "languages": found,
                            "fit": float(fit) if found else None})
        return out


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of all rows of (text, lang); rows where either is null are left out.

    Tasks count what they read, so the shuffle and the model have one row per
    language and bucket, however many texts there are.  Rows without a language
    count single letters.
    """
    def count(batches):
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                own = texts.filter(pc.equal(langs, lang))
                for low, high in text_slices(own, 4 << 20):
                    part = own.slice(low, high - low)
                    totals[lang] = totals.get(lang, 0) + np.bincount(trigrams(part)[0], minlength=BUCKETS)
                    letters = _LETTERS[padded_bytes(pc.utf8_lower(part))[0]]
                    totals[None] = totals.get(None, 0) + np.bincount(letters, minlength=256)
        for lang, sums in totals.items():
            seen = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(sums[seen], pa.int64())],
                names=["lang", "bucket", "n"])

    counts = (labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toArrow()
    single = counts.filter(pc.is_null(counts["lang"]))
    counts = counts.filter(pc.is_valid(counts["lang"]))
    letters = np.zeros(256)
    letters[single["bucket"].to_numpy()] = single["n"].to_numpy()
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    table = np.full((len(languages), BUCKETS), 0.5)
    row = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    table[row, counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32),
                         background(letters))


def languages(text: Column, model: LanguageModel, spark) -> Column:
    """A struct of the text's main language, its share (0 to 1), all its languages with their shares, and ``fit``.

    ``fit`` is how much likelier a trigram of the text is in its languages than among independent
    letters, as a mean natural logarithm that is drawn towards zero in short texts.
    Null texts and texts without letters are ``und`` with score 0.  If the model has
    learned no language, that of all other texts is null.  ``fit`` is null in both cases.
    """
    sent = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()),
                      ("languages", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))), ("fit", pa.float64())])

    @F.arrow_udf(RESULT)
    def infer(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.predict(texts), kind)

    return infer(text)
