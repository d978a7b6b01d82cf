"""Language identification by error-correcting output codes.

Every language gets a codeword of +1 and -1 bits.  For each bit a binary n-gram
classifier (naive Bayes over hashed byte trigrams) tells the languages with +1
from those with -1.  A text's language is the one whose codeword loses least
against the classifiers' margins; a text for which a second language loses
nearly as little is flagged as ambiguous.

Training counts the n-grams of every labelled text in the tasks and sums them
with a grouped aggregation, so the driver sees one count for each language and
n-gram bucket, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.common import segment_sums, text_steps, utf8_bytes

#: N-gram buckets of each classifier.
BUCKETS = 1 << 15
#: A second language within this loss of the best makes a text ambiguous.
AMBIGUITY = 0.7
#: Languages up to which the code holds every way to divide them in two.
EXHAUSTIVE = 5
#: Widths of the middle half of labelled texts by which a text may be stranger than that half.
FAR_OUT = 3
#: Labelled texts that a length class needs for a limit of its own.
ENOUGH = 20
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 bits a language.

    Up to ``EXHAUSTIVE`` languages the code holds each division into two sides
    once; beyond, it is the best separated of 200 seeded random codes with ten
    bits for each doubling of the languages.
    """
    if languages <= EXHAUSTIVE:
        sides = np.arange(1, 1 << max(languages - 1, 0))
        return np.where((sides >> np.arange(languages)[:, None]) & 1, 1, -1).astype(np.float32)
    bits, rng = int(np.ceil(10 * np.log2(languages))), np.random.default_rng(7)
    codes = (rng.choice([-1, 1], (languages, bits)) for _ in range(200))
    return max(codes, key=lambda c: bits - (c @ c.T)[~np.eye(languages, dtype=bool)].max()).astype(np.float32)


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte trigrams of lower-cased ``texts`` and each text's bounds among them."""
    raw, bounds = utf8_bytes(pc.utf8_lower(texts))
    if len(raw) < 3:
        return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    wide = raw.astype(np.uint32)
    grams = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    hashed = (grams * np.uint32(2654435761)) >> np.uint32(32 - 15)
    # the last two positions of a text start no trigram of its own
    own = np.ones(len(hashed), bool)
    for back in (1, 2):
        ends = bounds[1:] - back
        own[ends[(ends >= bounds[:-1]) & (ends < len(hashed))]] = False
    kept = np.concatenate([[0], np.cumsum(own)])
    return hashed[own], kept[np.minimum(bounds, len(own))]


@dataclass
class LanguageModel:
    """Classifier weights (bucket x bit), codewords (language x bit) and language names."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and ambiguity of each text.

        A text that is null or has no letters gets ``und``, score 0, and is not
        ambiguous.  Texts with letters always get a learned language; on equal
        losses it is the first by name.
        """
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        grams, bounds = gram_buckets(texts)
        count = np.maximum(np.diff(bounds), 1)[:, None]
        margins = segment_sums(self.weights[grams], bounds) / np.sqrt(count)
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(2)
        order = np.sort(losses, axis=1)
        best = losses.argmin(1)
        score = 1 / np.exp(order[:, :1] - order).sum(1)
        close = order[:, 1] - order[:, 0] < AMBIGUITY if len(self.languages) > 1 else np.zeros(len(texts), bool)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, letters, strict=True)]
        return names, np.where(letters, score, 0.0), close & letters


    def strangeness(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The loss of each text's average n-gram to the nearest codeword, and the text's length class.

        N-grams of no learned language say little for either side of a bit, so
        their texts lie far from every codeword.
        """
        grams, bounds = gram_buckets(texts)
        count = np.maximum(np.diff(bounds), 1)
        margins = segment_sums(self.weights[grams], bounds) / count[:, None]
        losses = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).sum(2)
        return losses.min(1), np.log2(count).astype(np.int32)


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang) that has both.

    With no such row the model knows no language and answers ``und``.
    """

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for step in text_steps(batch):
                grams, bounds = gram_buckets(step.column("text"))
                langs = step.column("lang").dictionary_encode()
                of_gram = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(bounds))
                found = np.bincount(of_gram * BUCKETS + grams, minlength=len(langs.dictionary) * BUCKETS)
                for lang, n in zip(langs.dictionary.to_pylist(), found.reshape(-1, BUCKETS), strict=True):
                    counts[lang] = counts.get(lang, 0) + n
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(seen), "bucket": seen.astype(np.int32), "n": n[seen]}
            )

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counted = rows.mapInArrow(count_grams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n"))
    table = counted.toArrow()
    languages = sorted(set(table.column(0).to_pylist()))
    codes = codewords(len(languages))
    shares = np.zeros((len(languages), BUCKETS))
    place = {lang: k for k, lang in enumerate(languages)}
    shares[[place[x] for x in table.column(0).to_pylist()], table.column(1).to_numpy()] = table.column(2).to_numpy()
    shares = (shares + 0.5) / (shares + 0.5).sum(1, keepdims=True)
    # each language counts alike on its side, however many texts it has
    side = lambda bit: (codes == bit).T.astype(float) @ shares / np.maximum((codes == bit).sum(0), 1)[:, None]
    weights = np.log(side(1)) - np.log(side(-1)) if len(languages) > 1 else np.zeros((0, BUCKETS))
    return LanguageModel(languages, codes, weights.T.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, lang_pred, score, ambiguous."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in text_steps(batch):
                names, score, close = shared.value.predict(step.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [step.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(close)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"],
                )

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, schema)


def loss_limits(labelled: DataFrame) -> dict[int, float]:
    """For each length class the strangeness beyond which a text is in no one language.

    It lies ``FAR_OUT`` widths of the middle half of labelled texts above that
    half, so texts of signs or of several languages do not raise it by having a
    label.  Each half of ``labelled`` (text, lang) is judged by a model of the other
    one, as new texts are stranger than learned ones.  A class with few texts has the
    limit of the next shorter one.  There are no limits if the halves do not hold
    the same languages.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    halves = [rows.where(F.pmod(F.xxhash64("text"), F.lit(2)) == k) for k in (0, 1)]
    models = [fit_language_model(half) for half in halves]
    if models[0].languages != models[1].languages or not models[0].languages:
        return {}

    def judged(part: DataFrame, judging: LanguageModel) -> DataFrame:
        shared = labelled.sparkSession.sparkContext.broadcast(judging)

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for step in text_steps(batch):
                    loss, size = shared.value.strangeness(step.column("text"))
                    yield pa.RecordBatch.from_pydict({"size": size, "loss": loss.astype(np.float64)})

        return part.select("text").mapInArrow(judge, "size int, loss double")

    losses = judged(halves[0], models[1]).unionByName(judged(halves[1], models[0]))
    # rounded, so that a class has a few thousand different losses however many texts it has
    counted = losses.groupBy("size", F.round("loss", 3).alias("loss")).count()
    middle = counted.groupBy("size").agg(F.sum("count").alias("n"), F.percentile("loss", [0.25, 0.75], F.col("count")).alias("half"))
    found = {r.size: r.half for r in middle.where(F.col("n") >= ENOUGH).collect()}
    limits: dict[int, float] = {}
    for size in range(min(found, default=32), 32):
        if size in found:
            low, high = found[size]
        limits[size] = high + FAR_OUT * (high - low)
    return limits


def keep_identified(documents: DataFrame, model: LanguageModel, limits: dict[int, float]) -> DataFrame:
    """The rows of ``documents`` whose text is in a learned language; null and letterless texts go.

    A text stranger than ``limits`` allow for its length goes too; lengths without
    a limit are all kept, and so are all texts with letters if no language was
    learned.  A text between two languages is kept: it is text all the same.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model, limits))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, most = shared.value
        for batch in batches:
            for step in text_steps(batch):
                texts = step.column("text")
                kept = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                if known.languages and most:
                    loss, size = known.strangeness(texts)
                    kept = kept & (loss <= np.array([most.get(k, np.inf) for k in size.tolist()]))
                yield step.filter(pa.array(kept))

    return documents.mapInArrow(keep, documents.schema)
