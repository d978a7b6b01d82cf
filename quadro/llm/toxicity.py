"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings, the sum of one for the word and one for its
beginning, so that unseen endings of a known stem are understood.  Filters one, two and three words wide slide
over the whole text, each keeps its strongest response, and a logistic layer
turns these into a probability.  All labelled texts train the net: each task goes
on from the common net with its share of them, and the nets of all shares are
averaged, a few rounds long.  For each language, as read from the text itself, a
threshold is set on all texts kept out of training, and scores are bent so that it
comes to lie at ``DECISION`` everywhere.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.common import RunHasher, text_steps, written
from quadro.llm.language_id import LanguageModel

#: Score from which a text counts as toxic.
DECISION = 0.7
#: Labelled texts, about, from which one task trains a net of its own in each round.
SHARE = 16_000
#: Times that the nets of all shares are averaged.
ROUNDS = 2
#: Batches that a share trains on in a round, at least; a large share uses each of its texts once.
STEPS = 200
#: Of so many labelled texts one is held back, to end the training and to set thresholds.
HELD = 5
#: Labelled texts a word must stand in to be learned; all rarer words count as unknown.
WORD_TEXTS = 3
#: Bytes of a word's beginning.
STEM = 4
#: Standard errors taken off what a word seems to tell before training.
CAUTION = 2
#: Texts of a language needed for a threshold of its own.
CALIBRATION = 40

_WORDS, _DIM, _FILTERS, _WIDTHS = 1 << 15, 16, 12, (1, 2, 3)
_PAD = max(_WIDTHS) - 1
_PIECE = 200_000  # words whose windows are looked at together in training
_BLOCKS = 64  # pieces in which parameters are averaged


def word_rows(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of all texts with padding between them, and each text's start and end.

    The padding keeps a window that starts in one text out of the next; a text
    without words becomes one padding row.
    """
    sizes = np.maximum(np.diff(bounds), 1)
    starts = np.cumsum(np.concatenate([[0], sizes[:-1] + _PAD])).astype(np.int64)
    rows = np.full((int(starts[-1] + sizes[-1] + _PAD) if len(sizes) else 0, 2), _WORDS, np.int64)
    place = np.arange(len(hashes)) + np.repeat(starts - bounds[:-1], np.diff(bounds))
    rows[place] = (hashes % np.uint64(_WORDS)).astype(np.int64)
    return rows, starts, starts + sizes


@dataclass
class ToxicityNet:
    """Embeddings (the last row is padding), filters by width, and the output layer."""

    words: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    @staticmethod
    def fresh(rng: np.random.Generator) -> ToxicityNet:
        words = rng.normal(0, 0.1, (_WORDS + 1, _DIM)).astype(np.float32)
        words[-1] = 0
        filters = [rng.normal(0, 0.3, (w, _DIM, _FILTERS)).astype(np.float32) for w in _WIDTHS]
        return ToxicityNet(words, filters, rng.normal(0, 0.3, _FILTERS * len(_WIDTHS)).astype(np.float32), np.zeros(1, np.float32))

    def tables(self) -> list[list[np.ndarray]]:
        """What each word adds to each filter at each place of its window."""
        return [[self.words @ k for k in f] for f in self.filters]

    def probabilities(self, tables: list[list[np.ndarray]], rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0)
        edges, n, pooled = np.stack([starts, ends], 1).ravel(), len(rows) - _PAD, []
        for parts in tables:
            response = np.zeros((n, _FILTERS), np.float32)
            for j, part in enumerate(parts):
                for kind in rows.T:
                    response += part[kind[j : n + j]]
            # the last text may end where the responses do
            pooled.append(np.maximum.reduceat(response, edges[:-1])[::2])
        logits = np.maximum(np.concatenate(pooled, 1), 0) @ self.out + self.bias
        return 1 / (1 + np.exp(-logits.astype(np.float64)))

    def parameters(self) -> list[np.ndarray]:
        return [self.words, *self.filters, self.out, self.bias]

    def load(self, values: np.ndarray) -> None:
        """Take over all parameters from one array that holds them in order."""
        at = 0
        for p in self.parameters():
            p[...] = values[at : at + p.size].reshape(p.shape)
            at += p.size

    def train(self, texts: list[np.ndarray], toxic: np.ndarray, held: np.ndarray, rng: np.random.Generator, batch: int = 64) -> None:
        """Adam on the logistic loss; only the windows that won the pooling get a gradient.

        Every text that is not ``held`` is used, and all again until ``STEPS`` batches
        are.  Training stops when the loss on the held texts no longer falls; the best
        state stays.
        """
        learned, judged = np.flatnonzero(~held), np.flatnonzero(held)
        if not len(learned):
            return
        params = self.parameters()
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        steps = max(STEPS, -(-len(learned) // batch))
        order = np.concatenate([rng.permutation(learned) for _ in range(-(-steps * batch // len(learned)))])

        def loss() -> float:
            p = np.clip(self.scores([texts[k] for k in judged]), 1e-6, 1 - 1e-6)
            return -np.where(toxic[judged] == 1, np.log(p), np.log(1 - p)).mean()

        best, state, waited = loss() if len(judged) else np.inf, [p.copy() for p in params], 0
        for step in range(1, steps + 1):
            chosen = order[(step - 1) * batch : step * batch]
            grads = self._gradients([texts[k] for k in chosen], toxic[chosen])
            grads[0][-1] = 0
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                g = g / batch
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            if len(judged) and (step % 50 == 0 or step == steps):
                now = loss()
                best, state, waited = (now, [p.copy() for p in params], 0) if now < best else (best, state, waited + 1)
                if waited >= 2 and step * batch >= len(learned):
                    break
        for p, kept in zip(params, state if len(judged) else params, strict=True):
            p[...] = kept

    def begin(self, counts: np.ndarray, texts: np.ndarray) -> None:
        """Let the first filter answer to words that toxic texts surely hold more often.

        A few hundred texts are too few to find such words from random filters.
        ``counts`` has the texts of each class (clean, toxic) that hold a word, and
        ``texts`` those of each class.  A word starts with the log ratio of its odds in
        both classes, less ``CAUTION`` standard errors, so that rare words start near
        nothing.
        """
        clean, bad = counts + 0.5
        ratio = np.log(bad / (texts[1] + 1)) - np.log(clean / (texts[0] + 1))
        self.words[:, 0] = np.maximum(ratio - CAUTION * np.sqrt(1 / bad + 1 / clean), 0)
        self.words[-1] = 0
        self.filters[0][0, :, 0] = np.eye(_DIM)[0]
        self.out[0], self.bias[0] = 2, -2

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Uncalibrated probabilities of texts given as padded embedding rows."""
        ends = np.cumsum([len(t) for t in texts]) - _PAD
        return self.probabilities(self.tables(), np.concatenate(texts), np.append(0, ends[:-1] + _PAD), ends)

    def _gradients(self, texts: list[np.ndarray], toxic: np.ndarray) -> list[np.ndarray]:
        """Of the summed loss of a few texts, in the order words, filters, out, bias."""
        rows, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        ends, n = np.cumsum(sizes) - _PAD, len(rows) - _PAD
        text = np.repeat(np.arange(len(texts)), sizes)[:n]
        pools = np.full((len(_WIDTHS), len(texts), _FILTERS), -np.inf, np.float32)
        wins = np.zeros(pools.shape, np.int64)
        for low in range(0, n, _PIECE):  # so that a very long text needs no more memory
            kinds, m = rows[low : low + _PIECE + _PAD].T, min(_PIECE, n - low)
            vectors = self.words[kinds[0]] + self.words[kinds[1]]
            inside = np.flatnonzero(np.arange(low, low + m) < ends[text[low : low + m]])
            if not len(inside):
                continue
            own = text[low + inside]
            firsts = np.flatnonzero(np.diff(own, prepend=-1))
            of, group = own[firsts], np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(own)))
            for k, (w, f) in enumerate(zip(_WIDTHS, self.filters, strict=True)):
                response = sum(vectors[j : m + j] @ f[j] for j in range(w))[inside]
                most = np.maximum.reduceat(response, firsts)
                at, which = np.nonzero(response == most[group])
                win = np.zeros(most.shape, np.int64)
                win[group[at][::-1], which[::-1]] = low + inside[at][::-1]  # the first of equals stays
                wins[k, of] = np.where(most > pools[k, of], win, wins[k, of])
                pools[k, of] = np.maximum(most, pools[k, of])
        pooled = np.maximum(np.concatenate(list(pools), 1), 0)
        error = 1 / (1 + np.exp(-(pooled @ self.out + self.bias[0]))) - toxic
        back = np.where(pooled > 0, error[:, None] * self.out, 0).reshape(len(texts), len(_WIDTHS), _FILTERS)
        grads = [np.zeros_like(self.words), *(np.zeros_like(f) for f in self.filters)]
        for k, w in enumerate(_WIDTHS):
            g = back[:, k, :, None]
            for j in range(w):
                won = rows[wins[k] + j]
                grads[1 + k][j] = (self.words[won].sum(2) * g).sum(0).T
                for kind in np.moveaxis(won, 2, 0):
                    np.add.at(grads[0], kind, self.filters[k][j].T * g)
        return [*grads, error @ pooled, error.sum(keepdims=True)]

    def calibrated(self, raw: np.ndarray, languages: list[str]) -> np.ndarray:
        """Scores bent so that each language's threshold lies at ``DECISION``."""
        cut = np.array([self.thresholds.get(x, self.thresholds.get("", 0.5)) for x in languages])
        return np.where(raw < cut, DECISION * raw / cut, DECISION + (1 - DECISION) * (raw - cut) / (1 - cut))


def best_threshold(raw: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The cut with the highest F1, in the middle of the gap between the scores beside it."""
    order = np.argsort(-raw)
    hits, taken = np.cumsum((toxic * weight)[order]), np.cumsum(weight[order])
    f1 = np.where(np.append(np.diff(raw[order]) != 0, True), 2 * hits / (taken + (toxic * weight).sum()), -1)
    k = int(f1.argmax())
    after = raw[order][k + 1] if k + 1 < len(raw) else 0.0
    return float(np.clip((raw[order][k] + after) / 2, 0.02, 0.98))


def labelled_words(documents: DataFrame, labels: DataFrame, languages: LanguageModel) -> DataFrame:
    """The embedding rows of every text with a label: doc_id, toxic, held, lang (as read from the text), words."""
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch in batches:
            for step in text_steps(batch):
                rows, starts, ends = word_rows(*hasher.words(step.column("text"), STEM))
                words = [rows[s : e + _PAD].astype(np.uint16).tobytes() for s, e in zip(starts, ends, strict=True)]
                names = shared.value.predict(step.column("text"))[0]
                yield pa.RecordBatch.from_arrays(
                    [*(step.column(c) for c in ("doc_id", "toxic", "held")), pa.array(names, pa.string()), pa.array(words, pa.binary())],
                    names=["doc_id", "toxic", "held", "lang", "words"],
                )

    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int")).distinct()
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(HELD)) == 0
    texts = documents.select("doc_id", "text").join(known, "doc_id").select(F.col("doc_id").cast("long"), "toxic", held.alias("held"), "text")
    return texts.mapInArrow(hashed, "doc_id long, toxic int, held boolean, lang string, words binary")


def unpacked(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16).reshape(-1, 2) for x in words.to_pylist()]


def word_counts(texts: DataFrame) -> np.ndarray:
    """How many of ``texts`` (toxic, words) of each class hold each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _WORDS + 1), np.int64)
        for batch in batches:
            for text, label in zip(unpacked(batch.column("words")), batch.column("toxic").to_pylist(), strict=True):
                counts[label, np.unique(text)] += 1
        label, word = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"toxic": label.astype(np.int32), "word": word.astype(np.int32), "n": counts[label, word]})

    found = texts.select("toxic", "words").mapInArrow(count, "toxic int, word int, n long").groupBy("toxic", "word").agg(F.sum("n")).toArrow()
    counts = np.zeros((2, _WORDS + 1))
    counts[found.column(0).to_numpy(), found.column(1).to_numpy()] = found.column(2).to_numpy()
    return counts


def averaged_round(shares: DataFrame, net: ToxicityNet, common: np.ndarray, number: int) -> np.ndarray:
    """Train ``net`` on each share of texts apart; the mean of all parameters, weighted by texts.

    Words that are not ``common`` are made equal to padding, so that the net
    can't learn single texts by heart.
    """
    shared = shares.sparkSession.sparkContext.broadcast((net, common))

    def trained(share: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        start, known = shared.value
        table = pa.Table.from_batches(rows).sort_by("doc_id")
        own = copy.deepcopy(start)
        texts = [np.where(known[t], t, np.uint16(_WORDS)) for t in unpacked(table.column("words"))]
        own.train(texts, table.column("toxic").to_numpy().astype(np.float32), table.column("held").to_numpy(), np.random.default_rng([number, share]))
        blocks = np.array_split(np.concatenate([p.ravel() for p in own.parameters()]), _BLOCKS)
        return pa.RecordBatch.from_pydict({"block": np.arange(_BLOCKS, dtype=np.int32), "n": np.full(_BLOCKS, len(texts)), "values": [b.tobytes() for b in blocks]})

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            ids = batch.column("share").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
            for low, high in zip(cuts, cuts[1:], strict=False):
                if low < high and ids[low] != current:
                    if rows:
                        yield trained(current, rows)
                    current, rows = int(ids[low]), []
                rows.append(batch.slice(low, high - low))
        if rows:
            yield trained(current, rows)

    def mean(nets: pa.Table) -> pa.Table:
        values = np.stack([np.frombuffer(x, np.float32) for x in nets.column("values").to_pylist()])
        average = np.average(values, 0, nets.column("n").to_numpy()).astype(np.float32)
        return pa.table({"block": nets.column("block")[:1], "values": [average.tobytes()]})

    nets = shares.mapInArrow(train, "block int, n long, values binary")
    blocks = nets.groupBy("block").applyInArrow(mean, "block int, values binary").toArrow().sort_by("block")
    return np.concatenate([np.frombuffer(x, np.float32) for x in blocks.column("values").to_pylist()])


def set_thresholds(net: ToxicityNet, texts: DataFrame) -> None:
    """Set the thresholds of ``net`` by all ``texts`` (toxic, lang, words)."""
    shared = texts.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                raw = shared.value.scores(unpacked(part.column("words")))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("lang"), pa.array(raw.round(4))], names=["toxic", "lang", "raw"])

    # rounded scores are few, however many texts there are
    scored = texts.select("toxic", "lang", "words").mapInArrow(score, "toxic int, lang string, raw double").groupBy("lang", "raw", "toxic").count()
    found = scored.orderBy("lang", "raw", "toxic").toArrow()
    lang, raw, toxic, n = (found.column(k).to_numpy() for k in range(4))
    if not len(n):
        return
    net.thresholds[""] = best_threshold(raw, toxic, n)
    for name in set(lang):
        own = lang == name
        if n[own].sum() >= CALIBRATION and 0 < (toxic * n)[own].sum() < n[own].sum():
            net.thresholds[str(name)] = best_threshold(raw[own], toxic[own], n[own])


def fit_toxicity(documents: DataFrame, labels: DataFrame, languages: LanguageModel) -> ToxicityNet | None:
    """Train on all ``documents`` (doc_id, text) that have ``labels`` (doc_id, toxic); None if either class is missing.

    The texts' words are written once, in shares of about ``SHARE`` texts that
    differ only by chance, and read again in each round.
    """
    texts = written(labelled_words(documents, labels, languages), "labelled-words")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    parts = -(-sum(sizes.values()) // SHARE)
    share = F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(parts)).cast("int")
    shares = texts.select(share.alias("share"), "doc_id", "toxic", "held", "words").repartitionByRange(parts, "share").sortWithinPartitions("share")
    shares = written(shares, "labelled-shares")
    learned = texts.where("NOT held")
    counts = word_counts(learned)
    net = ToxicityNet.fresh(np.random.default_rng(11))
    common = counts.sum(0) >= WORD_TEXTS
    net.begin(counts, np.array([sizes[0], sizes[1]]) * (1 - 1 / HELD))
    net.words[~common] = 0
    for number in range(ROUNDS):
        before = net.words.copy()
        net.load(averaged_round(shares, net, common, number))
        if np.array_equal(before, net.words):  # no share came nearer to its held texts
            break
    set_thresholds(net, texts.where("held"))
    if not net.thresholds:  # so few texts that none is held back
        set_thresholds(net, learned)
    return net


def scored_steps(
    batches: Iterator[pa.RecordBatch], net: ToxicityNet | None, languages: LanguageModel
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in steps of bounded text, and their scores."""
    tables, hasher = net.tables() if net else [], RunHasher()
    for batch in batches:
        for step in text_steps(batch):
            if net:
                raw = net.probabilities(tables, *word_rows(*hasher.words(step.column("text"), STEM)))
                yield step, net.calibrated(raw, languages.predict(step.column("text"))[0])
            else:
                yield step, np.zeros(step.num_rows)


def score_toxicity(documents: DataFrame, net: ToxicityNet | None, languages: LanguageModel) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, score from 0 to 1, predicted 0/1.

    Null texts score as empty ones.  Without a net (no labels to learn from)
    every score is 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast((net, languages))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, final in scored_steps(batches, *shared.value):
            yield pa.RecordBatch.from_arrays(
                [step.column("doc_id"), pa.array(final), pa.array((final >= DECISION).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    ids = documents.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(score, "doc_id long, score double, predicted int")


def keep_harmless(documents: DataFrame, net: ToxicityNet | None, languages: LanguageModel) -> DataFrame:
    """The rows of ``documents`` that score below ``DECISION``."""
    shared = documents.sparkSession.sparkContext.broadcast((net, languages))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step, final in scored_steps(batches, *shared.value):
            yield step.filter(pa.array(final < DECISION))

    return documents.mapInArrow(keep, documents.schema)
