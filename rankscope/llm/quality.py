"""Quality classifier by co-training.

A document is good if it is high in quality and free of toxic language. These are two questions
with little in common, so each has models of its own, and a document's score is the product of
both chances. For each question, two logistic models judge a document from separate views: its
words and characters, and its page metadata (source, language, length, line layout). In each
round, either model labels the unlabelled documents that it is surest of, and the other one
learns from them too. In the end both are calibrated on labelled documents held out from
training, and a third small model weighs the two calibrated views.

The models learn from at most `LABELLED` labelled and `UNLABELLED` other documents, drawn by a
hash of their ids; every document is scored, on its whole text.

Rules for odd input: a null or empty text has no words, and null metadata is a value of its own;
labels with a null in `quality` are not used, a null in `toxic` means not toxic; a question with
under `LEAST_LABELS` labels of either kind counts as passed by every document; repeated rows score
alike; other columns are kept or ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.words import hash_words, mix, span_hashes, text_chunks, word_spans

LABELLED = 16_000
UNLABELLED = 4_000
ROUNDS = 3

# Share of the unlabelled documents that a view labels for the other one in each round.
SURE_SHARE = 0.1

# Features must tell good from bad by this chi-square value, about 1 in 2,000 by chance, and occur
# in several documents. Rare toxic words would drown among all others without this.
LEAST_CHI_SQUARE = 12.0
LEAST_USES = 5

LEAST_LABELS = 10

# Inflected words share their beginnings of so many bytes.
BEGINNINGS = (4, 6, 8)

WORD_SLOTS = 1 << 20
META_SLOTS = 1 << 12
SHARES = 16  # levels of a measured share

# Losing a good document costs more than keeping a bad one.
ACCEPT = 0.4

VIEWS = {"text_slots": WORD_SLOTS, "meta_slots": META_SLOTS}
QUESTIONS = ("high", "clean")


class Slots(NamedTuple):
    """Feature slots of many documents; document i has values[bounds[i]:bounds[i + 1]]."""

    values: np.ndarray
    bounds: np.ndarray


def _distinct(owner: np.ndarray, slots: np.ndarray, count: int, used: np.ndarray | None = None) -> Slots:
    if used is not None:
        kept = used[slots]
        owner, slots = owner[kept], slots[kept]
    keys = np.unique(owner.astype(np.uint64) << np.uint64(32) | slots.astype(np.uint64))
    return Slots((keys & np.uint64(0xFFFFFFFF)).astype(np.int32),
                 np.searchsorted(keys >> np.uint64(32), np.arange(count + 1)))


def _levels(kind: int, values: np.ndarray) -> np.ndarray:
    """A hash for each level of a measure."""
    return mix(values.astype(np.int64).astype(np.uint64) + np.uint64(kind << 32))


def text_and_meta_slots(batch: pa.RecordBatch,
                        used: np.ndarray | None = None) -> Iterator[tuple[int, Slots, Slots]]:
    """Both views of the documents of a batch, chunk by chunk. Words count
    twice, once as written, with case and punctuation, and once as bare letters and digits; the
    beginnings of bare words count too. With `used`, only the text slots marked there are given."""
    source = np.array([hash_of(s) for s in batch["source"].to_pylist()], dtype=np.uint64)
    lang = np.array([hash_of(s) for s in batch["lang"].to_pylist()], dtype=np.uint64)
    texts = batch["text"]
    for chunk in text_chunks(texts, lower=False):
        count = len(chunk.offsets) - 1
        data = chunk.data
        capital = (data >= 65) & (data <= 90)
        digit = (data >= 48) & (data <= 57)
        blank = (data <= 32)
        mark = (data < 127) & ~capital & ~digit & ~blank & ~((data >= 97) & (data <= 122))
        bare = chunk._replace(data=np.where(mark, np.uint8(32), data)).lowered()
        starts, ends, bounds = word_spans(bare)
        hashes = span_hashes(bare)
        words = hashes(starts, ends)
        owner = np.repeat(np.arange(count), np.diff(bounds))
        longer = [ends - starts > size for size in BEGINNINGS]
        beginnings = [hashes(starts[cut], starts[cut] + size) + np.uint64(size)
                      for cut, size in zip(longer, BEGINNINGS)]
        size = np.maximum(np.diff(chunk.offsets), 1)

        def share(found: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(found)])
            return np.ceil(SHARES * np.diff(sums[chunk.offsets]) / size)

        total = np.maximum(np.diff(bounds), 1)
        distinct = np.diff(np.searchsorted(
            np.unique(owner.astype(np.uint64) << np.uint64(40) | (words >> np.uint64(24)))
            >> np.uint64(40), np.arange(count + 1)))
        every = np.arange(count)
        shape = [_levels(k, v) for k, v in enumerate((
            share(capital), share(digit), share(mark), np.ceil(SHARES * distinct / total),
            np.log2(total).astype(int) * 100 + np.ceil(SHARES * distinct / total)))]
        marked = hash_words(chunk)
        text = _distinct(
            np.concatenate([owner, *[owner[cut] for cut in longer],
                            np.repeat(every, np.diff(marked.bounds)), *[every] * len(shape)]),
            np.concatenate([words, *beginnings, mix(marked.hashes), *shape]) % np.uint64(WORD_SLOTS), count, used)
        lines = np.concatenate([[0], np.cumsum(data == 10)])
        lines = np.diff(lines[chunk.offsets]) + 1
        part = slice(chunk.first, chunk.first + count)
        meta = [source[part], lang[part], _levels(11, np.log2(size) * 2),
                _levels(12, np.log2(lines) * 2), _levels(13, np.log2(size / lines) * 2)]
        yield chunk.first, text, _distinct(np.concatenate([every] * len(meta)),
                                           np.concatenate(meta) % np.uint64(META_SLOTS), count)


def hash_of(text: str | None) -> int:
    """A 64-bit hash that is the same in every process; null has its own."""
    value = 0x51ED270B if text is None else 0x2545F491
    for byte in (text or "").encode():
        value = (value ^ byte) * 0x100000001B3 % (1 << 64)
    return int(mix(np.array([value], dtype=np.uint64))[0])


def telling_slots(rows: Slots, good: np.ndarray, slots: int) -> np.ndarray:
    """Which slots good and bad documents hold unequally often, beyond chance."""
    uses = np.bincount(rows.values, minlength=slots)
    in_good = np.bincount(rows.values[np.repeat(good, np.diff(rows.bounds))], minlength=slots)
    share = good.mean()
    spread = uses * share * (1 - share) * (1 - uses / len(good))
    excess = np.maximum(np.abs(in_good - uses * share) - 0.5, 0)
    return (uses >= LEAST_USES) & (excess ** 2 >= LEAST_CHI_SQUARE * spread) & (excess > 0)


class Logistic:
    """Logistic regression on the presence of feature slots, by AdaGrad over small batches."""

    def __init__(self, slots: int):
        self.weights = np.zeros(slots, dtype=np.float32)
        self.bias = 0.0

    def raw(self, rows: Slots) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[rows.values], dtype=np.float64)])
        return np.diff(sums[rows.bounds]) + self.bias

    def fit(self, rows: Slots, good: np.ndarray, epochs: int = 12, rate: float = 0.2,
            shrink: float = 1e-4) -> Logistic:
        sums = np.full(len(self.weights), 1e-6, dtype=np.float32)
        bias_sum, order = 1e-6, np.random.default_rng(5)
        telling = telling_slots(rows, good, len(self.weights))[rows.values]
        rows = Slots(rows.values[telling], np.concatenate([[0], np.cumsum(telling)])[rows.bounds])
        balance = np.where(good, 0.5 / max(good.mean(), 1e-3), 0.5 / max(1 - good.mean(), 1e-3))
        for _ in range(epochs):
            for part in np.array_split(order.permutation(len(good)), max(1, len(good) // 256)):
                picked = take(rows, part)
                error = (1 / (1 + np.exp(-np.clip(self.raw(picked), -30, 30))) - good[part]) * balance[part]
                spread = np.repeat(error, np.diff(picked.bounds))
                used, place = np.unique(picked.values, return_inverse=True)
                slope = np.bincount(place, spread) / len(part) + shrink * self.weights[used]
                sums[used] += slope * slope
                self.weights[used] -= rate * slope / np.sqrt(sums[used])
                bias_sum += error.mean() ** 2
                self.bias -= rate * error.mean() / np.sqrt(bias_sum)
        return self


def take(rows: Slots, picked: np.ndarray) -> Slots:
    """The given rows, in the given order."""
    sizes = np.diff(rows.bounds)[picked]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - rows.bounds[:-1][picked], sizes)
    return Slots(rows.values[index], bounds)


def only(rows: Slots, picked: np.ndarray) -> Slots:
    """The rows marked in `picked`, in their order."""
    sizes = np.diff(rows.bounds)
    return Slots(rows.values[np.repeat(picked, sizes)], np.concatenate([[0], np.cumsum(sizes[picked])]))


def calibrate(raw: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Slopes and offset that turn raw scores (one column a view) into log-odds."""
    scale = np.maximum(np.abs(raw).mean(axis=0), 1e-6)
    inputs = np.column_stack([raw / scale, np.ones(len(raw))])
    found = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (good - p) - 0.1 * found
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(found))
        found += np.linalg.solve(curve, slope)
    return np.concatenate([found[:-1] / scale, found[-1:]])


class QualityModel(NamedTuple):
    views: list[Logistic]
    scales: list[np.ndarray]
    blend: np.ndarray

    def score(self, rows: list[Slots]) -> np.ndarray:
        """The chance that the answer for each document is yes."""
        odds = np.column_stack([v.raw(r) * s[0] + s[1] for v, r, s in zip(self.views, rows, self.scales)])
        return 1 / (1 + np.exp(-np.clip(odds @ self.blend[:-1] + self.blend[-1], -30, 30)))


def co_train(labelled: list[Slots], good: np.ndarray, other: list[Slots]) -> QualityModel:
    """Fit both views, exchanging sure labels over rounds, then calibrate and blend them.

    The final weights are the mean of those and of a fit to all labels, the held-out ones
    included.
    """
    held = np.arange(len(good)) % 5 == 0
    count = len(other[0].bounds) - 1
    tests = [only(rows, held) for rows in labelled]
    given = [(np.zeros(count, dtype=bool), np.zeros(count, dtype=bool)) for _ in VIEWS]
    for turn in range(ROUNDS):
        views = []
        for rows, pool, (sure, answers), slots in zip(labelled, other, given, VIEWS.values()):
            mine, more = only(rows, ~held), only(pool, sure)
            both = Slots(np.concatenate([mine.values, more.values]),
                         np.concatenate([mine.bounds, more.bounds[1:] + mine.bounds[-1]]))
            views.append(Logistic(slots).fit(both, np.concatenate([good[~held], answers[sure]])))
        scales = [calibrate(v.raw(r)[:, None], good[held]) for v, r in zip(views, tests)]
        for k in range(2):
            odds = views[k].raw(other[k]) * scales[k][0] + scales[k][1]
            surest = np.argsort(-np.abs(odds), kind="stable")[:int(SURE_SHARE * count * (turn + 1))]
            sure = np.zeros(count, dtype=bool)
            sure[surest] = np.abs(odds[surest]) > 3
            given[1 - k] = sure, odds > 0
    odds = np.column_stack([v.raw(r) * s[0] + s[1] for v, r, s in zip(views, tests, scales)])
    whole = [Logistic(slots).fit(rows, good) for rows, slots in zip(labelled, VIEWS.values())]
    mean = [Logistic(slots) for slots in VIEWS.values()]
    for both, first, last in zip(mean, views, whole):
        both.weights, both.bias = (first.weights + last.weights) / 2, (first.bias + last.bias) / 2
    return QualityModel(mean, scales, calibrate(odds, good[held]))


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text slot, how many labelled documents have it, and how many of these are good by
    each question."""
    uses = np.zeros((1 + len(QUESTIONS), WORD_SLOTS), dtype=np.int64)
    for batch in batches:
        labelled = pc.is_valid(batch[QUESTIONS[0]]).to_numpy(zero_copy_only=False)
        answers = [pc.fill_null(batch[q], False).to_numpy(zero_copy_only=False) for q in QUESTIONS]
        for first, rows, _ in text_and_meta_slots(batch):
            part = slice(first, first + len(rows.bounds) - 1)
            for line, marked in zip(uses, [labelled, *answers]):
                line += np.bincount(only(rows, marked[part] & labelled[part]).values, minlength=WORD_SLOTS)
    slots = np.flatnonzero(uses[0])
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), *[pa.array(line[slots]) for line in uses]],
                                     ["slot", "uses", *QUESTIONS])


def promising_slots(sample: DataFrame) -> np.ndarray:
    """Marks the text slots that may tell good from bad by some question; the others never leave the
    executors. The limit is half of that for telling ones, as each fit sees only part of the labels."""
    sizes = sample.agg(F.count(QUESTIONS[0]).alias("all"), *[F.count_if(q).alias(q) for q in QUESTIONS]).first()
    count = max(sizes["all"], 1)
    found = F.lit(False)
    for question in QUESTIONS:
        share = sizes[question] / count
        spread = F.col("uses") * share * (1 - share) * (1 - F.col("uses") / count)
        excess = F.greatest(F.abs(F.col(question) - F.col("uses") * share) - 0.5, F.lit(0.0))
        found = found | (excess > 0) & (excess * excess >= LEAST_CHI_SQUARE / 2 * spread)
    uses = sample.mapInArrow(_uses, ", ".join(["slot int", "uses long", *[f"{q} long" for q in QUESTIONS]]))
    slots = uses.groupBy("slot").agg(*[F.sum(c).alias(c) for c in ("uses", *QUESTIONS)]).filter(found).select("slot").toArrow()
    marked = np.zeros(WORD_SLOTS, dtype=bool)
    marked[slots["slot"].to_numpy()] = True
    return marked


def fit_quality(docs: DataFrame, labels: DataFrame) -> list[QualityModel]:
    """Learn from a bounded sample: one model for each question with labels of both kinds."""
    marks = labels.filter("quality is not null").select(
        "doc_id", F.col("quality").eqNullSafe(1).alias("high"), (~F.col("toxic").eqNullSafe(1)).alias("clean"))
    by_chance = F.xxhash64(F.lit(9), "doc_id"), F.col("doc_id")
    drawn = marks.orderBy(*by_chance).limit(LABELLED)
    unknown = F.lit(None).cast("boolean")
    rest = (docs.select("doc_id").join(marks.select("doc_id"), "doc_id", "left_anti")
            .orderBy(*by_chance).limit(UNLABELLED).select("doc_id", unknown.alias("high"), unknown.alias("clean")))
    texts = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(drawn.union(rest)), "doc_id").drop("doc_id")
    shared = docs.sparkSession.sparkContext.broadcast(promising_slots(texts))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, *views in text_and_meta_slots(batch, shared.value):
                count = len(views[0].bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [*[batch[q].slice(first, count) for q in QUESTIONS], *[pa.ListArray.from_arrays(
                        pa.array(v.bounds, pa.int32()), pa.array(v.values)) for v in views]],
                    [*QUESTIONS, *VIEWS])

    sample = texts.mapInArrow(features, "high boolean, clean boolean, text_slots array<int>, meta_slots array<int>").toArrow()
    if not len(sample):
        return []
    views = []
    for name in VIEWS:
        lists = pa.concat_arrays(sample[name].chunks)
        views.append(Slots(lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64)))
    known = sample["high"].is_valid().to_numpy()
    labelled, other = [only(v, known) for v in views], [only(v, ~known) for v in views]
    models = []
    for question in QUESTIONS:
        answers = sample[question].to_numpy()[known].astype(bool)
        if min(answers.sum(), (~answers).sum()) >= LEAST_LABELS:
            models.append(co_train(labelled, answers, other))
    return models


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id`, `score` (the chance that the document is good) and `accepted` of every row."""
    rows = with_scores(docs, labels)
    return rows.select("doc_id", "score", (F.col("score") >= ACCEPT).alias("accepted"))


def with_scores(docs: DataFrame, labels: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """`doc_id`, the given other columns and `score`."""
    models = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))
    carried = list(dict.fromkeys(["doc_id", *columns]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros(WORD_SLOTS, dtype=bool)
        for model in models.value:
            used |= model.views[0].weights != 0
        for batch in batches:
            scores = np.ones(len(batch))
            if models.value:
                for first, *views in text_and_meta_slots(batch, used):
                    for model in models.value:
                        scores[first:first + len(views[0].bounds) - 1] *= model.score(views)
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in carried], pa.array(scores)],
                                             [*carried, "score"])

    needed = list(dict.fromkeys([*carried, "text", "source", "lang"]))
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.select(*[F.col(f"`{c}`") for c in needed]).mapInArrow(score, f"{kinds}, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The accepted documents, columns as they were."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("text",)]).alias("row"))
    scored = with_scores(rows, labels, ("text", "row"))
    return scored.filter(F.col("score") >= ACCEPT).select(
        *[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
