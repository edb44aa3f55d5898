"""Score toxicity categories with a chain of linear classifiers.

The first classifier predicts the first category from the words of a text. Each
later one also gets the probabilities of the categories before it. In training
these come from models that did not see the row (out-of-fold), so that a later
classifier learns how far to trust an earlier one on new texts.

Training uses at most ``max_training_rows`` labelled texts, chosen by a hash of
their id; labels repeat soon, and the model is small. Equal texts count once.
Each category keeps the words whose presence is associated with it well beyond
chance, at most ``max_words``, so the words that fill long texts do not add up.
Scoring covers every text as a whole.

A null or empty text has no words and gets the rate of a text without any of
them. With no labelled text of both classes for a category, its probability is
its rate in training, or 0 without any label.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickstream.llm.common import in_small_batches, materialize

WORDS = re.compile(r"[^\W\d_]+")
STEMS = (4, 6)  # letters of a word's beginning
FOLDS = 4
TEXTS = 100  # scored at a time
MIN_TEXTS = 5  # texts a word must occur in
MIN_CHI2 = 25.0  # about one chance in two million for a word unrelated to the category
RIDGE = 1.0
BLOCK = 1_000  # rows of a matrix weighted at a time


@dataclass
class Link:
    """One classifier of the chain: words and earlier categories with their weights."""

    category: str
    bias: float
    words: dict[str, float] = field(default_factory=dict)
    earlier: Sequence[float] = ()

    def logits(self, texts: Sequence[Collection[str]], before: np.ndarray) -> np.ndarray:
        weights = self.words
        found = [sum(weights[w] for w in weights.keys() & words) for words in texts]
        return self.bias + np.array(found) + before @ np.array(self.earlier).reshape(-1)


def words_of(text: str | None) -> set[str]:
    """The words of a text and, marked with ``*``, their beginnings, which endings leave alone."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {w[:n] + "*" for n in STEMS for w in words if len(w) > n}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps on the rows that ``used`` marks.

    The last column of ``x`` is the unpenalised bias.
    """
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = _sigmoid(x @ weights)
        slope = x.T @ ((y - p) * used) - penalty * weights
        curve = np.diag(penalty)
        for i in range(0, len(x), BLOCK):  # a weighted copy of all of x would double the memory
            part = x[i : i + BLOCK]
            curve += (part * (p * (1 - p) * used)[i : i + BLOCK, None]).T @ part
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class WordIndex:
    """Which texts have which words: entry by entry, the number of a word in ``words`` and that of a text."""

    words: Sequence[str]
    word: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str], texts: pa.ListArray) -> WordIndex:
        """From the numbers of the texts that have each word."""
        sizes = texts.value_lengths().to_numpy(zero_copy_only=False)
        return cls(words, np.repeat(np.arange(len(words), dtype=np.int32), sizes), texts.flatten().to_numpy())

    def chi2(self, y: np.ndarray, used: np.ndarray) -> np.ndarray:
        """Chi-squared statistic of each word's presence in the texts that ``used`` marks; 0 for rare words."""
        n, n1 = used.sum(), y[used].sum()
        k = np.bincount(self.word[used[self.text]], minlength=len(self.words)).astype(float)
        a = np.bincount(self.word[(used & (y > 0))[self.text]], minlength=len(self.words))
        expected = k * n1 / n
        spread = expected * (1 - n1 / n) * (1 - k / n)
        return np.where(k >= MIN_TEXTS, (a - expected) ** 2 / np.maximum(spread, 1e-9), 0)


def _texts_with(texts: Sequence[str | None], numbers: Sequence[int]) -> dict[str, list[int]]:
    """The numbers of the texts that have each word."""
    found = defaultdict(list)
    for text, number in zip(texts, numbers):
        for word in words_of(text):
            found[word].append(number)
    return found


def _one_class(y: np.ndarray) -> bool:
    return not len(y) or y.min() == y.max()


def _fits(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every fit that a chain takes: the category's column, and a mark at the texts it uses.

    All but the last category are also fitted without each fold, to predict that fold.
    """
    fold = np.arange(len(labels)) % FOLDS
    for column in range(labels.shape[1]):
        yield column, fold >= 0
        if column < labels.shape[1] - 1:
            yield from ((column, fold != k) for k in range(FOLDS))


def _fit_link(
    category: str, index: WordIndex, before: np.ndarray, y: np.ndarray, used: np.ndarray, max_words: int
) -> tuple[Link, np.ndarray]:
    """A classifier fitted to the texts that ``used`` marks, and its probability for every text."""
    if _one_class(y[used]):
        rate = float(y[used].mean()) if used.any() else 0.0
        link = Link(category, 30.0 if rate else -30.0, earlier=(0.0,) * before.shape[1])
        return link, _sigmoid(np.full(len(y), link.bias))
    chi2 = index.chi2(y, used)
    chosen = np.argsort(-chi2, kind="stable")[:max_words]
    chosen = chosen[chi2[chosen] >= MIN_CHI2]
    place = np.full(len(index.words), -1)
    place[chosen] = np.arange(len(chosen))
    told = place[index.word] >= 0
    x = np.zeros((len(y), len(chosen) + before.shape[1] + 1))
    x[index.text[told], place[index.word[told]]] = 1
    x[:, len(chosen) : -1] = before
    x[:, -1] = 1
    weights = _logistic(x, y.astype(float), used)
    words = dict(zip([index.words[i] for i in chosen], weights.tolist()))
    return Link(category, float(weights[-1]), words, tuple(weights[len(chosen) : -1])), _sigmoid(x @ weights)


def _fit_index(index: WordIndex, labels: np.ndarray, categories: Sequence[str], max_words: int) -> list[Link]:
    before = np.zeros((len(labels), 0))
    unseen = np.zeros(len(labels))
    chain = []
    for column, used in _fits(labels):
        if column > before.shape[1]:
            before = np.column_stack([before, unseen])
        link, p = _fit_link(categories[column], index, before, labels[:, column], used, max_words)
        if len(chain) == column:
            chain.append(link)
        else:
            unseen[~used] = p[~used]
    return chain


def fit_chain(texts: Sequence[str | None], labels: np.ndarray, categories: Sequence[str], max_words: int = 500) -> list[Link]:
    """Fit a chain to texts and a 0/1 matrix with a column per category, in the order of prediction."""
    common = sorted((word, found) for word, found in _texts_with(texts, range(len(texts))).items() if len(found) >= MIN_TEXTS)
    index = WordIndex.of([word for word, _ in common], pa.array([found for _, found in common], pa.list_(pa.int32())))
    return _fit_index(index, labels, categories, max_words)


def predict_chain(chain: Sequence[Link], texts: Sequence[str | None]) -> np.ndarray:
    """Probabilities, a row per text and a column per category."""
    words = [words_of(t) for t in texts]
    before = np.zeros((len(words), 0))
    for link in chain:
        before = np.column_stack([before, _sigmoid(link.logits(words, before))])
    return before


def train_on(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id", text_col: str = "text",
    max_training_rows: int = 12_000, max_words: int = 500,
) -> list[Link]:
    """Fit a chain to the texts that ``labels`` (id and a 0/1 column per category) covers.

    Labels with a null are left out. The labelled rows are thinned before the texts are joined. The texts
    stay in the tasks, which index their words; only words that tell something about a category leave them.
    """
    labelled = labels.dropna(subset=[id_col, *categories]).select(F.col(id_col).alias("__id"), *categories)
    share = max_training_rows / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = labelled.orderBy("__id").limit(max_training_rows)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(F.broadcast(labelled), "__id")
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    distinct = texts.repartition(tasks, "__text").dropDuplicates(["__text"])
    texts = materialize(distinct.withColumn("__row", F.monotonically_increasing_id()))
    rows = texts.drop("__text").orderBy("__id", "__row").limit(max_training_rows).toArrow()
    matrix = np.column_stack([rows[c].to_numpy() for c in categories]).astype(int) if len(rows) else np.zeros((0, len(categories)), int)
    number = {row: i for i, row in enumerate(rows["__row"].to_pylist())}

    def index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(text, number[row]) for text, row in zip(*map(pa.Array.to_pylist, batch.columns)) if row in number]
            found = _texts_with(*zip(*kept)) if kept else {}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.list_(pa.int32()))], ["word", "texts"]
            )

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = WordIndex.of(range(len(batch)), batch.column("texts"))
            tells = np.zeros(len(batch), bool)
            for column, used in _fits(matrix):
                y = matrix[:, column]
                if not _one_class(y[used]):
                    tells |= index.chi2(y, used) >= MIN_CHI2
            yield batch.filter(pa.array(tells))

    schema = "word string, texts array<int>"
    words = in_small_batches(texts.select("__text", "__row")).mapInArrow(index_words, schema)
    words = words.groupBy("word").agg(F.flatten(F.collect_list("texts")).alias("texts"))
    found = words.where(F.size("texts") >= MIN_TEXTS).mapInArrow(telling, schema).toArrow().sort_by("word")
    index = WordIndex.of(found["word"].to_pylist(), found["texts"].combine_chunks())
    return _fit_index(index, matrix, categories, max_words)


def score_toxicity(docs: DataFrame, chain: Sequence[Link], text_col: str = "text") -> DataFrame:
    """``docs`` with ``p_<category>`` for each category of the chain. Columns of these names are replaced."""
    names = [f"p_{link.category}" for link in chain]
    kept = docs.select(*[c for c in docs.columns if c not in names])
    columns = [*kept.columns, *names]
    place = columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            parts = [predict_chain(chain, texts.slice(i, TEXTS).to_pylist()) for i in range(0, len(texts), TEXTS)]
            found = np.concatenate(parts) if parts else np.zeros((0, len(names)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T)], columns)

    schema = StructType([*kept.schema.fields, *[StructField(name, DoubleType()) for name in names]])
    return in_small_batches(kept).mapInArrow(score, schema)
