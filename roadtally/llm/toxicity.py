"""Score texts for toxicity with two word-pair language models, one per class.

Each class has Kneser-Ney counts of which words follow a word, learned from
labelled texts. Where a class has seen little, both fall back on the same
shared counts, gathered from all texts with or without a label, so a rare
expression speaks for neither. The score compares how likely each model finds
the text, per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.words import Words, chunks, find_words, lower_case, word_hashes
from roadtally.session import checkpoint_root, ship_package

# Bytes of words here: digits, letters, the apostrophe and all of other scripts.
LETTERS = np.array([chr(b).isalnum() or b == 39 or b >= 128 for b in range(256)])

DISCOUNT = 0.75
SHARED_COUNT = 10           # sightings that the backoff counts for, however rare a word is
SHARED_ERROR = 0.1          # relative error of the shared counts
LABELLED_TEXTS = 20_000     # at most so many labelled texts are learned from
CALIBRATION_SHARE = 5       # every fifth of them chooses among the settings below and fits the score's scale instead
# Smaller differences may come from topic or language and count as none; 0 keeps them all.
LEAST_ODDS = (0.0, 0.7, 1.4, 2.2, 3.0)
# Word pairs seen less often are left to the backoff; the first value also bounds the model's size.
LEAST_PAIRS = (10, 30, 100)


class Model(NamedTuple):
    """Log-likelihood differences (toxic minus ordinary) by word and by pair of words."""

    words: np.ndarray       # sorted hashes
    word_odds: np.ndarray
    pairs: np.ndarray       # sorted hashes of pairs
    pair_odds: np.ndarray
    pair_counts: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def without(self, odds: float, pairs: int) -> Model:
        """The model that ignores smaller differences than ``odds`` and pairs seen less often than ``pairs`` times."""
        seen = self.pair_counts >= pairs
        word_odds, pair_odds = (np.where(np.abs(x) < odds, 0.0, x) for x in (self.word_odds, self.pair_odds[seen]))
        return self._replace(word_odds=word_odds, pairs=self.pairs[seen], pair_odds=pair_odds, pair_counts=self.pair_counts[seen])


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before * np.uint64(0x9E3779B97F4A7C15) + (word ^ (word >> np.uint64(29)))


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted)) + missing
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def odds_per_word(texts: pa.Array, model: Model) -> np.ndarray:
    """Each text's mean log-likelihood difference per word; 0 without words."""
    words = lower_case(find_words(texts, LETTERS))
    if not len(words.start):
        return np.zeros(len(texts))
    hashes = word_hashes(words)
    odds = _lookup(model.words, model.word_odds, hashes, 0.0)
    pairs = pair_hashes(hashes[:-1], hashes[1:])
    inside = np.ones(len(pairs), bool)
    edges = words.first[1:-1]
    inside[edges[(edges > 0) & (edges < len(hashes))] - 1] = False
    odds[1:] = np.where(inside, _lookup(model.pairs, model.pair_odds, pairs, odds[1:]), odds[1:])
    total = np.r_[0, np.cumsum(odds)][words.first]
    return np.diff(total) / np.maximum(np.diff(words.first), 1)


def _word_pairs(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """All words, the hash of the word before each (0 at a text's start) and its own hash."""
    words = lower_case(find_words(texts, LETTERS))
    hashes = word_hashes(words)
    before = np.r_[np.uint64(0), hashes[:-1]] if len(hashes) else hashes
    starts = words.first[:-1]
    before[starts[starts < len(hashes)]] = 0
    return words, before, hashes


def _pair_counts(labelled: DataFrame) -> DataFrame:
    def count(batches):
        for part in chunks(batches):
            words, before, hashes = _word_pairs(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[words.texts()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(before.view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(toxic.astype(np.int32))],
                ["before", "word", "toxic"])

    return labelled.mapInArrow(count, "before long, word long, toxic int").groupBy("before", "word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))


def shared_shares(texts: DataFrame, known: np.ndarray) -> np.ndarray:
    """The share of each word of ``known`` (sorted hashes) in all different word pairs of ``texts``.

    Every text counts. A task sends one small sketch per known word, and one
    for all other words together, however much text it has read.
    """
    def pairs(batches):
        for part in chunks(batches):
            _, before, word = _word_pairs(part.column("text"))
            pair, first = np.unique(pair_hashes(before, word), return_index=True)
            place = _lookup(known, np.arange(len(known)), word[first], -1)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), pa.array(pair.view(np.int64))],
                                             ["place", "pair"])

    counts = (texts.select("text").mapInArrow(pairs, "place long, pair long").groupBy("place")
              .agg(F.approx_count_distinct("pair", SHARED_ERROR).alias("n")).toArrow())
    place, n = counts["place"].to_numpy(), counts["n"].to_numpy()
    shares = np.zeros(len(known))
    shares[place[place >= 0]] = n[place >= 0] / max(n.sum(), 1)
    return shares


def learn(docs: DataFrame, labels: DataFrame, labelled_texts: int = LABELLED_TEXTS, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic") -> Model:
    """Fit the two models and the score's scale on ``docs`` that ``labels`` marks with 0 or 1.

    At most ``labelled_texts`` labels are used, chosen by a hash of the id, so
    the model's size is bounded and it can be sent to every task; the shared
    counts come from all of ``docs``. Null labels and texts are left out, and
    an id with both labels counts as toxic. Which differences and pairs count is
    chosen on those of the labelled texts that the counts don't come from. With
    one class only, all texts get the same score.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).dropna()
              .groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(labelled_texts)
              .checkpoint())
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    rows = texts.join(F.broadcast(chosen), "id").withColumn(
        "scale", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(CALIBRATION_SHARE)) == 0)
    model = _fit(_pair_counts(rows.where("not scale").select("text", "toxic")).checkpoint(), texts)

    settings = [(odds, pairs) for odds in LEAST_ODDS for pairs in LEAST_PAIRS]
    names = [f"odds{at}" for at in range(len(settings))]

    def measure(batches):
        models = [model.without(*setting) for setting in settings]
        for part in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(odds_per_word(part.column("text"), m)) for m in models], part.column("toxic")], [*names, "toxic"])

    shape = ", ".join(f"{name} double" for name in names) + ", toxic int"
    sample = rows.where("scale").select("text", "toxic").mapInArrow(measure, shape).toArrow()
    toxic = sample["toxic"].to_numpy()
    scales = [_logistic(sample[name].to_numpy(), toxic) for name in names]
    losses = [_loss(sample[name].to_numpy(), toxic, *scale) for name, scale in zip(names, scales)]
    best = int(np.argmin(losses))
    slope, offset = scales[best]
    return model.without(*settings[best])._replace(slope=slope, offset=offset)


def _smoothed_odds(toxic: np.ndarray, ordinary: np.ndarray, expected: np.ndarray | float,
                   weight: np.ndarray | float = SHARED_COUNT) -> np.ndarray:
    """Odds that something seen so often in each class is a toxic text's.

    ``expected`` is the share of toxic texts that the backoff predicts; it
    counts like ``weight`` more sightings, each class's own are discounted.
    """
    return ((np.maximum(toxic - DISCOUNT, 0) + weight * expected)
            / (np.maximum(ordinary - DISCOUNT, 0) + weight * (1 - expected)))


def _fit(counts: DataFrame, texts: DataFrame) -> Model:
    """The models' differences from the counts of word pairs by class, and all texts.

    Words are counted by how many different words they follow, as Kneser and
    Ney do, so one phrase that a text repeats counts once. What the discount
    takes from the classes' words is given back by the words' shares in all
    texts. The models differ by P(word | before, toxic) / P(word | before,
    ordinary), which is the odds of the pair over the odds of its first word.
    """
    classes = ("toxic", "ordinary")
    follows = [F.count(F.when(F.col(c) > 0, 1)).alias(c) for c in classes]
    all_pairs = counts.agg(*follows).first()
    if not (all_pairs["toxic"] and all_pairs["ordinary"]):
        nothing = np.zeros(0)
        return Model(nothing.astype(np.uint64), nothing, nothing.astype(np.uint64), nothing, nothing)
    share = all_pairs["toxic"] / (all_pairs["toxic"] + all_pairs["ordinary"])
    words = counts.groupBy("word").agg(*follows, F.count("*").alias("shared")).where("shared > 1").toArrow()
    hashes = words["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    weight = SHARED_COUNT + DISCOUNT * len(hashes) * shared_shares(texts, hashes)
    word_ratio = _smoothed_odds(*(words[c].to_numpy()[order] for c in classes), share, weight) * (1 - share) / share

    totals = counts.groupBy("before").agg(*[F.sum(c).alias(f"before_{c}") for c in classes])
    pairs = counts.where(F.col("toxic") + F.col("ordinary") >= LEAST_PAIRS[0]).join(totals, "before").toArrow()
    before, word = (pairs[c].to_numpy().view(np.uint64) for c in ("before", "word"))
    context = _smoothed_odds(*(pairs[f"before_{c}"].to_numpy() for c in classes), share)
    backoff = context * _lookup(hashes, word_ratio, word, 1.0)
    pair_ratio = _smoothed_odds(*(pairs[c].to_numpy() for c in classes), backoff / (1 + backoff)) / context
    keys = pair_hashes(before, word)
    by_key = np.argsort(keys)
    counts_of_pairs = pairs["toxic"].to_numpy() + pairs["ordinary"].to_numpy()
    return Model(hashes, np.log(word_ratio), keys[by_key], np.log(pair_ratio)[by_key], counts_of_pairs[by_key])


def _loss(odds: np.ndarray, toxic: np.ndarray, slope: float, offset: float) -> float:
    """The mean surprise at the labels, given the scores."""
    return float(np.logaddexp(0, (1 - 2 * toxic) * (slope * odds + offset)).mean()) if len(odds) else 0.0


def _logistic(odds: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the chance of label 1, by Newton's method with a slight pull to zero."""
    if not len(odds) or toxic.min() == toxic.max():
        return 0.0, 6.0 if len(odds) and toxic[0] else -6.0
    spread = odds.std() or 1.0
    inputs = np.stack([odds / spread, np.ones(len(odds))], 1)
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slant = inputs.T @ (chance - toxic) + 0.01 * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.01 * np.eye(2)
        weights -= np.linalg.solve(bend, slant)
    return float(weights[0] / spread), float(weights[1])


def score_toxicity(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id and score, from 0 to 1, higher for likelier toxic texts.

    A null or empty text gets the score of a text that speaks for neither
    class. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def score(batches):
        for part in chunks(batches):
            value = model.slope * odds_per_word(part.column("text"), model) + model.offset
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(value, -500, 500))))],
                                             [id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        score, f"`{id_column}` {kind}, score double")
