"""Score texts with a log-bilinear language model trained by noise-contrastive
estimation.

The frequent words have vectors of their own; the others share ENDINGS classes by
their last letters. The network predicts the next token from the vectors of the
two before it; within a shared class a word has its add-one share of the counts.
Every training text takes part: each task trains on its own texts, and Spark
averages the tasks' vectors after every round, so that words, contexts and
training steps all grow with the corpus. Since the two context tokens add up in
the exponent, one product of two matrices gives the normaliser of every possible
pair, and each token's log-probability is normalised exactly.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotmix.llm.corpus import per_process, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

END, START = 0, 1      # classes of the text's end and of what precedes a text
ENDINGS = 64           # classes of all words without a vector, by a hash of their last two bytes
OWN_WORDS = 1_470      # most words with a vector: a worker holds three tables of their number squared, 28 MB
OWN_COUNT = 20         # how often a word must stand in the training texts to get one
FREQUENT = 100_000     # words whose counts are sent to every task; the rest are joined
DIMENSIONS, NOISE = 16, 256  # noise words are drawn anew for each batch of tokens
LEAST_STEPS = 150      # a task with fewer batches than this in a round goes over them again
LOG_10 = float(np.log(10))
ROUNDS = 3             # each round trains on its own part of the texts, then averages


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def ending_class(word: bytes) -> int:
    return 2 + zlib.crc32(word[-2:]) % ENDINGS


class Classes(dict):
    """Word -> class; words of their own class are given."""

    def __init__(self, top: list[bytes], keep: int = 200_000):
        super().__init__({word: 2 + ENDINGS + i for i, word in enumerate(top)})
        self.room = keep

    def __missing__(self, word: bytes) -> int:
        found = ending_class(word)
        if self.room:
            self.room -= 1
            self[word] = found
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        """START, START, the words' classes, END."""
        out = np.empty(len(words) + 3, np.int64)
        out[:2], out[-1] = START, END
        out[2:-1] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return out


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over the column ``text``, summed per task before the shuffle."""
    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found.update(words_of(text))
            if len(found) > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()),
                                                  pa.array(found.values(), pa.int64())], ["word", "n"])
                found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(list(found.keys()), pa.binary()),
                                          pa.array(list(found.values()), pa.int64())], ["word", "n"])
    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def started(unigram: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """An untrained model: small vectors, and biases that give the unigram shares."""
    rng = np.random.default_rng(seed)
    tables = {name: rng.normal(0, 0.1, (len(unigram), DIMENSIONS)) for name in ("near", "far", "target")}
    return {k: v.astype(np.float32) for k, v in {**tables, "bias": np.log(unigram)[:, None]}.items()}


def _row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` and the sum of ``values`` in each."""
    order = np.argsort(rows.astype(np.int16), kind="stable")  # there are few rows, and short numbers sort fastest
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return rows[first], np.add.reduceat(values[order], first)


class Trainer:
    """Noise-contrastive estimation: each token must be told from NOISE classes
    drawn from the unigram distribution."""

    def __init__(self, model: dict[str, np.ndarray], unigram: np.ndarray, rate: float, seed: int = 5):
        self.p = {name: table.copy() for name, table in model.items()}
        self.speed = {name: np.full_like(table, 1e-4) for name, table in model.items()}
        self.log_noise = np.log(unigram * NOISE).astype(np.float32)
        self.steps, self.rate, self.rng = np.cumsum(unigram), np.float32(rate), np.random.default_rng(seed)

    def _move(self, rows: np.ndarray, gradient: np.ndarray, *names: str) -> None:
        """Move ``rows`` of the tables ``names``, whose gradients stand side by side."""
        rows, sums = _row_sums(rows, gradient)
        for name, own in zip(names, (sums[:, :DIMENSIONS], sums[:, DIMENSIONS:])):
            speed = self.speed[name][rows] + own * own
            self.speed[name][rows] = speed
            self.p[name][rows] -= self.rate * own / np.sqrt(speed)

    def learn(self, a: np.ndarray, b: np.ndarray, k: np.ndarray) -> None:
        """One step on tokens ``k`` after the pairs ``a, b``."""
        p = self.p
        noise = np.searchsorted(self.steps, self.rng.random(NOISE) * self.steps[-1]).clip(max=len(self.steps) - 1)
        context, own, drawn = p["far"][a] + p["near"][b], p["target"][k], p["target"][noise]
        right = (context * own).sum(1) + p["bias"][k, 0] - self.log_noise[k]
        right = -1 / (1 + np.exp(right.clip(-30, 30))) / len(k)
        # Each token against each noise word is most of a step's work. With a column for
        # the bias, 1 / (1 + exp(-x)) = (1 + tanh(x / 2)) / 2 leaves one pass over that table.
        context, half = np.insert(context, DIMENSIONS, 1, axis=1), np.float32(0.5 / len(k))
        drawn = np.concatenate([drawn, p["bias"][noise] - self.log_noise[noise, None]], axis=1)
        wrong = context @ (drawn.T / 2)
        np.tanh(wrong, out=wrong)
        d_context = right[:, None] * own + half * (wrong @ drawn + drawn.sum(0))[:, :-1]
        d_seen = np.concatenate([right[:, None] * context, half * (wrong.T @ context + context.sum(0))])
        self._move(np.concatenate([k, noise]), d_seen, "target", "bias")
        self._move(a, d_context, "far")
        self._move(b, d_context, "near")

    def learn_all(self, a: np.ndarray, b: np.ndarray, k: np.ndarray, batch: int) -> int:
        """Steps on all tokens in random order, ``batch`` at a time; their number."""
        order = self.rng.permutation(len(k))
        for at in range(0, len(k), batch):
            part = order[at:at + batch]
            self.learn(a[part], b[part], k[part])
        return -(-len(k) // batch)


def train(texts: DataFrame, top: list[bytes], unigram: np.ndarray, batch: int = 1_024) -> dict[str, np.ndarray]:
    """The model after ROUNDS rounds over the columns ``round, text``. A round's
    tasks start from the same vectors; what they learned is averaged by tokens,
    within Spark, so only one model reaches the driver."""
    model = started(unigram)
    for number in range(ROUNDS):
        def learn(batches, model=model, rate=0.1 / (1 + number)):
            classes, trainer, tokens, steps, few = Classes(top), Trainer(model, unigram, rate), 0, 0, []
            for some in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
                codes = [classes.of(words_of(text)) for text in some.column("text").to_pylist()]
                a, b, k = (np.concatenate([c[i:len(c) - 2 + i] for c in codes]) for i in range(3))
                steps += trainer.learn_all(a, b, k, batch)
                few = [*few, (a, b, k)] if steps < LEAST_STEPS else []
                tokens += len(k)
            while few and steps < LEAST_STEPS:
                steps += sum(trainer.learn_all(*tokens_of, batch) for tokens_of in few)
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(model)), pa.array([trainer.p[name].ravel() for name in model], pa.list_(pa.float64())),
                     pa.array([float(tokens)] * len(model))], ["name", "vector", "tokens"])

        learned = texts.filter(F.col("round") == number).select("text") \
            .mapInArrow(learn, "name string, vector array<double>, tokens double").groupBy("name") \
            .agg(vector_to_array(Summarizer.mean(array_to_vector("vector"), F.col("tokens"))).alias("vector")).toArrow()
        for name, vector in zip(learned["name"].to_pylist(), learned["vector"]):
            model = {**model, name: vector.values.to_numpy().astype(np.float32).reshape(model[name].shape)}
    return model


def prediction_tables(model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``far, near, total`` with log P(k | a, b) = far[a, k] + near[b, k] - total[a, b]."""
    far = model["far"] @ model["target"].T
    near = model["near"] @ model["target"].T + model["bias"][:, 0]
    near[:, START] = -np.inf  # nothing predicts the start
    far -= far.max(1, keepdims=True)
    near -= near.max(1, keepdims=True)
    return far, near, np.log(np.exp(far) @ np.exp(near).T + np.float32(1e-37))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, held_out, n_tokens, n_known,
    train_tokens, base_score, score``.

    The model learns from the rows where ``training`` holds. Texts are
    lower-cased (A-Z), a null text is empty, and every text ends with one end
    token. ``base_score`` is the add-one unigram log10 probability, ``score``
    the model's. A class has one unseen word. Without training rows counts
    are 0 and every class sequence is scored by the untrained network.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    learning = rows.filter("training").select(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)).alias("round"), "text")
    counts = staged(count_words(learning.select("text")), "word-counts")
    most = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = list(zip(most["word"].to_pylist(), most["n"].to_pylist()))
    top = [word for word, n in frequent[:OWN_WORDS] if n >= OWN_COUNT]
    own = len(top)

    # Tokens, distinct words and their sums; the end token is one more word.
    ends = learning.count()
    ending = F.crc32(F.expr("substring(word, greatest(length(word) - 1, 1), 2)")) % ENDINGS
    per_class = counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    train_tokens = ends + sum(r.n for r in per_class)
    distinct = (ends > 0) + sum(r.words for r in per_class)
    size, unigram = np.ones(2 + ENDINGS + own), np.full(2 + ENDINGS + own, 0.5)
    for r in per_class:  # the add-one size of each shared class
        size[2 + r.ending], unigram[2 + r.ending] = r.n + r.words + 1, r.n + 0.5
    for i, (word, n) in enumerate(frequent[:own]):
        size[ending_class(word)] -= n + 1
        unigram[ending_class(word)] -= n
        unigram[2 + ENDINGS + i] = n
    unigram[END] += ends
    model = train(learning, top, unigram / unigram.sum())
    log_size = np.log10(size)
    unit, end_score = float(np.log10(train_tokens + distinct + 1)), float(np.log10(ends + 1))

    model_id = zlib.crc32(b"".join(table.tobytes() for table in model.values()))

    def score(batches):
        far, near, total = per_process(f"language model {model_id}", "tables", lambda: prediction_tables(model))
        logs = np.log10(np.array([n for _, n in frequent] + [0], float) + 1)
        spots = {word: i for i, (word, _) in enumerate(frequent)}
        # The classes of the frequent words; the last place is that of all others.
        class_at = np.array([2 + ENDINGS + i if i < own else ending_class(word) for i, (word, _) in enumerate(frequent)] + [0])
        # Few texts at a time: their rare words are held as Python objects.
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            out, rare = [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                spot = np.fromiter(map(spots.get, words, repeat(-1)), np.int64, len(words))
                missing = np.flatnonzero(spot < 0)
                c = np.concatenate([[START, START], class_at[spot], [END]])
                c[missing + 2] = [ending_class(words[i]) for i in missing.tolist()]
                shared = spot >= own
                a, b, k = c[:-2], c[1:-1], c[2:]
                value = (far[a, k] + near[b, k] - total[a, b]).sum(dtype=float) / LOG_10 - log_size[k].sum()
                found = Counter(words[i] for i in missing.tolist())
                rare.append([{"word": w, "times": n} for w, n in found.items()])
                out.append((len(words) + 1, len(words) - len(missing) + (ends > 0), logs[spot].sum(),
                            value + logs[spot[shared]].sum()))
            n, seen, base, value = map(np.array, zip(*out))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("training"), pa.array(n, pa.int64()), pa.array(seen, pa.int64()),
                pa.array(base, pa.float64()), pa.array(value, pa.float64()),
                pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))],
                ["id", "training", "n_tokens", "frequent", "base", "value", "rare"])

    id_type = rows.schema["id"].dataType.simpleString()
    scored = staged(rows.mapInArrow(score, f"id {id_type}, training boolean, n_tokens long, frequent long, base double, "
                                           "value double, rare array<struct<word: binary, times: long>>")
                    .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    # Only words outside the frequent ones travel; both their scores gain log10(count + 1).
    rare = scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
    gained = rare.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.drop("rare").join(gained, "row", "left").select(
        "id", (~F.col("training")).alias("held_out"), "n_tokens",
        (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + gain + end_score - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("value") + gain).alias("score"))
