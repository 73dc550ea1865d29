"""A two-tower network whose parameters are learnt by Spark tasks, epoch by epoch.

One tower turns a browser's features into a short vector, the other an
item's; the click probability is the sigmoid of their product. In each epoch
every task starts from the same parameters and learns from its own share of
the pairs in small steps. Spark averages the tasks' parameters, weighted by
rows. Averaging many tasks shortens the way that an epoch covers, so the next
epoch starts further on in the direction of the last ones (block momentum, for
which see :func:`advance`). The pass that trains an epoch also measures the
parameters that it started from.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import ship_package

BATCH_ROWS = 64
MOST_MOMENTUM = 0.9
LONG_STEP = 0.003
SUMS = ["train_rows", "train_loss", "train_right", "val_rows", "val_loss", "val_right"]


@dataclass(frozen=True)
class Settings:
    """Sizes of the towers' result and hidden layers, and how they are trained."""

    width: int = 32
    user_layer: int = 64
    item_layer: int = 128
    dropout: float = 0.2
    l2: float = 0.01
    learning_rate: float = 0.003


class Towers:
    """The network's shape; parameters are passed as one flat vector."""

    def __init__(self, user_width: int, item_width: int, settings: Settings):
        self.user_width, self.item_width, self.settings = user_width, item_width, settings
        s = settings
        self.shapes = [(user_width, s.user_layer), (s.user_layer,), (s.user_layer, s.width), (s.width,),
                       (item_width, s.item_layer), (s.item_layer,), (s.item_layer, s.width), (s.width,), (1,)]

    def describe(self) -> dict:
        return {"user_width": self.user_width, "item_width": self.item_width, **asdict(self.settings)}

    def initial(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        return np.concatenate([(rng.normal(size=shape) * math.sqrt(1 / max(shape[0], 1)) if len(shape) == 2 else np.zeros(shape)).ravel()
                               for shape in self.shapes])

    def _views(self, flat: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([math.prod(shape) for shape in self.shapes])
        return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), self.shapes)]

    def side(self, flat: np.ndarray, x: np.ndarray, item: bool) -> np.ndarray:
        """The vectors of browsers or of items."""
        w1, b1, w2, b2 = self._views(flat)[4 * item:4 * item + 4]
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2

    def logits(self, flat: np.ndarray, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        return (self.side(flat, users, False) * self.side(flat, items, True)).sum(axis=1) + flat[-1]

    def gradient(self, flat: np.ndarray, sides: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Slope of the mean cross-entropy, with dropout in the hidden layers."""
        parts, keep, hidden, out = self._views(flat), 1 - self.settings.dropout, [], []
        for i, x in enumerate(sides):
            w1, b1, w2, b2 = parts[4 * i:4 * i + 4]
            h = x @ w1 + b1
            h *= (h > 0) * (rng.random(h.shape) < keep) / keep
            hidden.append(h)
            out.append(h @ w2 + b2)
        slope = (probabilities((out[0] * out[1]).sum(axis=1) + flat[-1]) - labels)[:, None] / len(labels)
        result = []
        for i, x in enumerate(sides):
            back = slope * out[1 - i]
            below = (back @ parts[4 * i + 2].T) * (hidden[i] > 0) / keep
            result += [x.T @ below, below.sum(axis=0), hidden[i].T @ back, back.sum(axis=0)]
        return np.concatenate([g.ravel() for g in result] + [slope.sum(axis=0)])


def probabilities(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def packed(column: pa.Array) -> pa.Array:
    """Equally long arrays of numbers as the bytes of 32-bit floats, which tasks read without converting each number."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    ends = np.arange(len(column) + 1) * (values.nbytes // max(len(column), 1))
    return pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(values)]).cast(pa.binary())


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows that :func:`packed` made."""
    if not width or not len(column):
        return np.zeros((len(column), width), np.float32)
    begin, end = column.offset * width, (column.offset + len(column)) * width
    return np.frombuffer(column.buffers()[2], np.float32, end)[begin:].reshape(len(column), width)


def prepare(pairs: DataFrame, rows_per_task: int = 4_000, most_tasks: int = 24, seed: int = 42) -> DataFrame:
    """Deal labelled pairs (user, item, label, held) to tasks in a random order that stays the same for all epochs.

    Tasks read their pairs as a stream. More pairs than ``most_tasks`` shares
    hold make the shares longer, so that an epoch gets further.
    """
    tasks = max(1, min(most_tasks, math.ceil(pairs.count() / rows_per_task)))
    ship_package(pairs.sparkSession)

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], packed(batch.column("user")), packed(batch.column("item"))], batch.schema.names)

    dealt = pairs.select(F.xxhash64(F.lit(seed), "user", "item", "label").alias("_order"), F.col("label").cast("float").alias("label"),
                         F.col("held").cast("float").alias("held"), "user", "item")
    dealt = dealt.mapInArrow(pack, "_order long, label float, held float, user binary, item binary")
    return dealt.repartition(tasks, "_order").sortWithinPartitions("_order").drop("_order").checkpoint()


def step_size(learning_rate: float, tasks: int) -> float:
    """How far the tasks of an epoch step at a learning rate meant for one task.

    The average of many tasks has less noise, as with larger batches, so short
    steps can grow with the square root of the tasks. Steps of ``LONG_STEP``
    and more stay as they are.
    """
    return max(learning_rate, min(learning_rate * math.sqrt(tasks), LONG_STEP))


def run_epoch(data: DataFrame, towers: Towers, start: np.ndarray, epoch: int, seed: int = 42) -> tuple[np.ndarray, dict]:
    """Parameters after one more pass over the pairs, and the loss and accuracy of those before it.

    Held pairs are measured only.
    """
    ship_package(data.sparkSession)
    sent, decay = data.sparkSession.sparkContext.broadcast(start), towers.settings.l2
    rate = step_size(towers.settings.learning_rate, data.rdd.getNumPartitions())

    def learn(batches):
        start = sent.value.astype(np.float32)
        flat, mean, square, step, sums = start.copy(), np.zeros_like(start), np.zeros_like(start), 0, np.zeros(6)
        rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
        for batch in batches:
            users, items = (matrix(batch.column(c), width) for c, width in (("user", towers.user_width), ("item", towers.item_width)))
            labels, held = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "held"))
            logits = towers.logits(start, users, items).astype(np.float64)
            loss, right = np.logaddexp(0, logits) - labels * logits, (logits > 0) == (labels > 0.5)
            for i, rows in enumerate((held == 0, held == 1)):
                sums[3 * i:3 * i + 3] += rows.sum(), loss[rows].sum(), right[rows].sum()
            known = np.flatnonzero(held == 0)
            for i in range(0, len(known), BATCH_ROWS):
                rows, step = known[i:i + BATCH_ROWS], step + 1
                slope = towers.gradient(flat, [users[rows], items[rows]], labels[rows], rng)
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                flat -= rate * (mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8) + decay * flat)
        yield pa.RecordBatch.from_pydict({"flat": [flat.astype(np.float64)], **{name: [value] for name, value in zip(SUMS, sums)}})

    found = data.mapInArrow(learn, "flat array<double>, " + ", ".join(f"{name} double" for name in SUMS)).agg(
        Summarizer.mean(array_to_vector("flat"), F.col("train_rows")).alias("flat"), *[F.sum(name).alias(name) for name in SUMS]).first()
    sent.destroy()
    measured = {f"{s}_{what}": found[f"{s}_{sum_}"] / found[f"{s}_rows"] if found[f"{s}_rows"] else None
                for s in ("train", "val") for what, sum_ in (("loss", "loss"), ("accuracy", "right"))}
    return found["flat"].toArray(), measured


def advance(flat: np.ndarray, average: np.ndarray, speed: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """The next epoch's start and speed, from this epoch's start and the average of its tasks.

    With one task the start is the task's result.
    """
    momentum = min(1 - 1 / tasks, MOST_MOMENTUM)
    speed = momentum * speed + average - flat
    return flat + speed, speed


def train_epochs(data: DataFrame, towers: Towers, epochs: int, seed: int = 42) -> np.ndarray:
    """Parameters after a known number of epochs."""
    flat, speed, tasks = towers.initial(seed), 0.0, data.rdd.getNumPartitions()
    for epoch in range(epochs):
        flat, speed = advance(flat, run_epoch(data, towers, flat, epoch, seed)[0], speed, tasks)
    return flat


def train(data: DataFrame, towers: Towers, patience: int = 5, seed: int = 42, start: np.ndarray | None = None) -> tuple[np.ndarray, list[dict]]:
    """Train until ``patience`` epochs in a row bring no lower loss on held pairs (without any: on all pairs).

    Returns the parameters of the best epoch, and each epoch's number, losses,
    accuracies and whether it is the best.
    """
    flat, epoch, history, best, kept = towers.initial(seed) if start is None else start, 0, [], math.inf, None
    speed, tasks = 0.0, data.rdd.getNumPartitions()
    while True:
        average, measured = run_epoch(data, towers, flat, epoch, seed)
        if epoch:
            history.append({"epoch": epoch, **measured, "best": False})
            judged = measured["train_loss"] if measured["val_loss"] is None else measured["val_loss"]
            if kept is None or judged < best:
                best, kept, number = judged, flat, epoch
            elif epoch - number >= patience:
                history[number - 1]["best"] = True
                return kept, history
        flat, speed = advance(flat, average, speed, tasks)
        epoch += 1
