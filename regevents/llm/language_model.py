"""Log-likelihood of whole documents by a small gated recurrent network.

The network reads a document word by word and gives each next word a probability in two
steps: its class, then the word within the class. Rare words share one place in the
vocabulary; their part is told apart by corpus counts, so all words have a proper probability.
It is trained in numpy, by backpropagation through windows of ``WINDOW`` words, and its state
passes from one window to the next. All training rows take part, each in the task that reads it:
in every round the tasks go on from shared weights, and the mean of theirs is shared next.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regevents.llm.staging import BLANKS, documents, staged

END = ""
#: Classes of equal size make up the network's vocabulary; place 0 is for all rarer words.
CLASSES, MEMBERS, HIDDEN = 40, 40, 24
#: Words whose counts every worker holds; the others' counts are joined.
COMMON = 50_000
WINDOW, EPOCHS, RATE = 16, 1, 0.01
#: Texts are learned in so many streams at least and at most; a block gives some 400 updates before it takes more.
STREAMS, MOST_STREAMS, UPDATES = 8, 1024, 400
#: Documents that are scored side by side, and the words of each that are read at once.
ABREAST, SPAN = 512, 32


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def softmax(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each row of ``x``, and the logarithm of that in column ``at``."""
    x -= x.max(axis=1, keepdims=True)
    chosen = x[np.arange(len(x)), at]
    np.exp(x, out=x)
    total = x.sum(axis=1)
    x /= total[:, None]
    return x, chosen - np.log(total)


class RecurrentModel:
    """Gated recurrent units with a class-factored softmax over CLASSES * MEMBERS words."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.p = {"x": small(CLASSES * MEMBERS, 3 * HIDDEN), "u": small(HIDDEN, 3 * HIDDEN),
                  "c": small(HIDDEN, CLASSES), "cb": small(CLASSES), "w": small(CLASSES, MEMBERS, HIDDEN), "wb": small(CLASSES, MEMBERS)}

    def step(self, h: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading ``word``, and what the way back needs."""
        x, u = self.p["x"][word], h @ self.p["u"]
        z = sigmoid(x[:, :HIDDEN] + u[:, :HIDDEN])
        r = sigmoid(x[:, HIDDEN:2 * HIDDEN] + u[:, HIDDEN:2 * HIDDEN])
        n = np.tanh(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
        return (1 - z) * n + z * h, (h, word, z, r, n, u[:, 2 * HIDDEN:])

    def outputs(self, h: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """The order of the rows by class, and in this order each word's log-probability.

        Rows of one class go through its weights together. The last value is what training needs: sorted
        states, classes, members, slices by class, and the probabilities of classes and members.
        """
        order = np.argsort((word // MEMBERS).astype(np.int16), kind="stable")
        h, (group, member) = h[order], np.divmod(word[order], MEMBERS)
        cuts = np.searchsorted(group, np.arange(CLASSES + 1))
        parts = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        inside = np.empty((len(word), MEMBERS), h.dtype)
        for k, part in parts:
            np.add(h[part] @ self.p["w"][k].T, self.p["wb"][k], out=inside[part])
        of_class, class_log = softmax(h @ self.p["c"] + self.p["cb"], group)
        inside, member_log = softmax(inside, member)
        return order, class_log + member_log, (h, group, member, parts, of_class, inside)

    def gradients(self, h: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray], float]:
        """Last state, gradients and loss of one window; ``words`` has a row for each stream."""
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        steps, states, streams = [], [], len(words)
        for t in range(words.shape[1] - 1):
            h, kept = self.step(h, words[:, t])
            steps.append(kept)
            states.append(h)
        # What the states predict does not change them, so all outputs of a window are one batch.
        order, found, (by_class, group, member, parts, dc, dw) = self.outputs(np.concatenate(states), words[:, 1:].T.ravel())
        rows = np.arange(len(order))
        dc[rows, group] -= 1
        dw[rows, member] -= 1
        g["c"], g["cb"], back = by_class.T @ dc, dc.sum(axis=0), dc @ self.p["c"].T
        for k, part in parts:
            g["w"][k], g["wb"][k] = dw[part].T @ by_class[part], dw[part].sum(axis=0)
            back[part] += dw[part] @ self.p["w"][k]
        out = np.empty_like(back)
        out[order] = back
        dh, dx = np.zeros_like(h), []
        for t in range(len(steps) - 1, -1, -1):
            before, word, z, r, n, un = steps[t]
            dh = dh + out[t * streams:(t + 1) * streams]
            dn = dh * (1 - z) * (1 - n * n)
            dz, dr = dh * (before - n) * z * (1 - z), dn * un * r * (1 - r)
            dx.append(np.concatenate([dz, dr, dn], axis=1))
            du = np.concatenate([dz, dr, dn * r], axis=1)
            g["u"] += before.T @ du
            dh = dh * z + du @ self.p["u"].T
        read = words[:, -2::-1].T.ravel()
        order = np.argsort(read.astype(np.int16), kind="stable")
        known, first = np.unique(read[order], return_index=True)
        g["x"][known] = np.add.reduceat(np.concatenate(dx)[order], first)
        return h, g, -float(found.sum())

    def train(self, blocks: Iterator[np.ndarray]) -> int:
        """Adam over blocks of whole texts, each block in parallel streams. Returns the number of words.

        A stream ends with the first word of the next one. The last goes on from the block's
        beginning, whose first word so follows an end, like that of any text.
        """
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square, turn, total = {k: np.zeros_like(v) for k, v in self.p.items()}, 0, 0
        for words in blocks:
            total += len(words)
            rows = min(len(words), max(STREAMS, min(MOST_STREAMS, len(words) // (WINDOW * UPDATES))))
            length = -(-len(words) // max(1, rows))
            streams = words[(np.arange(rows)[:, None] * length + np.arange(length + 1)) % max(1, len(words))]
            h = np.zeros((rows, HIDDEN), np.float32)
            for start in range(0, length, WINDOW):
                h, g, _ = self.gradients(h, streams[:, start:start + WINDOW + 1])
                turn += 1
                for k, v in g.items():
                    v = np.clip(v / rows, -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * v
                    square[k] = 0.99 * square[k] + 0.01 * v * v
                    self.p[k] -= RATE * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-6)
        return total

    def score(self, texts: list[np.ndarray], start: int) -> np.ndarray:
        """Natural log-likelihood of each whole text; ``start`` is read before its first word.

        Texts are read side by side, a window at a time. The states go on to the next window, and a
        long text takes no more room than its own words.
        """
        order = np.argsort([-len(text) for text in texts], kind="stable")
        total = np.zeros(len(texts))
        for at in range(0, len(texts), ABREAST):
            chosen = order[at:at + ABREAST]
            sizes = np.array([len(texts[i]) for i in chosen])
            h, last = np.zeros((len(chosen), HIDDEN), np.float32), np.full(len(chosen), start)
            for begin in range(0, sizes.max(), SPAN):
                states, words, owners = [], [], []
                for t in range(begin, min(begin + SPAN, sizes.max())):
                    n = int(np.searchsorted(-sizes, -t, side="left"))  # texts that still have a word
                    h, _ = self.step(h[:n], last[:n])
                    last = np.fromiter((texts[i][t] for i in chosen[:n]), np.int64, n)
                    states.append(h)
                    words.append(last)
                    owners.append(chosen[:n])
                by_class, found, _ = self.outputs(np.concatenate(states), np.concatenate(words))
                total += np.bincount(np.concatenate(owners)[by_class], found, len(texts))
        return total


def plain(text: str | None) -> str:
    return (text or "").translate(LOWER)


LOWER = {**{ord(blank): " " for blank in BLANKS}, **{c: c + 32 for c in range(ord("A"), ord("Z") + 1)}}


def words_of(text: str | None) -> list[str]:
    return [*filter(None, plain(text).split(" ")), END]


def trained(texts: DataFrame, places: dict[str, int]) -> RecurrentModel:
    """The network after EPOCHS rounds over all rows of the single column ``texts``.

    Each task's weights count by its number of words. They are summed in a tree, so the driver
    gets few of them.
    """
    model = RecurrentModel()
    for _ in range(EPOCHS):
        sent = texts.sparkSession.sparkContext.broadcast((model, places))

        def learn(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            shared, places = sent.value
            own = RecurrentModel()
            own.p = {k: v.copy() for k, v in shared.p.items()}
            n = own.train(np.fromiter((places.get(word, 0) for text in batch.iloc[:, 0] for word in words_of(text)), np.int64)
                          for batch in batches)
            if n:
                yield pd.DataFrame({"n": [n], "weights": [np.concatenate([v.ravel() for v in own.p.values()]).tobytes()]})

        add = lambda one, other: (one[0] + other[0], one[1] + other[1])
        n, total = (texts.mapInPandas(learn, "n long, weights binary").rdd
                    .map(lambda row: (row.n, row.n * np.frombuffer(row.weights, np.float32).astype(np.float64)))
                    .treeAggregate((0, 0.0), add, add))
        if n:
            ends = np.cumsum([v.size for v in model.p.values()])[:-1]
            model = RecurrentModel()
            model.p = {k: part.reshape(v.shape).astype(np.float32)
                       for (k, v), part in zip(model.p.items(), np.split(total / n, ends))}
    return model


def score_documents(docs: DataFrame, train: str = "not held_out", text_col: str = "text") -> DataFrame:
    """Add ``n_tokens, n_known, train_tokens, base_score, score`` to the other columns of ``docs``.

    ``train`` chooses the rows to learn from. NULL is an empty text, which has its end alone. Without any training
    row, all words are unknown.
    """
    spark = docs.sparkSession
    flat = F.translate(F.coalesce(f"`{text_col}`", F.lit("")), BLANKS + "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " " * 6 + "abcdefghijklmnopqrstuvwxyz")
    words = F.concat(F.filter(F.split(flat, " "), lambda w: w != ""), F.array(F.lit(END)))
    learned = docs.where(train)
    counts = staged(learned.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("c")), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    common = {r.word: r.c for r in counts.orderBy(F.desc("c"), "word").limit(COMMON).collect()}

    places: dict[str, int] = defaultdict(int)
    for word in [END, *[w for w in common if w != END]][:CLASSES * MEMBERS - 1] if n else []:
        places[word] = len(places) + 1
    places = dict(places)
    model = trained(learned.select(F.col(f"`{text_col}`").alias("text")), places)

    rare_n = n - sum(common.get(word, 0) for word in places)
    rare_total = float(np.log10(rare_n + 0.1 * (v - len(set(places) & set(common)) + 1)))
    total = float(np.log10(n + 0.1 * (v + 1)))
    sent = spark.sparkContext.broadcast((model, places, {w: float(np.log10(c + 0.1)) for w, c in common.items()}))

    @F.pandas_udf("n_tokens long, near double, common_sum double, rare_sum double, n_rare long, others array<string>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, places, logs = sent.value
        for texts in batches:
            coded, out = [], []
            for text in texts:
                tokens = words_of(text)
                at = np.fromiter((places.get(word, 0) for word in tokens), np.int64, len(tokens))
                coded.append(at)
                rare = [tokens[i] for i in np.flatnonzero(at == 0)]
                others = [word for word in rare if word not in logs]
                out.append((len(tokens), sum(logs.get(word, 0.0) for word in tokens),
                            sum(logs.get(word, 0.0) for word in rare), len(rare), others))
            near = model.score(coded, places.get(END, 0)) / np.log(10)
            n_tokens, common_sum, rare_sum, n_rare, others = zip(*out) if out else ((),) * 5
            yield pd.DataFrame({"n_tokens": n_tokens, "near": near, "common_sum": common_sum, "rare_sum": rare_sum,
                                "n_rare": n_rare, "others": others})

    keep = [c for c in docs.columns if c != text_col]
    seen = staged(docs.select(F.struct(*[f"`{c}`" for c in keep]).alias("doc"), read(F.col(f"`{text_col}`")).alias("r"))
                  .select("doc", "r.*").withColumn("row", F.monotonically_increasing_id()), "read")
    other = seen.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    joined = other.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 0.1)).alias("other_sum"),
        F.sum(F.when(F.col("c").isNull(), F.col("times")).otherwise(0)).alias("unknown"))
    zero = lambda column: F.coalesce(column, F.lit(0))
    return seen.join(joined, "row", "left").select(
        "doc.*", "n_tokens", (F.col("n_tokens") - zero("unknown")).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("common_sum") + zero("other_sum") - F.col("n_tokens") * total).alias("base_score"),
        (F.col("near") + F.col("rare_sum") + zero("other_sum") - F.col("n_rare") * rare_total).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, learned from nine tenths of them."""
    docs = documents(spark, folder).select(
        "doc_id", "text", (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0).alias("held_out"))
    return score_documents(docs)
