"""Log-likelihood of whole documents under a recurrent language model.

Word counts cover all training documents. Words with at least a fixed share of
all tokens are few by definition and go to every task with their counts; the
counts of all others stay distributed, and documents' rare words are sent to
them. The network finds its starting weights on some training documents; then every
task trains it on its share of all of them, and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugmetrics.llm import exchange, recurrent
from plugmetrics.llm.arrays import SubstringHashes, lower, text_blocks, word_spans
from plugmetrics.llm.sampling import labelled_rows

#: A word is frequent if it makes up at least one in so many tokens.
FREQUENT = 1 << 17
#: Key of the token that ends every text.
END_KEY = np.uint64(recurrent.RARE_CLASSES - 1)
#: Symbols that a task holds before it trains on them, and parts in which weights are averaged.
LINE_SYMBOLS, WEIGHT_PARTS = 1 << 20, 64
SCORES = "row long, n_tokens long, n_known long, sent long, base double, score double"

#: Shape of a word by its last byte: five ASCII groups, digits, marks, other scripts.
_SHAPE = np.full(256, 7, np.uint64)
for _group, _letters in enumerate((b"e", b"aiou", b"nr", b"st", b"bcdfghjklmpqvwxyz", b"0123456789", b".,;:!?")):
    _SHAPE[list(_letters)] = _group


def word_keys(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every token of the texts, each closed by an end, and the texts' borders among them.

    The lowest bits tell the word's shape, which is its class if it is rare.
    """
    starts, ends, first = word_spans(data, borders)
    own = lower(data)
    wide = np.append(0, np.cumsum(own >= 128))
    shape = _SHAPE[own[ends - 1]] + np.uint64(8) * (wide[ends] > wide[starts])
    shape = np.minimum(shape, np.uint64(recurrent.RARE_CLASSES - 2))
    keys = SubstringHashes(own).between(starts, ends)
    keys = (keys & ~np.uint64(recurrent.RARE_CLASSES - 1)) | shape
    return np.insert(keys, first[1:], END_KEY), first + np.arange(len(first))


class Vocabulary:
    """Frequent words with their counts, and totals of all and of each rare class."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, tokens: int, words: int, by_shape: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order]
        self.tokens, self.words = tokens, words
        in_model = np.argsort(-self.counts, kind="stable")
        in_model = in_model[self.keys[in_model] != END_KEY][: recurrent.WORDS]
        self.symbols = (self.keys % np.uint64(recurrent.RARE_CLASSES)).astype(np.int64) + recurrent.WORDS
        self.symbols[in_model] = np.arange(len(in_model))
        self.symbols[self.keys == END_KEY] = recurrent.END
        # What frequent words of the model leave to each rare class: tokens and different words.
        shape = (self.keys % np.uint64(recurrent.RARE_CLASSES)).astype(np.int64)
        taken = self.symbols < recurrent.WORDS
        left = by_shape - np.stack([np.bincount(shape[taken], w, recurrent.RARE_CLASSES) for w in (self.counts[taken], None)])
        self.rare_total = np.log10(left[0] + 0.5 * (left[1] + 1))
        own = np.bincount(self.symbols, self.counts, recurrent.SYMBOLS)
        own[recurrent.WORDS : recurrent.END] = left[0]
        self.symbol_counts = own
        self.total = np.log10(tokens + 0.5 * (words + 1))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of every key and its place among frequent words, -1 for others."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        found = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        symbols = (keys % np.uint64(recurrent.RARE_CLASSES)).astype(np.int64) + recurrent.WORDS
        symbols[keys == END_KEY] = recurrent.END
        symbols[found] = self.symbols[at[found]]
        return symbols, np.where(found, at, -1)


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def count_words(documents: DataFrame, buckets: int) -> DataFrame:
    """Packed counts of every token of the documents, by bucket of the token's key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, _, data, borders in text_blocks(batch["text"]):
                held.append(np.unique(word_keys(data, borders)[0], return_counts=True))
                if sum(len(keys) for keys, _ in held) > 4_000_000:
                    yield sent(held)
                    held = []
        if held:
            yield sent(held)

    def sent(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = _totals(*map(np.concatenate, zip(*held, strict=True)))
        return exchange.deal(exchange.bucket_of(keys, buckets), keys, counts.astype(np.uint64))

    def add(table: pa.Table) -> pa.Table:
        keys, counts, _ = exchange.received(table)
        keys, counts = _totals(keys, counts.astype(np.float64))
        bucket = np.full(len(keys), table["bucket"][0].as_py(), np.uint32)
        return pa.Table.from_batches([exchange.deal(bucket, keys, counts.astype(np.uint64))])

    packed = documents.select("text").mapInArrow(count, exchange.PACKED)
    return packed.groupBy("bucket").applyInArrow(add, exchange.PACKED)


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    """Totals of packed counts, and the words that reach the frequent share."""
    shapes = recurrent.RARE_CLASSES

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, own, _ = exchange.received(pa.Table.from_batches([batch]))
            shape = (keys % np.uint64(shapes)).astype(np.int64)
            yield pa.record_batch(
                [pa.array(range(shapes)), pa.array(np.bincount(shape, own, shapes).astype(np.int64)), pa.array(np.bincount(shape, minlength=shapes))],
                names=["shape", "tokens", "words"],
            )

    by_shape = np.zeros((2, shapes))
    summed = counts.mapInArrow(summarize, "shape long, tokens long, words long").groupBy("shape").agg(F.sum("tokens"), F.sum("words"))
    for shape, tokens, words in summed.collect():
        by_shape[:, shape] = tokens, words
    least = by_shape[0].sum() / FREQUENT

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, own, _ = exchange.received(pa.Table.from_batches([batch]))
            yield pa.record_batch([pa.array(keys[own >= least].view(np.int64)), pa.array(own[own >= least].view(np.int64))], names=["key", "n"])

    rows = counts.mapInArrow(frequent, "key long, n long").toArrow()  # at most FREQUENT rows
    keys, own = rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    return Vocabulary(keys, own, int(by_shape[0].sum()), int(by_shape[1].sum()), by_shape)


def fit_network(documents: DataFrame, vocabulary: Vocabulary) -> dict:
    """Train the network on every token of the documents.

    Each task passes once over its own share, from the same starting weights. Their mean,
    weighted by tokens, is the result, so no task or driver holds more than its share.
    """
    start = starting_weights(documents, vocabulary)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = recurrent.Adam({name: value.copy() for name, value in start.items()})
        held: list[np.ndarray] = []
        learned = 0
        for batch in batches:
            for _, _, data, borders in text_blocks(batch["text"]):
                held.append(vocabulary.look_up(word_keys(data, borders)[0])[0])
                if sum(map(len, held)) >= LINE_SYMBOLS:
                    learned += recurrent.learn_once(steps, np.concatenate(held))
                    held = []
        if held:
            learned += recurrent.learn_once(steps, np.concatenate(held))
        if learned:
            weights = np.concatenate([value.ravel() for value in steps.model.values()])
            parts = [(part * np.float64(learned)).tobytes() for part in np.array_split(weights, WEIGHT_PARTS)]
            yield pa.record_batch([pa.array(range(WEIGHT_PARTS)), pa.array([learned] * WEIGHT_PARTS), pa.array(parts)], names=["part", "tokens", "weights"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in table["weights"])
        return pa.table({"part": table["part"][:1], "tokens": [sum(table["tokens"].to_pylist())], "weights": [total.tobytes()]})

    packed = "part long, tokens long, weights binary"
    rows = documents.select("text").mapInArrow(learn, packed).groupBy("part").applyInArrow(add, packed).collect()
    if not rows:
        return start
    mean = np.concatenate([np.frombuffer(row["weights"]) / row["tokens"] for row in sorted(rows, key=lambda row: row["part"])])
    cuts = np.cumsum([value.size for value in start.values()])[:-1]
    return {
        name: part.reshape(value.shape).astype(np.float32)
        for (name, value), part in zip(start.items(), np.split(mean, cuts), strict=True)
    }


def starting_weights(documents: DataFrame, vocabulary: Vocabulary, sample_texts: int = 3000, sample_tokens: int = 1_500_000) -> dict:
    """Weights to train on from: fitted on at most ``sample_texts`` documents and about ``sample_tokens`` tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, borders in text_blocks(batch["text"]):
                keys, cuts = word_keys(data, borders)
                symbols = vocabulary.look_up(keys)[0].astype(np.uint16)
                parts = [symbols[a:b][:sample_tokens // 100].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.record_batch([batch["doc_id"][first:end], pa.array(parts, pa.binary())], names=["doc_id", "symbols"])

    chosen = documents.select("doc_id", F.lit(0).alias("label"))
    sample = labelled_rows(documents.select("doc_id", "text"), chosen, sample_texts).select("doc_id", "text")
    rows = sample.mapInArrow(encode, "doc_id long, symbols binary").distinct().collect()
    rows = sorted({bytes(row["symbols"]) for row in rows})  # copies teach nothing new
    texts, used = [], 0
    for i in np.random.default_rng(3).permutation(len(rows)):
        texts.append(np.frombuffer(rows[i], np.uint16).astype(np.int64))
        used += len(texts[-1])
        if used > sample_tokens:
            break
    return recurrent.train(texts, vocabulary.symbol_counts)


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    Both inputs have an integer ``doc_id`` and ``text``. Tokens are runs without
    ASCII white space, A-Z in lower case, and one end for each text; a null text
    is only an end. ``score`` is the model's log10 probability of the text,
    ``base_score`` that of independent tokens with their smoothed frequencies,
    ``n_known`` counts tokens that occur in ``training``. Needs a checkpoint folder.
    """
    buckets = exchange.bucket_count(documents.sparkSession) // 4
    counts = count_words(training, buckets).checkpoint()
    vocabulary = vocabulary_of(counts)
    network = fit_network(training, vocabulary)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    source = rows.select("row", "text")

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, borders in text_blocks(batch["text"]):
                keys, cuts = word_keys(data, borders)
                row = np.repeat(batch["row"][first:end].to_numpy(), np.diff(cuts))
                rare = vocabulary.look_up(keys)[1] < 0
                yield exchange.deal(exchange.bucket_of(keys[rare], buckets), keys[rare], doc=row[rare])

    def look_up(asked: pa.Table, told: pa.Table) -> pa.Table:
        keys, _, row = exchange.received(asked)
        own, n, _ = exchange.received(told)
        order = np.argsort(own)
        own, n = own[order], n[order].astype(np.float64)
        at = np.minimum(np.searchsorted(own, keys), max(0, len(own) - 1))
        found = np.where(own[at] == keys, n[at], 0.0) if len(own) else np.zeros(len(keys))
        distinct, place = np.unique(row, return_inverse=True)
        total, known, asked_for = (np.bincount(place, w, len(distinct)) for w in (np.log10(found + 0.5), found > 0, None))
        packed = known.astype(np.int64) << 32 | asked_for.astype(np.int64)
        bucket = exchange.bucket_of(distinct.view(np.uint64), buckets)
        return pa.Table.from_batches([exchange.deal(bucket, distinct.view(np.uint64), total.view(np.uint64), packed)])

    def add_up(table: pa.Table) -> pa.Table:
        row, total, packed = exchange.received(table)
        distinct, place = np.unique(row, return_inverse=True)
        sums = [np.bincount(place, w, len(distinct)) for w in (total.view(np.float64), packed >> 32, packed & 0xFFFFFFFF)]
        return pa.table({"row": distinct.view(np.int64), "rare_total": sums[0], "rare_known": sums[1], "rare_tokens": sums[2]})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.append(np.log10(vocabulary.counts + 0.5), 0.0)  # the last is for words counted elsewhere
        for batch in batches:
            # Words are looked up block by block; the network then takes the whole batch, longest texts together.
            parts, lengths, sums = [], [], []
            for first, end, data, borders in text_blocks(batch["text"]):
                keys, cuts = word_keys(data, borders)
                symbols, at = vocabulary.look_up(keys)
                text = np.repeat(np.arange(end - first), np.diff(cuts))
                n, known, rest = (np.bincount(text, w, end - first) for w in (None, at >= 0, at < 0))
                base = np.bincount(text, logs[at], end - first) - n * vocabulary.total
                rare = (symbols >= recurrent.WORDS) & (symbols < recurrent.END)
                inside = np.bincount(text[rare], logs[at[rare]] - vocabulary.rare_total[symbols[rare] - recurrent.WORDS], end - first)
                parts.append(symbols.astype(np.uint16))
                lengths.append(np.diff(cuts))
                sums.append(np.stack([n, known, rest, base, inside]))
            if parts:
                n, known, rest, base, inside = np.concatenate(sums, axis=1)
                borders = np.append(0, np.cumsum(np.concatenate(lengths)))
                whole = recurrent.score_texts(network, np.concatenate(parts), borders) / np.log(10) + inside
                columns = [*(x.astype(np.int64) for x in (n, known, rest)), base, whole]
                yield pa.record_batch([batch["row"], *map(pa.array, columns)], names=["row", "n_tokens", "n_known", "sent", "base", "score"])

    asked = source.mapInArrow(rare_words, exchange.PACKED).groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(look_up, exchange.PACKED)
    rare = asked.groupBy("bucket").applyInArrow(add_up, "row long, rare_total double, rare_known double, rare_tokens double")
    scored = source.mapInArrow(score, SCORES).dropDuplicates(["row"]).join(rare, "row", "left")
    # Equal rows asked together: each gets its own share.
    share = F.coalesce(F.col("sent") / F.col("rare_tokens"), F.lit(0.0))
    extra = F.coalesce(F.col("rare_total") * share, F.lit(0.0))
    known = F.coalesce(F.round(F.col("rare_known") * share), F.lit(0.0)).cast("long")
    return rows.select("doc_id", "row").join(scored, "row").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + known).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + extra).alias("base_score"),
        (F.col("score") + extra).alias("score"),
    )
