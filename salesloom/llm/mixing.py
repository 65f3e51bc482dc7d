"""Mixing sources: token weights raked to target shares, then sampling by them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.hashing import SliceHashes, words_of
from salesloom.llm.text import arrow_schema, map_texts, texts_of
from salesloom.session import materialize, release

#: Word cells that topics are found in, and the power of the default targets: 1 keeps the shares, 0 makes them equal.
CELLS, POWER = 512, 0.5


def _word_shares(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and how its longer words spread over cells, at unit length."""
    data = np.frombuffer(b" ".join(t.lower().translate(_BLANKS) for t in texts), np.uint8)
    starts, ends = words_of(data)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, begins)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    long = ends - starts > 3
    cells = (SliceHashes(data)(starts[long], ends[long]) % np.uint64(CELLS)).astype(np.int64)
    counts = np.log1p(np.bincount(owner[long] * CELLS + cells, minlength=len(texts) * CELLS).reshape(-1, CELLS))
    return np.diff(first), counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


_BLANKS = bytes(32 if b in b" \t\n\v\f\r" else b for b in range(256))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float16).reshape(-1, CELLS).astype(np.float32)


def _farthest(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The text with the most words unlike all ``centres``."""
    schema = "unlike double, vector binary"
    target = arrow_schema(schema)

    def most(batches):
        for batch in batches:
            if len(batch):
                unlike = batch.column("words").to_numpy() * (1 - (_vectors(batch) @ centres.T).max(axis=1, initial=0))
                i = int(unlike.argmax())
                yield pa.RecordBatch.from_pylist([{"unlike": float(unlike[i]), "vector": batch.column("vector")[i].as_py()}], schema=target)

    found = vectors.mapInArrow(most, schema).agg(F.max(F.struct("unlike", "vector"))["vector"]).first()[0]
    return np.frombuffer(found, np.float16).astype(np.float32)


def _sums_by_centre(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Sum of the vectors nearest to each centre; tasks add up their own, so only sums are moved."""
    schema = "cell int, total double"
    target = arrow_schema(schema)

    def add(batches):
        sums = np.zeros(centres.shape)
        for batch in batches:
            x = _vectors(batch)
            nearest = (x @ centres.T).argmax(1)
            for i in range(len(centres)):
                sums[i] += x[nearest == i].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size, dtype=np.int32)), pa.array(sums.ravel())], schema=target)

    sums = np.zeros(centres.size)
    for r in vectors.select("vector").mapInArrow(add, schema).groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums[r.cell] = r.total
    return sums.reshape(centres.shape)


def fit_topics(docs: DataFrame, text_col: str = "text", topics: int = 8, rounds: int = 15) -> np.ndarray:
    """Centres of ``topics`` groups of texts by their words, fitted on all texts with longer words."""

    def rows(batch: pa.RecordBatch) -> dict:
        counts, shares = _word_shares(texts_of(batch, text_col))
        some = shares.any(1)
        return {"words": counts[some], "vector": [v.tobytes() for v in shares[some].astype(np.float16)]}

    vectors = materialize(map_texts(docs.select(text_col), text_col, rows, "words bigint, vector binary"), "word-vectors")
    if vectors.isEmpty():
        release(vectors)
        return np.zeros((1, CELLS))
    centres = np.zeros((0, CELLS), np.float32)
    for _ in range(topics):  # each further centre starts where most words are unlike those before it
        centres = np.vstack([centres, _farthest(vectors, centres)])
    for _ in range(rounds):
        sums = _sums_by_centre(vectors, centres)
        sums = np.where(sums.any(1, keepdims=True), sums, centres)
        before, centres = centres, (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)
        if np.allclose(before, centres, atol=1e-5):
            break
    release(vectors)
    return centres


def count_tokens(docs: DataFrame, centres: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens`` (words) and ``topic`` (nearest centre; -1 without longer words)."""
    others = [c for c in docs.columns if c != text_col]

    def rows(batch: pa.RecordBatch) -> dict:
        counts, shares = _word_shares(texts_of(batch, text_col))
        topic = np.where(shares.any(1), (shares @ centres.T).argmax(1), -1)
        return {c: batch.column(c) for c in others} | {"n_tokens": counts, "topic": topic}

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return map_texts(docs, text_col, rows, f"{kinds}, n_tokens bigint, topic int")


def tempered_targets(cells: DataFrame, margin: str, power: float = POWER) -> DataFrame:
    """Target share of each value of ``margin``: its share of the tokens to a power, made to add up to 1."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("_p"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("_p").alias("_all")))).select(margin, (F.col("_p") / F.col("_all")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, most_rounds: int = 40) -> DataFrame:
    """Scale the cells' ``tokens`` until their sums meet every target: adds ``weight``, a share of the whole.

    ``targets`` maps a column of ``cells`` to a table of its values and their
    ``share``. Each round scales one margin after the other. It stops when no
    margin was off by more than ``tolerance`` before it was scaled; targets
    that contradict each other end after ``most_rounds`` with the last margin
    met. Cells with a value without a target are left out. ``cells`` holds a
    row per combination of values, not per document.
    """
    for margin, target in targets.items():
        cells = cells.join(target.select(margin, F.col("share").alias(f"_{margin}")), margin)
    current = materialize(cells.withColumn("weight", F.col("tokens").cast("double")), "rake")
    for _ in range(0, most_rounds, 2):
        step = current.withColumn("_off", F.lit(0.0))
        for i, margin in enumerate([*targets] * 2):
            scale = F.col(f"_{margin}") / F.sum("weight").over(Window.partitionBy(margin))
            step = step.withColumn("_by", scale).withColumn("weight", F.col("weight") * F.col("_by"))
            if i >= len(targets):  # the second round tells whether the first was enough
                step = step.withColumn("_off", F.greatest("_off", F.abs(F.col("_by") - 1)))
        following = materialize(step.drop("_by"), "rake")
        release(current)
        current = following
        if (current.agg(F.max("_off")).first()[0] or 0.0) <= tolerance:
            break
    return current.drop("_off", *[f"_{m}" for m in targets])


def keep_rate(cells: DataFrame, part: float) -> float:
    """Factor that turns weight per token into chances that keep ``part`` of all tokens, none above 1.

    Cells are summed by their weight per token in steps of about 1 %, which
    leaves a few thousand sums at any size.
    """
    sums = cells.groupBy(F.floor(F.log2(F.col("weight") / F.col("tokens")) * 64)).agg(F.sum("tokens").alias("t"), F.sum("weight").alias("w"))
    found = np.array([(r.t, r.w) for r in sums.collect()], float).reshape(-1, 2)
    tokens, weight = found[np.argsort(-found[:, 1] / found[:, 0])].T
    whole = np.concatenate([[0], np.cumsum(tokens)])[:-1]  # kept whole before each sum, were it the first below 1
    rest = np.cumsum(weight[::-1])[::-1]
    rates = (part * tokens.sum() - whole) / rest
    fits = np.flatnonzero(rates * weight <= tokens)
    return float(rates[fits[0]]) if len(fits) else float("inf")


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    margins: tuple[str, ...] = ("source", "lang", "topic"),
    targets: dict[str, DataFrame] | None = None,
    part: float = 0.5,
    seed: int = 0,
    draw_col: str | None = None,
) -> DataFrame:
    """Sampling chance of every row, so that the sample's tokens have the target shares.

    Returns ``id_col``, the ``margins``, ``n_tokens``, ``weight`` (target
    weight per token, 1 on average), ``probability`` and ``sampled``, which
    follows from ``seed`` and the id, or ``draw_col`` if given, alone. A NULL source or language counts
    as a value of its own, written ``(none)``. ``topic`` is found from the
    text unless ``docs`` has that column. Rows without tokens are kept with
    the chance of their cell's tokens, or 0 if it has none. Cells whose
    chance would pass 1 are kept whole, so their share may stay below target.
    """
    text_topic = "topic" in margins and "topic" not in docs.columns
    plain = [F.coalesce(F.col(m).cast("string"), F.lit("(none)")).alias(m) for m in margins if not (text_topic and m == "topic")]
    centres = fit_topics(docs, text_col) if text_topic else np.zeros((1, CELLS))
    counted = count_tokens(docs.select(id_col, text_col, F.xxhash64(F.lit(seed), F.col(draw_col or id_col)).alias("_drawn"), *plain).withColumnsRenamed({"topic": "_topic"}), centres, text_col)
    if not text_topic:
        counted = counted.drop("topic").withColumnsRenamed({"_topic": "topic"})
    counted = materialize(counted, "token-counts")
    cells = materialize(counted.groupBy(*margins).agg(F.sum("n_tokens").alias("tokens")), "token-cells")
    wanted = {m: (targets or {}).get(m) or materialize(tempered_targets(cells, m), "targets") for m in margins}
    raked = rake(cells.where("tokens > 0"), wanted)
    rate = keep_rate(raked, part)
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    chances = raked.select(
        *margins,
        (F.col("weight") / F.col("tokens") * total).alias("weight"),
        F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * rate).alias("probability"),
    )
    draw = F.pmod("_drawn", F.lit(1 << 53)) / float(1 << 53)
    chance = F.coalesce("probability", F.lit(0.0))
    return counted.join(chances, list(margins), "left").select(
        id_col, *margins, "n_tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"), chance.alias("probability"), (draw < chance).alias("sampled")
    )
