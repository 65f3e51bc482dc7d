"""Language-model scores from a probabilistic suffix tree over words.

The tree's root holds the chance of each word. Below it are contexts: the last
word, the last two, and so on. A context is kept if its next words differ
enough from what the longest kept context inside it expects to pay for their
description. A text is scored word by word in its longest kept context.

The tree grows level by level over all training texts, and only where longer
contexts can still be kept. Texts are packed into chunks of word numbers;
chunks send sorted arrays of hashes to shards, which add up the counts and send
each chunk its answers. The next words of a context that holds a large share of
all words are spread over many shards, and only its few totals meet.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.hashing import SliceHashes, mixed, words_of
from salesloom.llm.text import arrow_schema, steps, texts_of
from salesloom.session import materialize

#: Words in a chunk and, on average, in a shard.
CHUNK, SHARD = 2_000_000, 2_000_000
#: Bytes of text that are hashed at a time; hashing takes many times their memory.
STEP = 1 << 20
#: Most words in a context, and the share of all words above which a context's next words are spread over shards. No
#: level has more than ``1 / CROWDED`` such contexts, so their totals fit anywhere.
DEPTH, CROWDED = 3, 1e-4
END = np.uint64(1)
#: Chances travel as roots of their logarithms in steps this fine, which keeps those near 1 exact.
STEPS = 5000
#: What a shard tells about a context with its next word: longer contexts may be kept, the words were seen together more
#: than once, or so often that as a context they are crowded.
OPEN, TWICE, MANY = 1, 2, 4
#: Stands for the chance in a context that is not kept; real ones are logarithms and never above 0.
NOT_KEPT = 1

_FOLD = bytes(32 if b in b" \t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNKS = "chunk string, lengths binary, words binary, tokens binary, train binary"
BLOCKS = "shard bigint, chunk string, keys binary, counts binary, levels binary"
ANSWERS = "shard bigint, chunk string, level int, answer binary, flags binary, n_distinct bigint, crowds binary"
CROWDS = np.dtype([("context", np.uint64), ("n", float), ("kinds", float), ("gain", float)])


def pack(numbers: np.ndarray, ordered: bool = False) -> bytes:
    """Numbers as bytes, sorted ones by their gaps, equal places together so that they compress."""
    if ordered:
        numbers = np.diff(numbers, prepend=numbers.dtype.type(0))
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes).tobytes())


def unpack(data: bytes, kind: type, ordered: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data) if data else b"", np.uint8)
    width = np.dtype(kind).itemsize
    numbers = np.ascontiguousarray(planes.reshape(width, -1).T).reshape(-1).view(kind)
    return np.cumsum(numbers, dtype=kind) if ordered else numbers


def _pack_texts(docs: DataFrame, id_col: str, text_col: str, train_col: str) -> DataFrame:
    """Chunks of texts as numbers of their distinct words, each text closed by an end."""
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"{CHUNKS}, ids array<{kind}>"
    schema = arrow_schema(columns)

    def run(batches):
        ids, train, hashes, lengths = [], [], [], []

        def chunk() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            row = {"chunk": uuid.uuid4().hex, "lengths": pack(np.concatenate(lengths)), "words": pack(words, True)}
            row |= {"tokens": pack(tokens.astype(np.int32)), "train": pack(np.array(train, np.uint8)), "ids": list(ids)}
            for held in (ids, train, hashes, lengths):
                held.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in steps(batches, text_col, STEP):
            data = np.frombuffer(b" ".join(t.translate(_FOLD) + b" \n" for t in texts_of(batch, text_col)), np.uint8)
            starts, ends = words_of(data)
            found = SliceHashes(data)(starts, ends)
            closing = np.flatnonzero(data[starts] == 10)
            found[closing] = END
            ids += batch.column(id_col).to_pylist()
            train += [bool(t) for t in batch.column(train_col).to_pylist()]
            hashes.append(found)
            lengths.append(np.diff(closing, prepend=-1).astype(np.int32))
            if sum(map(len, hashes)) >= CHUNK:
                yield chunk()
        if ids:
            yield chunk()

    return docs.select(id_col, text_col, train_col).mapInArrow(run, columns)


class Chunk:
    """An unpacked chunk: words by number, and each token's text."""

    def __init__(self, row: dict):
        self.name, self.lengths = row["chunk"], unpack(row["lengths"], np.int32)
        self.words, self.tokens = unpack(row["words"], np.uint64, True), unpack(row["tokens"], np.int32)
        self.train = unpack(row["train"], np.uint8).astype(bool)
        self.first = np.cumsum(self.lengths) - self.lengths
        self.learning = np.repeat(self.train, self.lengths)


class Reading:
    """A chunk's words with their chances in the longest context kept so far, and the places where longer ones may be kept."""

    def __init__(self, chunk: Chunk, counts: np.ndarray, floor: float, many: float):
        self.chunk, self.depth = chunk, 0
        self.chance = (np.log10(counts + 1) - floor)[chunk.tokens]
        self.twice, self.many = (counts > 1)[chunk.tokens], (counts > many)[chunk.tokens]
        self.begins = np.zeros(len(chunk.tokens), bool)
        self.begins[chunk.first] = True
        self.at = np.arange(len(chunk.tokens), dtype=np.int32)
        self.context = np.zeros(len(self.at), np.uint64)

    def deepen(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Go to contexts with one more word; returns the ``shard`` and ``key``, a context with its next word, of each distinct one.

        Sorts the places by both. ``new`` tells where another key begins.
        """
        tokens, words = self.chunk.tokens, self.chunk.words
        # places left here have as many words before them in their text as their context, so only its first word can begin the text
        on = ~self.begins[self.at - self.depth] & self.twice[self.at - 1]
        self.depth += 1
        at, context = self.at[on], self.context[on]
        self.at = self.context = None
        context *= np.uint64(31)
        context += words[tokens[at - self.depth]]
        context = mixed(context)
        key = context >> np.uint64(32)
        key <<= np.uint64(32)
        key |= (mixed(words) >> np.uint64(32))[tokens[at]]
        shard = (context % np.uint64(shards)).astype(np.int32)
        crowded = np.flatnonzero(self.many[at - 1])
        shard[crowded] = shards + (mixed(key[crowded]) % np.uint64(shards)).astype(np.int32)
        order = _by_shard(shard, key)
        self.at, self.context = at[order], context[order]
        del at, context
        key, shard = key[order], shard[order]
        self.new = (np.diff(key, prepend=np.uint64(0)) != 0) | (np.diff(shard, prepend=np.int32(-1)) != 0)
        return shard[self.new], key[self.new]

    def learn(self, answers: np.ndarray, flags: np.ndarray, crowds: np.ndarray) -> None:
        """Take in the shards' answers for each distinct key of this level."""
        which = np.cumsum(self.new, dtype=np.int32) - np.int32(1)
        told, flags = answers[which].astype(float), flags[which]
        del which
        crowded = np.flatnonzero(self.many[self.at - 1])
        if len(crowded):
            of = crowds[np.searchsorted(crowds["context"], self.context[crowded] >> np.uint64(32))]
            smoothed = told[crowded] + of["kinds"] * 10 ** self.chance[self.at[crowded]]
            told[crowded] = np.where(of["gain"] > 0, np.log10(smoothed / (of["n"] + of["kinds"])), NOT_KEPT)
        kept = told != NOT_KEPT
        self.chance[self.at[kept]] = told[kept]
        self.twice[self.at] &= (flags & TWICE) > 0
        self.many = np.zeros(len(self.many), bool)
        self.many[self.at] = (flags & MANY) > 0
        on = (flags & OPEN) > 0
        self.at, self.context = self.at[on], self.context[on]


def _by_shard(shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """An order by shard and then key."""
    order = np.argsort(keys).astype(np.int32)
    given = (shards.astype(np.uint16) if shards.max(initial=0) < 1 << 16 else shards)[order]
    return order[np.argsort(given, kind="stable")]


def _blocks(name: str, shards: np.ndarray, keys: np.ndarray, counts: np.ndarray, levels: np.ndarray):
    """One row per shard from arrays in shard and key order."""
    cuts = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        yield {"shard": int(shards[a]), "chunk": name, "keys": pack(keys[a:b], True), "counts": pack(counts[a:b].astype(np.uint32)), "levels": pack(levels[a:b])}


def _word_shard(words: np.ndarray, shards: int) -> np.ndarray:
    return (words % np.uint64(shards)).astype(np.int64)


def _request_words(chunks: DataFrame, shards: int) -> DataFrame:
    schema = arrow_schema(BLOCKS)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row)
                counts = np.bincount(chunk.tokens[chunk.learning], minlength=len(chunk.words))
                shard = _word_shard(chunk.words, shards)
                order = _by_shard(shard, chunk.words)
                rows = _blocks(chunk.name, shard[order], chunk.words[order], counts[order], np.zeros(len(order), np.uint16))
                yield pa.RecordBatch.from_pylist(list(rows), schema=schema)

    return chunks.drop("ids").mapInArrow(run, BLOCKS)


def _answer(blocks: DataFrame, level: int, solve) -> DataFrame:
    """Let ``solve(shard, keys, counts, levels)`` answer for all keys of a shard, and deal the answers out to their chunks."""
    schema = arrow_schema(ANSWERS)

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [unpack(r["keys"], np.uint64, True) for r in rows]
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(at, np.concatenate([unpack(r["counts"], np.uint32) for r in rows]), len(found))
        levels = np.zeros(len(found), np.uint16)
        levels[at] = np.concatenate([unpack(r["levels"], np.uint16) for r in rows])
        answers, flags, crowds = solve(rows[0]["shard"], found, sums, levels)
        cuts = np.cumsum([0, *map(len, keys)])
        out = [
            {"shard": r["shard"], "chunk": r["chunk"], "level": level, "answer": pack(answers[at[a:b]]), "flags": pack(flags[at[a:b]]), "n_distinct": 0}
            for r, a, b in zip(rows, cuts, cuts[1:])
        ]
        out[0] |= {"n_distinct": int((sums > 0).sum()), "crowds": crowds.tobytes()}
        return pa.Table.from_pylist(out, schema=schema)

    return blocks.groupBy("shard").applyInArrow(run, ANSWERS)


def _count_words(shard, found, sums, levels):
    return sums.astype(np.int64), np.zeros(len(found), np.uint8), np.zeros(0, CROWDS)


def _test_contexts(total: int, shards: int, many: float):
    """Answers for contexts: the chance (log10) of the next word in each, or that it is not kept.

    A context is kept if its training words gain more from it than the log of
    the corpus size for each distinct next word it has to describe. Its
    chances are smoothed towards those of the longest kept context inside it
    by the number of distinct words, so those of all words, unseen ones too,
    add up to 1. It stays open while some next word could gain that much in a
    longer context; where none can, no longer context would be kept. Crowded
    contexts get plain counts, and their totals in this shard.
    """
    price = np.log(max(total, 2))

    def solve(shard, found, sums, levels):
        chance = 10 ** -((levels / STEPS) ** 2)
        names, context = np.unique(found >> np.uint64(32), return_inverse=True)
        seen = sums > 0
        n, kinds = np.bincount(context, sums), np.bincount(context, seen)
        gain = np.zeros(len(found))
        gain[seen] = sums[seen] * np.log(sums[seen] / chance[seen])
        gain = np.bincount(context, gain)
        flags = np.where(sums > 1, TWICE, 0) | np.where(sums > many, MANY, 0)
        if shard >= shards:
            crowds = np.zeros(len(names), CROWDS)
            crowds["context"], crowds["n"], crowds["kinds"], crowds["gain"] = names, n, kinds, gain
            return sums.astype(np.float32), (flags | OPEN).astype(np.uint8), crowds[n > 0]
        kept = ((gain - n * np.log(np.maximum(n, 1)) > kinds * price) & (n > 1))[context]
        chance[kept] = ((sums + kinds[context] * chance) / np.maximum(n + kinds, 1)[context])[kept]
        open_ = np.bincount(context, sums * -np.log(chance) > price) > 0
        return np.where(kept, np.log10(chance), NOT_KEPT).astype(np.float32), (flags | np.where(open_[context], OPEN, 0)).astype(np.uint8), np.zeros(0, CROWDS)

    return solve


def _crowd_totals(answers: DataFrame, total: int) -> np.ndarray:
    """Totals of the crowded contexts of a level, by context; ``gain`` is what is left after their price."""
    columns = "context bigint, n double, kinds double, gain double"
    schema = arrow_schema(columns)

    def rows(batches):
        for batch in batches:
            for data in batch.column(0).to_pylist():
                found = np.frombuffer(data, CROWDS)
                yield pa.RecordBatch.from_arrays([pa.array(found[c].astype(f.type.to_pandas_dtype())) for c, f in zip(found.dtype.names, schema)], schema=schema)

    parts = answers.where("length(crowds) > 0").select("crowds").mapInArrow(rows, columns)
    sums = parts.groupBy("context").agg(*[F.sum(c).alias(c) for c in ("n", "kinds", "gain")]).orderBy("context").collect()
    found = np.array([tuple(r) for r in sums], CROWDS)
    found["gain"] -= found["n"] * np.log(np.maximum(found["n"], 1)) + found["kinds"] * np.log(max(total, 2))
    return found


def _told(answers: dict[int, list[dict]], level: int) -> tuple[np.ndarray, np.ndarray]:
    """A level's numbers and flags."""
    kind, rows = np.float32 if level else np.int64, answers.get(level, [])
    numbers, flags = [unpack(r["answer"], kind) for r in rows], [unpack(r["flags"], np.uint8) for r in rows]
    return np.concatenate([np.zeros(0, kind), *numbers]), np.concatenate([np.zeros(0, np.uint8), *flags])


def _with_answers(chunks: DataFrame, answers: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run(row, answers)`` to every chunk; ``answers`` holds each level's packed answers in key order, for ``_told``."""

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        levels: dict[int, list[dict]] = {}
        for r in sorted(right.select(["level", "shard", "answer", "flags"]).to_pylist(), key=lambda r: (r["level"], r["shard"])):
            levels.setdefault(r["level"], []).append(r)
        return run(left.to_pylist()[0], levels)

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(both, schema)


def score_texts(
    docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH, crowded: float = CROWDED
) -> DataFrame:
    """Score every row by a model learnt from those where ``train_col`` is true, with contexts of up to ``depth`` words.

    Texts are split at ASCII white space, A-Z in lower case, and closed by an
    end that counts as a word; a NULL text has only the end. Returns
    ``id_col``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 chance by single words, each count plus one) and
    ``score`` (log10 chance in the tree). Without training texts all scores
    are 0.
    """
    chunks = materialize(_pack_texts(docs, id_col, text_col, train_col), "packed-texts")
    lengths = arrow_schema("total bigint, learnt bigint")

    def measure(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n, train = unpack(row["lengths"], np.int32), unpack(row["train"], np.uint8)
                yield pa.RecordBatch.from_pylist([{"total": int(n.sum()), "learnt": int(n[train > 0].sum())}], schema=lengths)

    totals = chunks.select("lengths", "train").mapInArrow(measure, "total bigint, learnt bigint").agg(F.sum("total"), F.sum("learnt")).first()
    total, learnt = (totals[0] or 0), (totals[1] or 0)
    shards = 1 + total // SHARD
    words = materialize(_answer(_request_words(chunks, shards), 0, _count_words), "word-counts")
    distinct = words.agg(F.sum("n_distinct")).first()[0] or 0
    floor = np.log10(learnt + distinct + 1)
    many = crowded * learnt
    blocks = arrow_schema(BLOCKS)
    crowds: list[np.ndarray] = []

    def read(row: dict, answers: dict) -> tuple[np.ndarray, Reading]:
        chunk = Chunk(row)
        counts = np.zeros(len(chunk.words), np.int64)
        counts[_by_shard(_word_shard(chunk.words, shards), chunk.words)] = _told(answers, 0)[0]
        reading = Reading(chunk, counts, floor, many)
        for level, totals in enumerate(crowds, 1):
            reading.deepen(shards)
            reading.learn(*_told(answers, level), totals)
        return counts, reading

    def ask(row: dict, answers: dict) -> pa.Table:
        _, now = read(row, answers)
        shard, key = now.deepen(shards)
        begin = np.flatnonzero(now.new)
        seen = np.add.reduceat(now.chunk.learning[now.at].astype(np.int32), begin) if len(begin) else begin
        level = np.rint(np.sqrt(np.maximum(-now.chance[now.at[begin]], 0)) * STEPS).astype(np.uint16)
        return pa.Table.from_pylist(list(_blocks(now.chunk.name, shard, key, seen, level)), schema=blocks)

    known = words
    for level in range(1, depth + 1):
        asked = _with_answers(chunks.drop("ids"), known, ask, BLOCKS)
        found = materialize(_answer(asked, level, _test_contexts(learnt, shards, many)), "contexts")
        crowds.append(_crowd_totals(found, learnt))
        known = known.unionByName(found)
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"`{id_col}` {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    result = arrow_schema(columns)

    def score(row: dict, answers: dict) -> pa.Table:
        counts, done = read(row, answers)
        chunk = done.chunk
        base = np.add.reduceat((np.log10(counts + 1) - floor)[chunk.tokens], chunk.first)
        n_known = np.add.reduceat((counts > 0).astype(np.int64)[chunk.tokens], chunk.first)
        out = [row["ids"], chunk.lengths, n_known, np.full(len(base), learnt), base, np.add.reduceat(done.chance, chunk.first)]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(out, result)], schema=result)

    return _with_answers(chunks, known, score, columns)
