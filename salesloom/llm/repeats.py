"""Removal of long byte strings that occur more than once in a corpus.

Every string of SPAN bytes is filed under the smallest hash of the short grams
in it, so equal strings meet wherever they lie. Stretches filed under a hash
that occurs once are unique and end there. Where a whole stretch recurs, all of
it is repeated. The rest -- edges of copied passages and edited copies -- goes
to shards, each with a run-length compressed Burrows-Wheeler transform of its
stretches: match lengths are computed at the ends of its runs only and
streamed through the text from there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.hashing import SliceHashes
from salesloom.llm.text import arrow_schema, map_texts, steps, texts_of
from salesloom.session import materialize

#: Bytes in the grams that strings are filed under, and bytes of stretches in a shard.
GRAM, SHARD_BYTES = 16, 3 << 18
#: With more differing stretches than CROWD under one hash, their strings are counted instead, in parts for each PART stretches.
CROWD, PART = 2000, 50_000


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from prefix and suffix minima of blocks."""
    n = len(values) - width + 1
    if n < 1:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    behind = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + n]
    return np.minimum(ahead, behind)


def stretches(texts: list[bytes], span: int) -> tuple[np.ndarray, ...]:
    """Text number, start, end, filing hash and content hash of every stretch of strings filed under the same gram."""
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < span:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = SliceHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes(at, at + GRAM)
    filed = smallest_in_windows(grams, span - GRAM + 1)
    room = np.zeros(len(filed) + 1, bool)  # strings that lie in one text
    for end, text in zip(ends, texts):
        room[end - len(text) : max(end - len(text), end - span + 1)] = True
    inside = room[:-1]
    left = grams[: len(filed) - 1] == filed[:-1]  # the gram with the smallest hash lies before the next string
    new = inside & np.concatenate([[True], (filed[1:] != filed[:-1]) | left | ~inside[:-1]])
    breaks = np.flatnonzero(np.concatenate([new | ~inside, [True]]))
    first = np.flatnonzero(new)
    last = breaks[np.searchsorted(breaks, first, side="right")] - 1 + span
    owner = np.searchsorted(ends, first, side="right")
    offset = (ends - [len(t) for t in texts])[owner]
    return owner, first - offset, last - offset, filed[first].view(np.int64), hashes(first, last).view(np.int64)


def ordered(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their (high, low) pairs, both under 2 ** 31, and the rank of each position's pair."""
    bits = len(high).bit_length()
    if max(int(high.max()), int(low.max()), len(high)).bit_length() <= bits and 3 * bits <= 64:  # sort pairs with their positions
        shift = np.uint64(bits)
        packed = np.sort(((high.astype(np.uint64) << shift | low.astype(np.uint64)) << shift) | np.arange(len(high), dtype=np.uint64))
        order, pairs = (packed & np.uint64((1 << bits) - 1)).astype(np.int64), packed >> shift
    else:
        pairs = high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
    ranks = np.empty(len(high), np.int32)
    ranks[order] = np.cumsum(np.concatenate([[False], pairs[1:] != pairs[:-1]]))
    return order, ranks


def repeated_starts(texts: list[bytes], span: int) -> list[np.ndarray]:
    """For each text, whether the ``span`` bytes from each position on also start anywhere else in ``texts``.

    Suffixes are put in order by doubling prefixes. A suffix and its
    neighbour whose preceding bytes agree match one byte less than the
    suffixes before them, so matches are measured only where a run of the
    transform ends, and carried on through the text.
    """
    data = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
    n, longest = len(data), max(map(len, texts))
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes) - 1
    rest = np.repeat(ends, sizes) - np.arange(n)  # bytes left in the text
    words = np.zeros(n + 8, np.uint64)
    for i in range(8):
        words[: n - i] |= data[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    order = np.argsort(words[:n], kind="stable")
    ranks = [np.empty(n, np.int32)]
    ranks[0][order] = np.cumsum(np.concatenate([[False], np.diff(words[order]) != 0]))
    level = 8
    while level <= longest:
        following = np.zeros(n, np.int32)
        following[:-level] = ranks[-1][level:] + 1
        order, rank = ordered(ranks[-1], following)
        ranks.append(rank)
        level *= 2
    before = data[order - 1]  # the Burrows-Wheeler transform
    border = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 255))  # from the last row of a run to the next
    a, b = order[border], order[border + 1]
    length = np.zeros(len(a), np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        x, y = np.minimum(a + length, n - 1), np.minimum(b + length, n - 1)
        length += (ranks[power][x] == ranks[power][y]) * (8 << power)
    differ = words[np.minimum(a + length, n)] ^ words[np.minimum(b + length, n)]
    length += _equal_bytes(differ)
    length = np.minimum(length, np.minimum(rest[a], rest[b]))
    reach = np.zeros(n, np.int64)  # where the match of each measured suffix ends
    np.maximum.at(reach, a, a + length)
    np.maximum.at(reach, b, b + length)
    match = np.maximum.accumulate(reach) - np.arange(n)
    return [match[e - len(t) : e] >= span for e, t in zip(ends, texts)]


def _equal_bytes(differ: np.ndarray) -> np.ndarray:
    """Leading zero bytes of 64-bit numbers."""
    return sum((differ >> np.uint64(64 - 8 * i) == 0).astype(np.int64) for i in range(1, 8)) + (differ == 0)


def _deal_strings(parts: DataFrame, span: int) -> DataFrame:
    """Hashes of all strings of each stretch, those of one ``part`` in a row of their own."""
    columns = "filed bigint, part bigint, doc bigint, start bigint, copies bigint, at array<int>, hashes array<bigint>"
    schema = arrow_schema(columns)

    def deal(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                data = np.frombuffer(row["bytes"], np.uint8)
                at = np.arange(len(data) - span + 1)
                hashes = SliceHashes(data)(at, at + span)
                part = (hashes % np.uint64(row["parts"])).astype(np.int64)
                given = {c: row[c] for c in ("filed", "doc", "start", "copies")}
                out += [given | {"part": int(p), "at": at[part == p], "hashes": hashes[part == p].view(np.int64)} for p in np.unique(part)]
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return parts.select("filed", "doc", "start", "copies", "bytes", "parts").mapInArrow(deal, columns)


def _runs(starts: np.ndarray, span: int) -> list[tuple[int, int]]:
    """(start, end) of the bytes covered by strings at the true ``starts``."""
    edges = np.flatnonzero(np.diff(starts.astype(np.int8), prepend=0, append=0))
    return [(int(a), int(b) - 1 + span) for a, b in zip(edges[::2], edges[1::2])]


def _stretches_of(docs: DataFrame, span: int, columns: list[str]) -> DataFrame:
    def rows(batch: pa.RecordBatch) -> dict:
        owner, start, end, filed, content = stretches(texts_of(batch, "text"), span)
        keys = np.asarray(batch.column("doc").to_pylist(), np.int64)
        found = {"doc": keys[owner] if len(owner) else owner, "start": start, "end": end, "filed": filed, "content": content}
        return {c: found[c] for c in columns}

    return map_texts(docs, "text", rows, ", ".join(f"{c} bigint" for c in columns), 2 << 20)


def _fragments(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` stretches (doc, filed, start, end, copies, kinds)."""
    listed = wanted.groupBy("doc").agg(F.collect_set(F.struct("filed", "start", "end", "copies", "kinds")).alias("parts"))
    columns = "doc bigint, filed bigint, start bigint, copies bigint, kinds bigint, bytes binary"
    schema = arrow_schema(columns)

    def cut(batches):
        for batch in steps(batches, "text"):
            for doc, text, parts in zip(batch.column("doc").to_pylist(), texts_of(batch, "text"), batch.column("parts").to_pylist()):
                rows = [p | {"doc": doc, "bytes": text[p["start"] : p["end"]]} for p in parts]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.join(listed, "doc").mapInArrow(cut, columns)


def repeated_runs(docs: DataFrame, span: int) -> DataFrame:
    """``doc``, ``start`` and ``end`` of bytes covered by repeated strings; runs may overlap."""
    often = _stretches_of(docs, span, ["filed"]).groupBy("filed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("filed")
    placed = materialize(_stretches_of(docs, span, ["doc", "start", "end", "filed", "content"]).join(often, "filed", "left_semi"), "repeated-hashes")
    spot = F.struct("doc", "start", "end")
    kinds = materialize(placed.groupBy("filed", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(spot).alias("spot")), "stretch-kinds")
    whole = placed.join(kinds.where("copies > 1").select("filed", "content"), ["filed", "content"], "left_semi").select("doc", "start", "end")
    several = kinds.groupBy("filed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = kinds.join(several, "filed").select("filed", "copies", "spot.*", "kinds")
    runs = "doc bigint, start bigint, end bigint"
    schema = arrow_schema(runs)

    parts = materialize(_fragments(docs, wanted), "stretch-bytes")
    few, crowded = parts.where(F.col("kinds") <= CROWD), parts.where(F.col("kinds") > CROWD)
    size = few.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def index(table: pa.Table) -> pa.Table:
        found, repeated = [], repeated_starts(table.column("bytes").to_pylist(), span)
        for doc, start, copies, starts in zip(*(table.column(c).to_pylist() for c in ("doc", "start", "copies")), repeated):
            if copies == 1:
                found += [{"doc": doc, "start": start + a, "end": start + b} for a, b in _runs(starts, span)]
        return pa.Table.from_pylist(found, schema=schema)

    def count(table: pa.Table) -> pa.Table:
        hashes = table.column("hashes").combine_chunks()
        _, which, times = np.unique(hashes.flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(table)), hashes.value_lengths().to_numpy(zero_copy_only=False))
        single = table.column("copies").to_numpy()[row] == 1
        hit = np.flatnonzero((times[which] > 1) & single)
        rows, first = np.unique(row[hit], return_index=True)  # strings of one stretch overlap, so they cover one run
        at = table.column("at").combine_chunks().flatten().to_numpy()[hit]
        last = np.concatenate([first[1:], [len(hit)]])[: len(first)] - 1
        doc, start = (table.column(c).to_numpy()[rows] for c in ("doc", "start"))
        return pa.Table.from_arrays([pa.array(c) for c in (doc, start + at[first], start + at[last] + span)], schema=schema)

    partly = few.withColumn("shard", F.pmod("filed", F.lit(shards))).groupBy("shard").applyInArrow(index, runs)
    single = _deal_strings(crowded.withColumn("parts", F.ceil(F.col("kinds") / PART)), span).groupBy("filed", "part").applyInArrow(count, runs)
    return whole.unionByName(partly).unionByName(single)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 200) -> DataFrame:
    """Every row's text without the bytes that a string of ``span`` bytes found elsewhere covers.

    Texts are compared as UTF-8 bytes and strings never cross texts; a string
    may overlap its other occurrence, and all are judged on the full texts.
    Returns ``id_col``, ``n_bytes``, ``runs`` (start, end of each maximal
    removed run) and ``kept``, the remaining bytes. A NULL text is empty.
    Repeated rows repeat each other's text, so all of it goes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text).alias("doc"))
    runs = repeated_runs(keyed.select("doc", "text"), span).groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))

    def rows(batch: pa.RecordBatch) -> dict:
        out = {id_col: batch.column("id"), "n_bytes": [], "runs": [], "kept": []}
        for data, found in zip(texts_of(batch, "text"), batch.column("found").to_pylist()):
            merged: list[list[int]] = []
            for run in found or ():
                if merged and run["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], run["end"])
                else:
                    merged.append([run["start"], run["end"]])
            edges = [0, *(e for run in merged for e in run), len(data)]
            out["n_bytes"].append(len(data))
            out["runs"].append([{"start": a, "end": b} for a, b in merged])
            out["kept"].append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return out

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_bytes bigint, runs array<struct<start: bigint, end: bigint>>, kept binary"
    return map_texts(keyed.join(runs, "doc", "left").select("id", "text", "found"), "text", rows, schema)
