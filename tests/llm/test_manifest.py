import pytest
from pyspark.sql import functions as F

from salesloom.llm import merkle
from tests.llm import brute

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def expected(rows):
    """Proofs of all rows by whole trees, keyed by id and leaf."""
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append((r["doc_id"], brute.digest(*(written(r[c]) for c in COLUMNS))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [brute.tree_proofs([h for _, h in sorted(groups[g])]) for g in order]
    root, tops = brute.tree_proofs([t[0] for t in trees]) if trees else (None, [])
    return sorted(
        (i, leaf, subroot, root, "".join(own + top))
        for g, (subroot, proofs), top in zip(order, trees, tops)
        for (i, leaf), own in zip(sorted(groups[g]), proofs)
    )


def proofs_of(docs):
    found = merkle.manifest(docs, COLUMNS)
    checked = found.withColumn("ok", merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root"))
    rows = checked.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof")).alias("s"), "ok").collect()
    assert all(r.ok for r in rows)
    return sorted(tuple(r)[:5] for r in rows)


def test_proofs_equal_whole_trees(odd_docs):
    doubled = odd_docs.unionByName(odd_docs.where("doc_id = 4"))
    assert proofs_of(doubled) == expected(doubled.collect())


@pytest.mark.parametrize("levels", [1, 3])
def test_trees_of_many_runs(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = [(None, 1), ("a", 37), ("b", 64), ("é", 2), ("z", 1)]
    rows = [(100 * g + i, lang, f"s{i % 3}", 5, f"text {i}") for g, (lang, n) in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, n_chars int, text string")
    assert proofs_of(docs.repartition(5)) == expected(docs.collect())


def test_altered_row_fails_and_empty_table_has_no_rows(odd_docs):
    altered = merkle.leaf_hash(*[F.col("n_chars") + 1 if c == "n_chars" else F.col(c) for c in COLUMNS])
    found = merkle.manifest(odd_docs.withColumn("seen", altered), COLUMNS, carried=("seen",))
    assert found.where(merkle.fold(F.col("seen"), F.col("proof")) == F.col("root")).count() == 0
    assert merkle.manifest(odd_docs.limit(0), COLUMNS).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 16, 21])
def test_run_lacks_only_what_it_cannot_derive(size):
    for first in range(size):
        for last in range(first, size):
            own, n, level, needed = set(range(first, last + 1)), size, 0, []
            while n > 1:
                needed += [(level, i ^ 1) for i in own if i ^ 1 not in own and i ^ 1 < n]
                own, n, level = {i // 2 for i in own}, (n + 1) // 2, level + 1
            assert sorted(merkle.missing_nodes(first, last, size)) == sorted(needed)
