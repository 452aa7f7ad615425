"""Exact self-join of documents on the Jaccard similarity of their word n-gram sets.

Sets are ordered with the corpus's rare n-grams first. Two sets that are similar enough share an
n-gram near the start of both, so only those starts are indexed: one list of sets for each n-gram.

* Block skipping: an entry carries its set's size and its position in the set. Both bound what two
  sets can still share from there on, and pairs that can't reach the threshold are skipped.
* Answers of similar sets: the first set of each list answers first. Sets that are linked to it
  have its group as their answer, so what is left to compare in the list are the sets outside its
  group: with the group's members and with each other. Sets near the first one are compared by
  their differences from it, which are short: what two sets don't share is what their differences
  don't share. Sketches tell beforehand which pairs are too different. Sets far from the first one
  can't link to those linked to it. So a list of near copies costs one comparison each, not one for
  every pair.

Equal sets are one set to begin with. What passes is compared exactly, n-gram by n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendara.llm import hashing
from tendara.llm.components import components
from tendara.llm.workspace import Workspace, broadcast_if_small, free_name

# Linked: 100 * intersection >= PERCENT * union.
PERCENT = 80
# N-grams are counted in this many buckets; the counts only order them.
BUCKET_BITS = 19
# Counts are added up in so many sections.
SECTIONS = 64
FIRST_PARTNERS = 8
# So many sets near a list's first one are compared pair by pair; more meet by their differences.
FEW = 32


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often the n-grams of each bucket occur in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, part in hashing.slices(batch.column(0)):
                found = hashing.words(part)
                total += np.bincount(_bucket(hashing.window_hashes(found.hashes, hashing.SHINGLE_WORDS)), minlength=len(total))
        yield pa.RecordBatch.from_pydict({"section": pa.array(range(SECTIONS), pa.int32()), "counts": [x.tobytes() for x in np.split(total, SECTIONS)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for section, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[section] = totals.get(section, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"section": pa.array(totals, pa.int32()), "counts": pa.array([x.tobytes() for x in totals.values()], pa.binary())})

    schema = "section int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema).repartition(SECTIONS, "section").mapInArrow(add, schema).collect()
    found = {row["section"]: np.frombuffer(row["counts"], np.int64) for row in sums}
    return np.concatenate([found.get(i, np.zeros((1 << BUCKET_BITS) // SECTIONS, np.int64)) for i in range(SECTIONS)])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of a set's members in each bit. Two sketches differ in no more bits than the sets in members.

    The number of bits is a power of 2 and at least twice the set's size, so that sketches of large sets tell them apart too.
    """
    size = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    bits = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sketches_apart(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ, the longer one folded once; null if it is over twice as long, as no linked sets' is."""
    longs = F.least(F.size(a), F.size(b))
    folded = lambda s: F.when(F.size(s) == longs, s).otherwise(
        F.zip_with(F.slice(s, 1, longs), F.slice(s, longs + 1, F.size(s) - longs), lambda x, y: x.bitwiseXOR(y)))
    return F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)


def shingle_sets(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Each row's doc_id and text_key with its set: id, size n, sketch, and its rarest n-grams as ``start``.

    Equal sets have the same id. Texts without words have a null id and size 0.
    """
    ranks = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("id", pa.int64()), ("n", pa.int32()),
                        ("sketch", pa.list_(pa.int64())), ("start", pa.list_(pa.int64()))])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        for batch in batches:
            for first, part in hashing.slices(batch.column(2)):
                rows: dict[str, list] = {"id": [], "n": [], "sketch": [], "start": []}
                for found in hashing.shingle_sets(part):
                    n = len(found)
                    order = np.lexsort((found, ranks[_bucket(found)]))[: n - -(-PERCENT * n // 100) + 1 if n else 0]
                    rows["id"].append(int(hashing.mix(np.add.reduce(hashing.mix(found), keepdims=True) + np.uint64(n)).view(np.int64)[0]) if n else None)
                    rows["n"].append(n)
                    rows["sketch"].append(_sketch(found) if n else [])
                    rows["start"].append(found[order].view(np.int64))
                own = batch.slice(first, len(part))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), *(pa.array(rows[k], schema.field(k).type) for k in rows)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        build, "doc_id long, text_key long, id long, n int, sketch array<long>, start array<long>")


def _most_apart(n: Column, m: Column) -> Column:
    """Members that only one of two linked sets of sizes n and m can have."""
    return F.floor((n + m) * F.lit(100 - PERCENT) / F.lit(100 + PERCENT))


def _can_link(n: Column, m: Column, i: Column, j: Column) -> Column:
    """Whether sets of n and m members can have enough in common from the places i and j of a shared n-gram on."""
    return F.least(n - i, m - j) >= (n + m - _most_apart(n, m)) / 2


def _measured(pairs: DataFrame, rows: DataFrame, docs: DataFrame, work: Workspace, name: str, reach: int = 1) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) of set ids with ``apart``, the least number of members that only one of them has, by their sketches.

    Second, the linked pairs. With a ``reach`` above 1, these are all pairs up to so many times as far
    apart as linked ones, with the members that only one of the sets has as ``difference``, size and
    sketch of b, and whether they are ``linked``.
    """
    pairs = work.save(pairs, f"{name}-pairs")
    ids = broadcast_if_small(work.save(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), f"{name}-ids"))
    sets = work.save(rows.join(ids, "id", "left_semi").select("id", "n", "sketch", "text_key").dropDuplicates(["id"]), f"{name}-sets")
    of = lambda side: sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"s_{side}"), F.col("text_key").alias(f"k_{side}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("apart", _sketches_apart(F.col("s_a"), F.col("s_b")))
    measured = work.save(both.select("a", "b", "k_a", "k_b", "n_b", "s_b", "apart", (F.col("apart") <= reach * _most_apart(F.col("n_a"), F.col("n_b"))).alias("near")),
                         f"{name}-measured")
    likely = measured.filter("near")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in hashing.slices(batch.column(1)):
                found = [x.view(np.int64) for x in hashing.shingle_sets(part)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.array(found, pa.list_(pa.int64()))], ["k", "members"])

    asked = broadcast_if_small(work.save(likely.select(F.explode(F.array("k_a", "k_b")).alias("k")).distinct(), f"{name}-texts"))
    texts = docs.select(F.xxhash64("text").alias("k"), "text").join(asked, "k", "left_semi").dropDuplicates(["k"])
    full = texts.mapInArrow(members, "k long, members array<long>")
    both = (likely.join(full.select(F.col("k").alias("k_a"), F.col("members").alias("m_a")), "k_a")
            .join(full.select(F.col("k").alias("k_b"), F.col("members").alias("m_b")), "k_b"))
    difference = F.concat(F.array_sort(F.array_except("m_b", "m_a")), F.array_sort(F.array_except("m_a", "m_b")))
    union = (F.size("m_a") + F.size("m_b") + F.size("difference")) / 2
    exact = both.withColumn("difference", difference).withColumn("linked", 100 * (union - F.size("difference")) >= PERCENT * union)
    exact = exact.select("a", "b", "n_b", "s_b", "difference", "linked") if reach > 1 else exact.filter("linked").select("a", "b")
    return measured, work.save(exact, f"{name}-exact")


def _by_difference(near: DataFrame, differences: DataFrame, groups: DataFrame, work: Workspace, step: str) -> DataFrame:
    """Links (a, b) between sets ``near`` (lead, id, n, sketch, far) a common one, by their ``differences`` (lead, id, difference) from it.

    Only for pairs of which one isn't in the common set's group. Where few sets are near, sketches
    tell which pairs may link, in the step "some". Where many are, those outside the group are so far
    from the common set that their difference must share members with any set they link to. These
    stand near the start of both, so only starts meet. Members that the common set lacks come first,
    as few others have them. In the step "some", a set meets a few others for each member.
    """
    led = groups.select(F.col("id").alias("lead"), F.col("component").alias("led"))
    near = near.join(groups, "id", "left").join(led, "lead", "left").select(
        "lead", "id", "n", "sketch", "far", F.coalesce("component", "id").alias("group"), F.coalesce("led", "lead").alias("led"))
    near = work.save(near.join(near.filter("group != led").select("lead").distinct(), "lead", "left_semi"), f"{step}-near")
    many = near.groupBy("lead").count().filter(F.col("count") > FEW).select("lead")
    pair = ["lead", F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]

    starts = near.join(many, "lead", "left_semi").drop("sketch").join(differences, ["lead", "id"]).select(
        "lead", "id", "n", "group", "led", "far", F.posexplode("difference").alias("at", "member")).withColumn("left", F.col("far") - F.col("at"))
    # Any partner has at least so many of its members left at the first one that both have.
    partners = starts.filter(F.col("left") >= 4 * F.col("far") / 9 - 0.5)
    if step == "some":  # those nearest to the common set, which link to most others
        partners = partners.groupBy("lead", "member", F.pmod(F.xxhash64("id"), F.lit(FIRST_PARTNERS)).alias("part")).agg(
            F.min(F.struct("far", "id", "n", "left", "group")).alias("y")).select("lead", "member", "y.*")
    most = _most_apart(F.col("x.n"), F.col("y.n"))
    pairs = (starts.filter("group != led").filter(F.col("left") >= F.col("far") - F.col("n") / 4).alias("x").join(partners.alias("y"), ["lead", "member"])
             .filter("x.group != y.group").filter(F.least("x.left", "y.left") >= (F.col("x.far") + F.col("y.far") - most) / 2).select(*pair))
    if step == "some":
        few = near.join(many, "lead", "left_anti")
        pairs = pairs.union(few.filter("group != led").alias("x").join(few.alias("y"), "lead").filter("x.group != y.group")
                            .filter(_sketches_apart(F.col("x.sketch"), F.col("y.sketch")) <= most).select(*pair))
    pairs = work.save(pairs.distinct(), f"{step}-near-pairs")

    asked = broadcast_if_small(work.save(pairs.select("lead", F.explode(F.array("a", "b")).alias("id")).distinct(), f"{step}-near-ids"))
    known = near.select("lead", "id", "n", "group").join(asked, ["lead", "id"], "left_semi").join(differences.join(asked, ["lead", "id"], "left_semi"), ["lead", "id"])
    of = lambda side: known.select("lead", F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("group").alias(f"group_{side}"), F.col("difference").alias(f"d_{side}"))
    both = pairs.join(of("a"), ["lead", "a"]).join(of("b"), ["lead", "b"])
    apart = F.size("d_a") + F.size("d_b") - 2 * F.size(F.array_intersect("d_a", "d_b"))
    total = F.col("n_a") + F.col("n_b")
    linked = both.filter(100 * (total - apart) >= PERCENT * (total + apart))
    # One link joins two groups.
    return linked.groupBy(F.least("group_a", "group_b"), F.greatest("group_a", "group_b")).agg(F.min(F.struct("a", "b")).alias("link")).select("link.a", "link.b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id and component of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to, the row's own included. Rows without
    words have an empty set and are alone; null ids get the smallest id of their group, if any.
    ``component`` names the group itself, whatever ids its rows have; it is null without words.
    """
    with Workspace(docs.sparkSession) as work:
        rows = work.save(shingle_sets(docs, shingle_counts(docs)), "rows")
        entries = rows.select("id", "n", F.posexplode("start").alias("at", "shingle"))
        lists = entries.groupBy("shingle").agg(F.min("id").alias("lead"), F.max("id").alias("last")).filter("lead != last").select("shingle", "lead")
        shared = work.save(entries.join(lists, "shingle").distinct(), "shared")
        leads = shared.filter("id = lead").select("shingle", F.col("n").alias("lead_n"), F.col("at").alias("lead_at"))
        entries = work.save(shared.join(leads, "shingle"), "entries")
        work.drop("shared")

        first = entries.filter("id != lead").filter(_can_link(*(F.col(x) for x in ("n", "lead_n", "at", "lead_at"))))
        measured, exact = _measured(first.select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct(), rows, docs, work, "first", reach=2)
        links = exact.filter("linked").select("a", "b")
        near = exact.select(F.col("a").alias("lead"), F.col("b").alias("id"), F.col("n_b").alias("n"), F.col("s_b").alias("sketch"), F.size("difference").alias("far"))
        differences = exact.select(F.col("a").alias("lead"), F.col("b").alias("id"), "difference")

        # How far each set is from its list's first one, at least, and exactly if it is near.
        unseen = F.col("n") + F.col("lead_n") - 2 * F.least(F.col("n") - F.col("at"), F.col("lead_n") - F.col("lead_at"))
        known = (measured.select("a", "b", "apart").join(exact.select("a", "b", F.size("difference").alias("far")), ["a", "b"], "left")
                 .withColumnsRenamed({"a": "lead", "b": "id"}))
        entries = work.save(entries.join(known, ["lead", "id"], "left").select(
            "shingle", "id", "n", "at", "lead", F.coalesce("far", "apart", unseen).alias("least"), "far"), "distances")
        work.drop("entries", "first-pairs", "first-ids", "first-sets", "first-texts")
        for step in ("some", "all"):
            groups = components(links, work, f"{step}-groups").withColumnRenamed("node", "id")
            led = groups.select(F.col("id").alias("lead"), F.col("component").alias("led"))
            grouped = work.save(entries.join(groups, "id", "left").join(led, "lead", "left").select(
                "shingle", "id", "n", "at", "least", "far", F.coalesce("component", "id").alias("group"), F.coalesce("led", "lead").alias("led")), f"{step}-grouped")
            # Sets outside the first set's group meet a few members of each list before all of them:
            # most that belong to the group join it there.
            part = F.pmod(F.xxhash64("id"), F.lit(FIRST_PARTNERS))
            partners = grouped if step == "all" else grouped.groupBy("shingle", part.alias("part")).agg(
                F.min(F.struct("id", "n", "at", "far", "group", "led")).alias("y")).select("shingle", "y.*")
            # Two sets near the first one have met by their differences.
            unmet = F.col("x.far").isNull() & F.coalesce(F.col("x.least") - F.col("y.far") <= _most_apart(F.col("x.n"), F.col("y.n")), F.lit(True)) | (
                F.col("x.far").isNotNull() & F.col("y.far").isNull())
            rest = (grouped.filter("group != led").alias("x").join(partners.alias("y"), "shingle")
                    .filter(_can_link(*(F.col(x) for x in ("x.n", "y.n", "x.at", "y.at"))) & unmet)
                    .filter("x.group != y.group" + (" and (y.group = y.led or x.id < y.id)" if step == "all" else "")))
            rest = rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
            _, exact = _measured(rest, rows, docs, work, step)
            links = work.save(links.union(_by_difference(near, differences, groups, work, step)).union(exact), f"{step}-links")
            work.drop(*(f"{step}-{x}" for x in ("grouped", "pairs", "ids", "sets", "measured", "texts", "exact", "near", "near-pairs", "near-ids")))
        groups = components(links, work, "final").withColumnRenamed("node", "id")

        members = rows.select("doc_id", "text_key", "n", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        smallest = members.groupBy("component").agg(F.min("doc_id").alias("smallest"))
        result = members.join(smallest, "component", "left").select(
            "doc_id", "text_key", F.col("n").cast("long").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"), "component")
        return work.save(result, "result", keep=True)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; texts without words all stay.

    Where several rows have that id, one with the smallest text hash stays. Columns are as in ``docs``.
    """
    found = near_duplicates(docs)
    best = (found.filter("n_shingles > 0").groupBy("component")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("best")).select("best.doc_id", "best.text_key"))
    key, kept_id, kept_key, is_kept = (free_name(docs, x) for x in ("text_key", "kept_id", "kept_key", "kept"))
    kept = best.select(F.col("doc_id").alias(kept_id), F.col("text_key").alias(kept_key), F.lit(True).alias(is_kept))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    joined = keyed.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(key) == F.col(kept_key)), "left")
    same = joined.filter(F.col(is_kept) & ~blank).dropDuplicates(["doc_id", key])
    return joined.filter(blank).select(*docs.columns).unionByName(same.select(*docs.columns))
