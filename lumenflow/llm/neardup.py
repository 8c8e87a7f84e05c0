"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles. Independent trees branch the
documents by minwise tokens (a token drawn from the set by a random order;
similar sets mostly draw the same). Small nodes are compared exhaustively on
sketches; large ones branch again by two further tokens, unless that no longer
separates them. Documents that look alike are gathered, and every link between
them is confirmed on the full sets.

With eight trees a pair at the threshold of 0.85 misses all common nodes with
a probability below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.components import checkpointed, connected_components
from lumenflow.llm.text import NON_SPACE, list_array, map_batches, mix, random_words, windows, words

TREES = 8
LEVELS = 8  # times a node may branch
CHOICE = 32  # further tokens, of which each node draws two to branch by
SKETCH = 128  # minwise values of which a sketch keeps one byte each
NODE_LIMIT = 2000  # sets compared exhaustively in one place
SETS_AT_ONCE = 1000  # full sets in one block
# Rows (under 100 bytes each) of a counted table that may be sent to every task.
BROADCAST_ROWS = 500_000

_ORDERS = random_words(23, SKETCH) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each whole text, as sorted hashes."""
    hashes, first = windows(words(texts, NON_SPACE), size)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = np.sort(hashes[low:high])
        yield own[np.r_[True, own[1:] != own[:-1]]] if high - low > 1 else own


def set_id(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a set: equal sets have equal names."""
    return np.array([mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)]).tobytes()


def minwise(shingles: np.ndarray) -> np.ndarray:
    """For each random order the smallest element of the set."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[start : start + 512, None] * _ORDERS[None, :]).min(axis=0), out=least)
    return least


def _describe(size: int):
    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts, tokens, sketches = [], [], [], []
        for own in shingle_sets(batch.column("text"), size):
            counts.append(len(own))
            if not len(own):
                ids.append(None), tokens.append(None), sketches.append(None)
                continue
            least = minwise(own)
            ids.append(set_id(own))
            tokens.append((least >> np.uint64(8)).astype(np.uint32).view(np.int32)[: TREES + CHOICE])
            sketches.append((least >> np.uint64(16)).astype(np.uint8).tobytes())
        columns = {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()), "id": pa.array(ids, pa.binary()), "tokens": pa.array(tokens, pa.list_(pa.int32())), "sketch": pa.array(sketches, pa.binary())}
        return pa.RecordBatch.from_pydict(columns)

    return describe


def least_similar(threshold: int) -> float:
    """Similarity of sketches that a pair at the threshold (in percent) undercuts once in millions of times."""
    share = threshold / 100
    return share - 5 * (share * (1 - share) / SKETCH) ** 0.5


def tree_nodes(sets: DataFrame, node_limit: int) -> DataFrame:
    """Rows of `sets` under the `node` in which they are to be compared; a row occurs once for each of its nodes."""
    level = sets.select("*", F.posexplode(F.slice("tokens", 1, TREES)).alias("tree", "token")).withColumns({"node": F.xxhash64("tree", "token"), "parent": F.lit(None).cast("long")}).drop("tree", "token")
    done = None
    for depth in range(LEVELS + 1):
        large = checkpointed(level.groupBy("node").agg(F.count("*").alias("rows"), F.max("parent").alias("above")).where(F.col("rows") > node_limit))
        found = large.count()
        if not found:
            rest, level = level.withColumn("rows", F.lit(0).cast("long")), None
        else:
            sized = level.join(F.broadcast(large) if found <= BROADCAST_ROWS else large, "node", "left")
            # Sets that stay together are alike: branching them on would only repeat them.
            splits = F.col("rows").isNotNull() & (F.col("above").isNull() | (F.col("rows") * 2 <= F.col("above"))) & F.lit(depth < LEVELS)
            rest = sized.where(~splits).withColumn("rows", F.coalesce("rows", F.lit(0)))
            level = sized.where(splits).withColumn("place", F.explode(_drawn_places())).withColumns({"node": F.xxhash64("node", "place", F.element_at("tokens", F.col("place"))), "parent": F.col("rows")}).drop("place", "rows", "above") if depth < LEVELS else None
        rest = rest.select("key", "sketch", "n_shingles", "node", "rows")
        done = rest if done is None else done.unionByName(rest)
        if level is None:
            break
    return done


def _drawn_places():
    """Two different places in `tokens`, drawn anew by each node, so that trees miss a pair independently."""
    one = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(CHOICE))
    two = F.pmod(one + 1 + F.pmod(F.xxhash64("node", F.lit(2)), F.lit(CHOICE - 1)), F.lit(CHOICE))
    return F.array(*[(place + TREES + 1).cast("int") for place in (one, two)])


def in_blocks(df: DataFrame, family: str, member: str, rows: str, most: int) -> DataFrame:
    """Add `group`, so that any two members of a family share a group and groups stay near `most` rows.

    A family with more `rows` is cut into blocks of half that size, and each pair of blocks is a group.
    """
    blocks = F.when(F.col(rows) > most, F.ceil(F.col(rows) * 2 / most)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    group = F.xxhash64(family, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return df.withColumn("_blocks", blocks).withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))}).withColumn("group", group).drop("_blocks", "_own", "_other")


def groups_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup ordered batches so that no `group` is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column("group").to_numpy()
        cut = int(np.searchsorted(group, group[-1]))
        if cut or (held and held[-1].column("group")[-1].as_py() != group[0]):
            if whole := [*held, batch.slice(0, cut)] if cut else held:
                yield pa.Table.from_batches(whole).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def spanning_links(left: np.ndarray, right: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For links between 0..count - 1, each linked number and the smallest number of its component."""
    label = np.arange(count)
    while True:
        before = label.copy()
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            break
    moved = np.flatnonzero(label != np.arange(count))
    return moved, label[moved]


def _alike(threshold: int):
    """Within each node link the sets whose sketches and sizes allow the threshold."""
    needed = int(np.ceil(least_similar(threshold) * SKETCH))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_together(batches):
            group, size = table["group"].to_numpy(), table["n_shingles"].to_numpy()
            keys = table["key"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(group), -1).view(np.uint8)
            left, right = [], []
            at = np.arange(len(group))
            for apart in range(1, len(group)):
                at = at[at + apart < len(group)]
                at = at[group[at] == group[at + apart]]
                if not len(at):
                    break
                fits = at[np.minimum(size[at], size[at + apart]) * 100 >= np.maximum(size[at], size[at + apart]) * threshold]
                for start in range(0, len(fits), 50_000):
                    some = fits[start : start + 50_000]
                    same = some[np.count_nonzero(sketch[some] == sketch[some + apart], axis=1) >= needed]
                    left.append(same)
                    right.append(same + apart)
            if left:
                a, b = spanning_links(np.concatenate(left), np.concatenate(right), len(group))
                yield pa.RecordBatch.from_pydict({"a": keys[a], "b": keys[b]})

    return compare


def _take(ids, at: np.ndarray) -> pa.Array:
    taken = ids.take(pa.array(at))
    return taken.combine_chunks() if isinstance(taken, pa.ChunkedArray) else taken


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, by products of membership tables."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.r_[True, flat[1:] != flat[:-1]]
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner, column = owner[common], column[common]
    total = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        column = np.cumsum(np.r_[0, np.diff(column) > 0])
        for start in range(0, int(column[-1]) + 1, 4096):
            low, high = np.searchsorted(column, [start, start + 4096])
            member = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), np.float32)
            member[owner[low:high], column[low:high] - start] = 1
            total += member @ member.T
    return total


def _confirm(threshold: int):
    """Within each group link the sets that reach the threshold exactly."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_together(batches):
            group = table["group"].to_numpy()
            ids, shingles = table["id"].combine_chunks(), table["shingles"].combine_chunks()
            values, at = shingles.values.to_numpy().view(np.uint64), shingles.offsets.to_numpy()
            edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
            left, right = [], []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if high - low > 1:
                    shared = shared_counts([values[at[k] : at[k + 1]] for k in range(low, high)])
                    size = np.diff(at[low : high + 1]).astype(float)
                    a, b = np.nonzero(np.triu(shared * 100 >= threshold * (size[:, None] + size[None, :] - shared), 1))
                    left.append(a + low)
                    right.append(b + low)
            if left:
                a, b = spanning_links(np.concatenate(left), np.concatenate(right), len(group))
                yield pa.RecordBatch.from_pydict({"a": _take(ids, a), "b": _take(ids, b)})

    return compare


def _full_sets(size: int):
    """The shingles of the candidates' texts; of repeated ids only the text that is meant."""

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [own if len(own) and set_id(own) == wanted else None for own, wanted in zip(shingle_sets(batch.column("text"), size), batch.column("id").to_pylist(), strict=True)]
        kept = pa.array([s is not None for s in sets])
        sets = [s for s in sets if s is not None]
        flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        rest = pa.RecordBatch.from_pydict({name: batch.column(name) for name in ("id", "look", "rows")}).filter(kept)
        return pa.RecordBatch.from_pydict({name: rest.column(name) for name in rest.schema.names} | {"shingles": list_array(flat, np.r_[0, np.cumsum([len(s) for s in sets])], pa.int64())})

    return build


def find_near_duplicates(docs: DataFrame, *, shingle: int = 5, threshold: int = 80, node_limit: int = NODE_LIMIT, sets_at_once: int = SETS_AT_ONCE) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `threshold` percent or more, also in steps.

    Words are lower-cased (A-Z) runs without white space; a text of fewer than
    `shingle` words is one shingle. Returns for each row of `docs` its
    `doc_id`, `n_shingles`, `component_id` (smallest id of the group) and
    `kept` (`doc_id` is that id).

    Equal sets are one from the start, however many documents have them. Null
    and empty texts are linked with nothing and keep their own id. A null id
    joins a group but never names it, unless all its ids are null; repeated
    rows are all returned.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = checkpointed(map_batches(docs.select("doc_id", "text"), _describe(shingle), f"doc_id {kind}, n_shingles long, id binary, tokens array<int>, sketch binary"))
    sets = checkpointed(rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")).withColumn("key", F.xxhash64("id")))
    # Short keys do here: two sets with one key would only be looked at together.
    nodes = in_blocks(tree_nodes(sets, node_limit), "node", "key", "rows", node_limit).select("group", "key", "sketch", "n_shingles")
    looks = connected_components(nodes.repartition("group").sortWithinPartitions("group", "key").mapInArrow(_alike(threshold), "a long, b long"))
    # Families of sets that look alike, each with the text of one document.
    families = looks.select(F.col("id").alias("key"), F.col("component").alias("look"))
    families = families.join(families.groupBy("look").agg(F.count("*").alias("rows")), "look").join(sets.select("key", "id", "doc_id"), "key").drop("key")
    families = checkpointed(families)
    found, largest = families.agg(F.count("*"), F.max("rows")).first()
    wanted = F.broadcast(families) if found <= BROADCAST_ROWS else families
    texts = docs.select("doc_id", "text").join(wanted, F.coalesce(docs["doc_id"].cast("string"), F.lit("")) == F.coalesce(families["doc_id"].cast("string"), F.lit(""))).select("id", "look", "rows", "text")
    full = in_blocks(map_batches(texts, _full_sets(shingle), "id binary, look long, rows long, shingles array<long>"), "look", "id", "rows", sets_at_once).select("group", "id", "shingles")
    links = full.repartition("group").sortWithinPartitions("group", "id").mapInArrow(_confirm(threshold), "a binary, b binary")
    if (largest or 0) > sets_at_once:
        linked = connected_components(links)
    else:  # each family was seen whole, so its links are complete
        links = checkpointed(links)
        linked = links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
    named = sets.select("id", "doc_id").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = named.select("id", "component").join(least, "component").select("id", "component_id")
    result = rows.select("doc_id", "n_shingles", "id").join(of_set, "id", "left")
    component = F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, *, shingle: int = 5, threshold: int = 80) -> DataFrame:
    """Keep one row of each group of near-duplicate documents, that of the smallest `doc_id`.

    Rows that repeat both id and text count as one. A row with a null id stays
    only if its group has no other. Texts without words are near nothing.
    """
    docs = docs.drop("_key")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    groups = find_near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=shingle, threshold=threshold)
    kept = groups.where("kept").select(F.col("doc_id").alias("_key"))
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
