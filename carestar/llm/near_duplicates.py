"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every text is the set of its word shingles. Equal sets are one node from the
start. The signature of each node goes into several sorted orders, every one
beginning at another of its values, and documents with a common prefix lie
next to each other there. Small regions of a common prefix compare all their
signatures; larger ones compare each with the region's centre and go one value
deeper, as far as each part needs. Who looks alike by signature is confirmed on the
full sets, and confirmed links are joined into components.

Documents in crowded places, where not every likely pair was proposed, then meet
in an exact join: two similar sets always share one of their rarest shingles.
Pairs that are in one component already are left out there, so large groups of
copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from carestar.llm.tokens import ranges, text_slices
from carestar.plans.identity import connected_components
from carestar.session import ensure_checkpoint_dir

#: Values of a signature, and sorted orders over it.
VALUES, ORDERS = 48, 12
#: Values that documents of one region have in common at least.
DEPTH = 3
#: Documents of a region that are compared with each other.
BLOCK = 256
#: Partners that a document proposes in one order, its region's centres apart. With more it is crowded.
PARTNERS = 5
#: By how much a signature may underrate the similarity, over three standard deviations.
SLACK = 0.2
#: Crowded documents, about, by which shingles are ordered from rare to common.
SAMPLE = 8192
#: Hash values that tell which texts a join needs; documents beyond these only make it read more.
SLOTS = 1 << 20
#: Pairs that the exact join looks at in one go.
AT_ONCE = 1 << 20
#: Documents with one shingle that are paired where they meet. More are dealt out in blocks, each two of which are a piece of work.
FEW, DEALT = 256, 2048
#: Parity bytes by which documents of such blocks are compared; `parities` has at least as many.
SHORT = 128

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MIX = np.random.default_rng(11).integers(1, 1 << 32, (2, VALUES, 1), dtype=np.uint32) | np.uint32(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Distinct shingles as ascending 64-bit hashes; a text with fewer words is one shingle, one without has none."""
    found = (text or "").encode().translate(_LOWER).split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(codes))
    mixed = np.zeros(max(0, len(codes) - size + 1) if size else 0, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(codes) - size + 1 + k]
    return np.unique(mixed)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """VALUES minima under different mixes of the hashes, as 16 bits each."""
    low = ((shingle_set * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)
    least = np.full((VALUES, 1), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1 << 14):
        least = np.minimum(least, ((low[at:at + (1 << 14)] ^ _MIX[0]) * _MIX[1]).min(1, keepdims=True))
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2").ravel()


def parities(shingle_set: np.ndarray) -> bytes:
    """For each value of some bits of the hash, whether an odd number of shingles has it; one value a shingle or more."""
    values = 1 << max(10, len(shingle_set).bit_length())
    at = (shingle_set >> np.uint64(20)) & np.uint64(values - 1)
    return np.packbits((np.bincount(at.astype(np.int64), minlength=values) & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of shingles that only one of two sets has, by their parities; never more than there are."""
    a, b = sorted((a, b), key=len)
    size, bits = len(b), int.from_bytes(b)
    while size > len(a):
        size //= 2
        bits = (bits >> 8 * size) ^ (bits & ((1 << 8 * size) - 1))
    return (bits ^ int.from_bytes(a)).bit_count()


def similar_sets(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection has at least `percent` of the union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def region_pairs(rows: np.ndarray, least: int, depth: int = DEPTH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows worth confirming among sorted signatures that share their first `depth` values.

    A pair of a row with itself says that the row is crowded: it may have more partners than were proposed.
    """
    todo = [(0, len(rows), depth)]
    if len(rows) > BLOCK:
        yield np.arange(len(rows)), np.arange(len(rows))
    while todo:
        start, stop, depth = todo.pop()
        part = rows[start:stop]
        if len(part) < 2:
            continue
        ordered = np.sort(part, axis=0)  # a value that most rows share lies in the middle of its column
        centre = (part == ordered[len(part) // 2]).sum(1).argmax()
        close = np.nonzero((part == part[centre]).sum(1) >= least)[0]
        close = close[close != centre]
        yield close + start, np.full(len(close), centre + start)
        if len(part) <= BLOCK:
            same = np.zeros((len(part), len(part)), np.uint8)
            for column in part.T:
                same += column[:, None] == column
            np.fill_diagonal(same, 0)
            for _ in range(min(PARTNERS, len(part) - 1)):
                best = same.argmax(1)
                own = np.nonzero(same[np.arange(len(part)), best] >= least)[0]
                yield own + start, best[own] + start
                same[np.arange(len(part)), best] = 0
            crowded = np.nonzero(same.max(1) >= least)[0] + start
            yield crowded, crowded
        elif depth < VALUES:
            edges = np.nonzero(np.diff(part[:, depth].astype(np.int32)))[0] + 1
            todo += [(start + a, start + b, depth + 1) for a, b in zip([0, *edges], [*edges, len(part)])]


def _hash_documents(words: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [shingles(text, words) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                 pa.array([parities(s) if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature", "parities"])
    return hashed


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature once for each order: the order's number, then the values from its own start on."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u2").reshape(-1, VALUES)
        for order in range(ORDERS):
            turned = np.roll(rows, -order * (VALUES // ORDERS), axis=1)
            keys = [bytes([order]) + row.tobytes() for row in turned]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column("node")], ["key", "node"])


def _regions(least: int):
    """Pairs inside each region of a sorted partition. The first and last region may go on in the next
    partition: their rows count as crowded, and their centres come out as rows with a key."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        keys, nodes = table["key"].to_pylist(), table["node"].to_numpy()
        raw = np.frombuffer(b"".join(keys), np.uint8).reshape(len(keys), -1)
        heads = raw[:, :1 + 2 * DEPTH]
        rows = np.ascontiguousarray(raw[:, 1:]).view(">u2").astype(np.uint16)
        edges = np.nonzero((heads[1:] != heads[:-1]).any(1))[0] + 1
        starts, stops = np.concatenate(([0], edges)), np.append(edges, len(keys))
        left, right = [], []
        for start, stop in zip(starts, stops):
            if stop - start > 1:
                for a, b in region_pairs(rows[start:stop], least):
                    left.append(nodes[start + a])
                    right.append(nodes[start + b])
        border = []
        for start, stop in {(starts[0], stops[0]), (starts[-1], stops[-1])}:
            part = rows[start:stop]
            left.append(nodes[start:stop])
            right.append(nodes[start:stop])
            border.append(int(start + (part == np.sort(part, axis=0)[len(part) // 2]).sum(1).argmax()))
        pairs = np.unique(np.sort(np.stack([np.concatenate(left), np.concatenate(right)], 1), axis=1), axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(pairs[:, 0], nodes[border]), pa.int64()), pa.array(np.append(pairs[:, 1], nodes[border]), pa.int64()),
             pa.array([None] * len(pairs) + [keys[k] for k in border], pa.binary())], ["a", "b", "key"])
    return found


def _meet_centres(centres: dict[bytes, tuple[bytes, int]], least: int):
    """Pairs of nodes and the centre of their region that look alike; centres has the key and node for a region's common prefix."""
    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turned in _orders(batches):
            rows = [(key, node, *centres[key[:1 + 2 * DEPTH]]) for key, node in zip(*(column.to_pylist() for column in turned.columns))
                    if key[:1 + 2 * DEPTH] in centres]
            if rows:
                own, nodes, centre, others = zip(*rows)
                own, centre = (np.frombuffer(b"".join(keys), np.uint8).reshape(len(rows), -1)[:, 1:].reshape(len(rows), VALUES, 2)
                               for keys in (own, centre))
                pairs = np.sort(np.array([nodes, others], np.int64), axis=0)
                pairs = pairs[:, ((own == centre).all(2).sum(1) >= least) & (pairs[0] != pairs[1])]
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
    return met


def _possible(percent: int):
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            few = [(100 + percent) * least_difference(a, b) <= (100 - percent) * shingles
                   for a, b, shingles in zip(*(batch.column(c).to_pylist() for c in ("parities", "others", "both")))]
            yield batch.select(["a", "b"]).filter(pa.array(few, pa.bool_()))
    return possible


def _confirm(words: int, percent: int):
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            same = [similar_sets(shingles(a, words), shingles(b, words), percent)
                    for a, b in zip(part.column("text").to_pylist(), part.column("other").to_pylist())]
            yield part.select(["a", "b"]).filter(pa.array(same, pa.bool_()))
    return confirmed


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of all rows with one of the ids, and of few others: most texts that a join doesn't need stay where they are."""
    slots = ids.select(F.pmod(F.xxhash64(ids.columns[0]), F.lit(SLOTS)).alias("slot")).distinct()
    return docs.select("doc_id", "text").join(F.broadcast(slots), F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) == F.col("slot"), "left_semi")


def confirmed_links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar. Texts are read only where the parities leave it open."""
    sets = nodes.select("node", "n_shingles", "parities")
    pairs = (pairs.join(sets.withColumnsRenamed({"node": "a", "n_shingles": "n"}), "a")
             .join(sets.withColumnsRenamed({"node": "b", "parities": "others"}), "b")
             .select("a", "b", "parities", "others", (F.col("n") + F.col("n_shingles")).alias("both"))
             .mapInArrow(_possible(percent), "a long, b long").distinct().checkpoint())
    both = (pairs.join(_texts(docs, pairs.select("a")).withColumnRenamed("doc_id", "a"), "a")
            .join(_texts(docs, pairs.select("b")).withColumnsRenamed({"doc_id": "b", "text": "other"}), "b").select("a", "b", "text", "other"))
    return both.mapInArrow(_confirm(words, percent), "a long, b long").checkpoint()


def likely_links(nodes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of nodes (node, signature) that look alike, and the crowded nodes."""
    least = int(VALUES * (percent / 100 - SLACK))
    forest = nodes.mapInArrow(_orders, "key binary, node long")
    found = (forest.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
             .mapInArrow(_regions(least), "a long, b long, key binary").checkpoint())
    head = F.substring("key", 1, 1 + 2 * DEPTH)
    # At most two centres for each partition. Of a region over several partitions the middle one meets all its rows.
    centres = (found.where("key IS NOT NULL").groupBy(head.alias("head"))
               .agg(F.count("*").alias("parts"), F.sort_array(F.collect_list(F.struct("key", "a"))).alias("all"))
               .where("parts > 1").select("head", F.expr("all[int(parts / 2)]").alias("c")).collect())
    pairs = found.where("key IS NULL AND a != b").select("a", "b")
    if centres:  # one function turns and compares: with two, every task would hold two Python workers
        of_region = {bytes(r.head): (bytes(r.c.key), r.c.a) for r in centres}
        pairs = pairs.unionByName(nodes.mapInArrow(_meet_centres(of_region, least), "a long, b long"))
    pairs = pairs.distinct()
    return pairs, found.where("key IS NULL AND a = b").select(F.col("a").alias("node")).distinct()


def rarest(shingle_set: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles from rare to common, so many that two similar sets share one of theirs."""
    seen = np.zeros(len(shingle_set), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingle_set), len(common) - 1)
        seen = np.where(common[at] == shingle_set, counts[at], 0)
    return shingle_set[np.argsort(seen, kind="stable")[:len(shingle_set) + 1 + -percent * len(shingle_set) // 100]]


def short_parities(found: list[bytes]) -> np.ndarray:
    """The parities of each set folded to SHORT bytes, as a row of integers."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint64).reshape(-1, SHORT // 8)) for p in found])


def sharing_pairs(group: np.ndarray, node: np.ndarray, label: np.ndarray, size: np.ndarray, rest: np.ndarray, percent: int,
                  block: np.ndarray | None = None, short: np.ndarray | None = None) -> np.ndarray:
    """Pairs of nodes of one group with different labels that can be similar if the group's shingle is the first they share.

    size counts a node's shingles and rest those from this one on. The intersection is no larger than
    either rest, which bounds the size of a partner. Of a group in two blocks, the first with the smaller
    sizes, only pairs across them are looked at. Pairs whose short parities differ too much are left out.
    """
    block = np.zeros(len(group), np.int64) if block is None else block
    order = np.lexsort((size, block, group))
    group, node, label, size, rest, block = (x[order] for x in (group, node, label, size, rest, block))
    short = None if short is None else short[order]
    most = rest * (100 + percent) // percent - size
    starts = np.append(0, np.nonzero(np.diff(group))[0] + 1)
    stops = np.append(starts[1:], len(group))
    mixed = np.minimum.reduceat(label, starts) != np.maximum.reduceat(label, starts)
    found = [np.zeros((0, 2), np.int64)]
    for start, stop in zip(starts[mixed], stops[mixed]):
        _, which, members = np.unique(label[start:stop], return_inverse=True, return_counts=True)
        large = which == members.argmax()  # the largest component meets the others' rows only
        rows = np.nonzero(~large)[0] + start
        low = start + np.searchsorted(size[start:stop], -(-percent * size[rows] // 100))
        high = start + np.searchsorted(size[start:stop], most[rows], "right")
        edge = start + np.searchsorted(block[start:stop], block[stop - 1])
        if edge > start:
            low, high = np.where(rows < edge, np.maximum(low, edge), low), np.where(rows < edge, high, np.minimum(high, edge))
        high = np.maximum(low, high)
        ends = np.cumsum(high - low)
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(AT_ONCE, ends[-1], AT_ONCE)), [0, len(rows)]))
        for a, b in zip(cuts, cuts[1:]):
            x, y = np.repeat(rows[a:b], (high - low)[a:b]), ranges(low[a:b], (high - low)[a:b])
            fit = (size[x] <= most[y]) & (label[x] != label[y])
            x, y = x[fit], y[fit]
            if short is not None:
                differ = sum(np.bitwise_count(column[x] ^ column[y]).astype(np.int64) for column in short.T)
                fit = (100 + percent) * differ <= (100 - percent) * (size[x] + size[y])
                x, y = x[fit], y[fit]
            found.append(np.sort(np.stack([node[x], node[y]], 1), axis=1))
    return distinct_pairs(np.concatenate(found))


def distinct_pairs(pairs: np.ndarray) -> np.ndarray:
    """Each row of two numbers once."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    return pairs[np.append(True, (pairs[1:] != pairs[:-1]).any(1))[:len(pairs)]]


def _pairs_of_blocks(percent: int):
    """Pairs within each cell, that is, between two blocks of a shingle's documents or inside its only one."""
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, short = [], []
        for batch in batches:
            if batch.num_rows:
                short.append(short_parities(batch.column("parities").to_pylist()))
                kept.append(batch.drop_columns(["parities"]))
        if kept:
            rows = pa.Table.from_batches(kept)
            cells = np.unique(np.stack([rows[c].to_numpy() for c in ("shingle", "low", "high")], 1), axis=0, return_inverse=True)[1].ravel()
            pairs = sharing_pairs(cells, *(rows[c].to_numpy() for c in ("node", "label", "size", "rest")), percent,
                                  rows["block"].to_numpy(), np.concatenate(short))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return paired


def block_pairs(rows: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) among documents that share a frequent shingle, every two blocks of them in a task of their own.

    rows: shingle, node, label, size, rest, and the row's block of so many blocks.
    """
    cells = rows.agg(F.sum((F.col("blocks") + 1) / 2 / DEALT)).first()[0]
    if not cells:
        return rows.select(F.col("node").alias("a"), F.col("node").alias("b"))
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(cells / 2))
    # The only block meets itself. Of several, each meets the others, and itself too.
    return (rows.join(nodes.select("node", "parities"), "node")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("shingle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "node", "label", "size", "rest", "parities")
            .repartition(parts, "shingle", "low", "high").mapInArrow(_pairs_of_blocks(percent), "a long, b long"))


def crowded_links(docs: DataFrame, nodes: DataFrame, crowded: DataFrame, words: int, percent: int) -> DataFrame:
    """All links (a, b) between crowded nodes (node, label) with different labels."""
    texts, total = _texts(docs, crowded.select("node")), crowded.count()
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total >> 12)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for text in part.column("text").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(shingles(text, words).view(np.int64))], ["shingle"])

    seen = (texts.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(max(1, total // SAMPLE))) == 0).mapInArrow(each, "shingle long")
            .groupBy("shingle").count().where("count > 1").toArrow())
    common, counts = seen["shingle"].to_numpy().view(np.uint64), seen["count"].to_numpy()
    order = np.argsort(common)
    common, counts = common[order], counts[order]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [shingles(text, words) for text in part.column("text").to_pylist()]
            first = [rarest(s, common, counts, percent) for s in sets]
            many, size = np.array([len(f) for f in first]), np.array([len(s) for s in sets])
            rows = np.stack([np.concatenate(first).view(np.int64), *(np.repeat(part.column(c).to_numpy(), many) for c in ("node", "label")),
                             np.repeat(size, many), np.repeat(size, many) - ranges(np.zeros(len(many), int), many)])
            target = rows[0] % parts
            rows = rows[:, np.argsort(target, kind="stable")]
            ends = np.cumsum(np.bincount(target, minlength=parts))
            own = [(k, rows[:, a:b].tobytes()) for k, (a, b) in enumerate(zip(np.append(0, ends), ends)) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in own], pa.int32()), pa.array([r for _, r in own], pa.binary())], ["part", "rows"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [np.frombuffer(r, np.int64).reshape(5, -1) for batch in batches for r in batch.column("rows").to_pylist()]
        if not blocks:
            return
        rows = np.concatenate(blocks, 1)
        rows = rows[:, np.lexsort((rows[3], rows[0]))]
        starts = np.append(0, np.nonzero(np.diff(rows[0]))[0] + 1)
        many = np.diff(np.append(starts, rows.shape[1]))
        mixed = np.minimum.reduceat(rows[2], starts) != np.maximum.reduceat(rows[2], starts)
        count, place = np.repeat(many, many), ranges(np.zeros(len(many), int), many)
        few = count <= FEW
        if few.any():
            pairs = sharing_pairs(*rows[:, few], percent)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs[:, 0], pairs[:, 1])] + [pa.nulls(len(pairs), pa.int64())] * 5, names)
        often = ~few & np.repeat(mixed, many)
        shingle, node, label, size, rest = rows[:, often]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (node, label, shingle, size, rest, place[often] // DEALT, -(-count[often] // DEALT))], names)

    names = ["a", "b", "shingle", "size", "rest", "block", "blocks"]
    found = (texts.join(crowded, F.col("doc_id") == F.col("node")).select("node", "label", "text")
             .mapInArrow(dealt, "part int, rows binary").repartition(parts, "part")
             .mapInArrow(met, ", ".join(f"{name} long" for name in names)).checkpoint())
    often = found.where("shingle IS NOT NULL").withColumnsRenamed({"a": "node", "b": "label"})
    pairs = found.where("shingle IS NULL").select("a", "b").unionByName(block_pairs(often, nodes, percent)).distinct()
    return confirmed_links(docs, nodes, pairs, words, percent)


def _components(links: DataFrame) -> DataFrame:
    """(node, label) of every node with a link; label is the smallest node of its component."""
    edges = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("hub")).distinct()
    return connected_components(edges, "node", "hub")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Documents are linked when their sets of `words`-word shingles (ASCII lower
    case) have at least `percent` of their union in common; component_id is
    the smallest doc_id that links reach, and that document is kept. Texts
    that are NULL or without words have no shingle and no link. Rows that
    repeat a doc_id count as one document; a row without doc_id is kept only
    if no other row has its set. Columns besides doc_id and text are not read.
    """
    ensure_checkpoint_dir(docs)
    hashed = docs.select("doc_id", "text").mapInArrow(
        _hash_documents(words), "doc_id long, n_shingles long, set_key binary, signature binary, parities binary").checkpoint()
    nodes = (hashed.where("n_shingles > 0").groupBy("set_key")
             .agg(F.min("doc_id").alias("node"), *(F.min(c).alias(c) for c in ("n_shingles", "signature", "parities")))
             .where("node IS NOT NULL").checkpoint())
    pairs, crowded = likely_links(nodes.select("node", "signature"), percent)
    links = confirmed_links(docs, nodes, pairs, words, percent)
    crowded = crowded.join(_components(links), "node", "left").select("node", F.coalesce("label", "node").alias("label")).checkpoint()
    labels = _components(links.unionByName(crowded_links(docs, nodes, crowded, words, percent)))
    sets = nodes.join(labels, "node", "left").select("set_key", F.coalesce("label", "node").alias("component_id"))
    return (hashed.select("doc_id", "n_shingles", "set_key").join(sets, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group, with all its columns; rows that repeat it go too.

    Texts that are NULL or without words are like no other, so they all stay.
    """
    kept = near_duplicates(docs, **settings).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
