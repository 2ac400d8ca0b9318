"""Join of documents whose sets of word n-grams are similar, by a forest of MinHash signatures.

Every document has one signature in each of several trees: a few small hash
values, packed so that sorted signatures form a prefix trie.  Documents that
share a prefix in some tree are candidates.  The prefix starts at the length
that finds a pair at the threshold with the target recall.  A sample of the
documents is then compared exactly with all others, and the prefix is shortened
until the similar pairs of the sample are found with that recall too.

All documents below the same prefix are tied to the smallest of them.  Documents
that are tied together, directly or not, are compared exactly, all with all, so
a pair that shares no prefix is still found if both are tied to a third.

Equal texts are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupcast.llm.components import components
from groupcast.llm.text import distinct, hash_spans, mix, pack, pieces, rolling, spans, split_words, text_bytes, unpack
from groupcast.session import checkpoint_root, ship_package

SLICE = 4 << 20
#: Columns of a piece of a group's n-gram table.
COLUMNS = 4096
#: The sample that sets the prefix: so many documents at most, each of up to so many bytes.
SAMPLE, SAMPLE_BYTES = 256, 16 << 10


def prefix_length(trees: int, longest: int, threshold: float, recall: float) -> int:
    """The longest prefix at which a pair of similarity ``threshold`` meets in one tree at least with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: pa.Array | pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``words`` words, with the n + 1 positions where each text's runs begin.

    A shorter text is one run; a text without words has none.
    """
    data, bounds = text_bytes(texts)
    starts, ends, first = split_words(data, bounds)
    hashes = hash_spans(data, starts, ends)
    runs, begins = rolling(hashes, first, words)
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for step in range(words - 1):
            there = count[short] > step
            total[there] = mix(total[there] + hashes[first[short[there]] + step] + np.uint64(step + 1))
        runs = np.insert(runs, begins[short], total)
        begins = begins + np.searchsorted(short, np.arange(len(begins)))
    return runs, begins


def signatures(runs: np.ndarray, begins: np.ndarray, trees: int, length: int, bits: int) -> np.ndarray:
    """Each text's signature in each tree: ``length`` values of ``bits`` bits, the first one highest; every text has a run.

    Equal leading values are equal leading bits, so sorted signatures are a prefix trie.
    """
    values = (runs >> np.uint64(32)).astype(np.uint32)
    # One row of factors a value, so that a shorter signature is a prefix of a longer one.
    factors, others = np.random.default_rng(5).integers(0, 1 << 31, (length, 2, trees), np.uint32).transpose(1, 2, 0) * np.uint32(2) + np.uint32(1)
    found = np.zeros((len(begins) - 1, trees), np.uint64)
    hashed, shifted = np.empty_like(values), np.empty_like(values)
    for tree in range(trees):
        for step in range(length):
            np.multiply(values, factors[tree, step], out=hashed)
            np.right_shift(hashed, np.uint32(15), out=shifted)
            np.bitwise_xor(hashed, shifted, out=hashed)
            np.multiply(hashed, others[tree, step], out=hashed)
            lowest = mix(np.minimum.reduceat(hashed, begins[:-1]).astype(np.uint64))
            found[:, tree] |= lowest >> np.uint64(64 - bits) << np.uint64(64 - bits * (step + 1))
    return found


def shared_prefixes(documents: DataFrame, texts: list[str], words: int, threshold: float, trees: int, length: int, bits: int) -> np.ndarray:
    """How many similar pairs of a sampled text and another document share a prefix of 0, 1, ... ``length`` values at most.

    Counted is the longest prefix in any tree.  Documents with the same n-grams are no pair, as every prefix finds them.
    """
    asked, asked_begins = shingles(pa.array(texts, pa.string()), words)
    asked_keys = signatures(asked, asked_begins, trees, length, bits)
    asked_text, asked = distinct(np.repeat(np.arange(len(texts)), np.diff(asked_begins)), asked)
    asked_sizes = np.bincount(asked_text, minlength=len(texts))
    known = np.unique(asked)

    def compare(batches):
        counts = np.zeros(length + 1, np.int64)
        for batch in batches:
            for part in pieces(batch, "text", SLICE):
                runs, begins = shingles(part.column("text"), words)
                text = np.repeat(np.arange(part.num_rows), np.diff(begins))
                met = (np.bincount(text[np.isin(runs, known)], minlength=part.num_rows) > 0)[text]
                text, runs = distinct(text[met], runs[met])
                # A similar document shares at least the part ``threshold`` of its own n-grams.
                sizes, asked_for = np.bincount(text, minlength=part.num_rows), np.isin(runs, known)
                near = np.flatnonzero((sizes > 0) & (np.bincount(text[asked_for], minlength=part.num_rows) >= threshold * sizes - 1e-3))
                asked_for &= np.isin(text, near)
                common = overlaps((np.searchsorted(near, text[asked_for]), runs[asked_for]), (asked_text, asked), len(near), len(texts))
                either = sizes[near][:, None] + asked_sizes - common
                here, there = np.nonzero((common >= threshold * either - 1e-3) & (common > 0) & (common < either))
                if len(here):
                    rows, place = np.unique(near[here], return_inverse=True)
                    keys = signatures(*shingles(part.column("text").take(pa.array(rows)), words), trees, length, bits)
                    # The smallest difference has the longest equal beginning.
                    apart = (keys[place] ^ asked_keys[there]).min(axis=1)
                    equal = [apart >> np.uint64(64 - bits * step) == 0 for step in range(1, length + 1)]
                    counts += np.bincount(np.sum(equal, axis=0), minlength=length + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length + 1)), pa.array(counts)], ["shared", "pairs"])

    found = documents.select("text").mapInArrow(compare, "shared long, pairs long").groupBy("shared").agg(F.sum("pairs")).collect()
    counts = np.zeros(length + 1, np.int64)
    for shared, pairs_found in found:
        counts[shared] = pairs_found
    return counts


def shortened(counts: np.ndarray, recall: float) -> int:
    """The longest prefix that finds the share ``recall`` of the pairs that ``shared_prefixes`` counted; one value at least."""
    length = len(counts) - 1
    while length > 1 and counts[length:].sum() < recall * counts.sum():
        length -= 1
    return length


def tie(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest id, and a link from every other id of a key to that."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    lowest = ids[new][np.cumsum(new) - 1]
    other = ids != lowest
    return keys[new], ids[new], ids[other], lowest[other]


def candidate_links(documents: DataFrame, rows: int, words: int, trees: int, length: int, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that tie together all of the ``rows`` documents (``id``, ``text``) sharing a prefix of ``length`` values in a tree.

    A task sorts one range of one tree's prefixes.  Prefixes are tied within a piece of text first, so that a very common one
    leaves each piece once.
    """
    ranges = rows // 250_000 + 1

    def send(batches):
        for batch in batches:
            for part in pieces(batch, "text", SLICE):
                runs, begins = shingles(part.column("text"), words)
                full = np.diff(begins) > 0
                if not full.any():
                    continue
                found = signatures(runs, np.append(begins[:-1][full], begins[-1]), trees, length, bits)
                ids = part.column("id").to_numpy()[full]
                sent, links = [], []
                for tree in range(trees):
                    keys, lowest, a, b = tie(found[:, tree], ids)
                    numbers, cuts = spans(keys, ranges)
                    sent += [(tree * ranges + at, pack(keys[low:high]), pack(lowest[low:high])) for at, low, high in zip(numbers, cuts[:-1], cuts[1:])]
                    links.append(np.stack([a, b]))
                # Links that are found already go along with any range.
                a, b = np.unique(np.concatenate(links, axis=1), axis=1)
                sent.append((int(ids[0]) % (trees * ranges), None, pack(np.concatenate([a, b]))))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*sent), (pa.int32(), pa.binary(), pa.binary()))], ["span", "keys", "ids"])

    def meet(table: pa.Table) -> pa.Table:
        keys, ids, links = [], [], []
        for packed, numbers in zip(table["keys"].to_pylist(), table["ids"].to_pylist()):
            if packed is None:
                links.append(unpack(numbers, np.int64).reshape(2, -1))
            else:
                keys.append(unpack(packed))
                ids.append(unpack(numbers, np.int64))
        if keys:
            links.append(np.stack(tie(np.concatenate(keys), np.concatenate(ids))[2:]))
        a, b = np.unique(np.concatenate(links, axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    return documents.mapInArrow(send, "span int, keys binary, ids binary").groupBy("span").applyInArrow(meet, "a long, b long")


def overlaps(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], rows: int, columns: int) -> np.ndarray:
    """How many values each of ``rows`` texts shares with each of ``columns``; both are (text, value) pairs without repeats."""
    shared = np.intersect1d(left[1], right[1])
    total = np.zeros((rows, columns), np.float32)
    for low in range(0, len(shared), COLUMNS):
        some = shared[low : low + COLUMNS]
        sides = []
        for (texts, values), count in ((left, rows), (right, columns)):
            at = np.minimum(np.searchsorted(some, values), len(some) - 1)
            inside = some[at] == values
            side = np.zeros((count, len(some)), np.float32)
            side[texts[inside], at[inside]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def pairs(texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links found within and between the blocks of each group of candidates: ``id``, ``links``, ``low``.

    ``texts`` has ``id``, ``text``, ``copies``, ``group``, ``block``, ``left``
    and ``right``: the text is in ``block``, and the task compares the blocks
    ``left`` and ``right``.  ``links`` counts the similar texts with their
    copies, and ``low`` ties all similar texts of the task together.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        groups = table["group"].to_numpy()
        order = np.lexsort((table["id"].to_numpy(), groups))
        cuts = np.flatnonzero(np.diff(groups[order], prepend=groups[order[0]] - 1, append=groups[order[-1]] + 1))
        found = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            part = table.take(pa.array(order[low:high]))
            ids, blocks = part["id"].to_numpy(), part["block"].to_numpy()
            same = part["left"][0].as_py() == part["right"][0].as_py()
            once = np.unique(ids, return_index=True)[1]
            part, ids, blocks = part.take(pa.array(once)), ids[once], blocks[once]
            runs, begins = shingles(part["text"], words)
            text = np.repeat(np.arange(len(ids)), np.diff(begins))
            text, runs = distinct(text, runs)
            sizes = np.bincount(text, minlength=len(ids))
            side = blocks == part["left"][0].as_py()
            here, there = np.flatnonzero(side), np.flatnonzero(side if same else ~side)
            if not len(here) or not len(there):
                continue
            place = np.zeros(len(ids), np.int64)
            place[here], place[there] = np.arange(len(here)), np.arange(len(there))
            own = side[text]
            other = own if same else ~own
            common = overlaps((place[text[own]], runs[own]), (place[text[other]], runs[other]), len(here), len(there))
            similar = common >= threshold * (sizes[here][:, None] + sizes[there] - common) - 1e-3
            similar &= (common > 0) & (here[:, None] != there)
            copies = part["copies"].to_numpy()
            links = np.zeros(len(ids), np.int64)
            links[here] += similar @ copies[there]
            if not same:
                links[there] += similar.T @ copies[here]
            lowest = lowest_reached(here, there, similar, len(ids))
            linked = links > 0
            found.append((ids[linked], links[linked], ids[lowest[linked]]))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "low"), columns)))

    return texts.groupBy("task").applyInArrow(compare, "id long, links long, low long")


def lowest_reached(here: np.ndarray, there: np.ndarray, similar: np.ndarray, count: int) -> np.ndarray:
    """The smallest position that each of ``count`` texts is connected to by similar pairs."""
    lowest = np.arange(count)
    while True:
        before = lowest.copy()
        lowest[here] = np.minimum(lowest[here], np.where(similar, lowest[there], count).min(axis=1))
        lowest[there] = np.minimum(lowest[there], np.where(similar, lowest[here][:, None], count).min(axis=0))
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, threshold: float = 0.8, recall: float = 0.9995, trees: int = 48, longest: int = 12, block: int = 512) -> DataFrame:
    """Each document's class of near duplicates: ``doc_id``, ``class_id``, ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word runs is ``threshold`` or more.  Linked documents, directly
    or through others, form a class, named by its smallest id.  ``n_links`` is
    the number of documents that a document is linked to, copies included.

    Words are separated by ASCII white space and compared as they are.  A text
    of fewer words is one run.  A null text, or one without words, is linked to
    nothing and is its own class.  Ids are distinct integers; rows that share an
    id and a text count as copies.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    worded = rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("id").isNotNull())
    digests = worded.select("id", F.unhex(F.md5("text")).alias("digest")).checkpoint()
    texts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))

    length = prefix_length(trees, longest, threshold, recall)
    bits = 64 // length
    sampled = [row["first"] for row in texts.orderBy("digest").limit(SAMPLE).collect()]
    sample = worded.where(F.col("id").isin(sampled) & (F.octet_length("text") <= SAMPLE_BYTES)).dropDuplicates(["id"]).collect()
    if sample:
        length = shortened(shared_prefixes(worded, [row["text"] for row in sample], words, threshold, trees, length, bits), recall)
    tied = components(candidate_links(worded, digests.count(), words, trees, length, bits))
    members = texts.join(tied, F.col("first") == F.col("node")).select("first", "copies", F.col("root").alias("group")).checkpoint()
    # Groups of a few texts share a task; a large group is cut into blocks, and every pair of blocks is a task.
    sizes = members.groupBy("group").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / block))
    tasks = (sizes.agg(F.sum("count")).first()[0] or 0) // (block // 4) + 1
    members = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = members.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    members = members.withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.xxhash64("group", "left", "right")))
    compared = rows.join(members.drop("count", "blocks", "other"), F.col("id") == F.col("first")).drop("first")
    found = pairs(compared, words, threshold).checkpoint()

    classes = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    texts = texts.join(links, "first", "left").join(classes, F.col("first") == F.col("node"), "left")
    texts = texts.select("digest", F.coalesce("root", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = digests.join(texts, "digest").select(F.col("id").alias("doc_id"), "class_id", "n_links")
    rest = rows.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]") & F.col("id").isNotNull(), F.lit(False)))
    return known.union(rest.select(F.col("id"), F.col("id"), F.lit(0).cast("long")))
