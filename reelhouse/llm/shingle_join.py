"""Self-join of documents by the Jaccard similarity of their word shingles.

Equal sets are one class. Classes whose signatures share a key are candidates (see
``shingle_sets``). Within a key, classes are compared with one pivot, and only those that differ
from it with the others, block against block. Pairs are never listed, and links join into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components
from reelhouse.llm.packed_keys import packed, text_parts, unpacked
from reelhouse.llm.shingle_sets import SetIndex, WordHashes, jaccard_links, shingle_set, signatures
from reelhouse.llm.storage import cut_lineage, write_rows

# A key of more classes than this is wide. Classes with no more wide keys than their reserve do without them.
WIDE_KEY = 30
BLOCK_CLASSES = 2000
# Keys of so many documents, and at most about so many keys, are dealt to parts together.
KEYED_DOCUMENTS, HELD_KEYS = 5000, 1_500_000
FILTER_BITS = 1 << 26


def _class_of(hashes: np.ndarray) -> int:
    """One number for a whole set."""
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _signed(documents: DataFrame, similarity: float) -> DataFrame:
    """Two kinds of rows from one pass over the texts, told apart by ``n``.

    With ``n`` = -1 a row is a signature ``key`` that several classes have and one of these, its number and reserve in ``signed``.
    Others describe a document: its class in ``signed``, its ``doc_id`` in ``key`` and its number of shingles ``n``, or -2 - ``n``
    if it has no ``doc_id``.
    """
    parts = text_parts(documents)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, seen = WordHashes(), set()
        for batch in batches:
            for start in range(0, len(batch), KEYED_DOCUMENTS):
                rows = batch.iloc[start:start + KEYED_DOCUMENTS]
                keys, classes, held, sizes, own_classes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], 0, [], []
                for text in rows["text"]:
                    found = shingle_set(text, words)
                    own = _class_of(found) if len(found) else 0
                    sizes.append(len(found))
                    own_classes.append(own)
                    if not len(found) or own in seen:
                        continue
                    if len(seen) > 1_000_000:
                        seen.clear()
                    seen.add(own)
                    signed, reserve = signatures(found, similarity)
                    keys.append(signed)
                    # The lowest byte of a class's number makes room for its reserve.
                    classes.append(np.full(len(signed), (own & ~0xFF) | min(reserve, 255), dtype=np.int64))
                    held += len(signed)
                    if held > HELD_KEYS:
                        yield packed(parts, np.concatenate(keys), np.concatenate(classes)).assign(sizes=None)
                        keys, classes, held = keys[:1], classes[:1], 0
                yield packed(parts, np.concatenate(keys), np.concatenate(classes)).assign(sizes=None)
                ids, sizes = rows["doc_id"].to_numpy(dtype=np.int64), np.array(sizes, dtype=np.int64)
                yield pd.DataFrame({"part": [int(ids[0]) % parts], "keys": [ids.tobytes()], "values": [np.array(own_classes, dtype=np.int64).tobytes()],
                                    "sizes": [np.where(rows["unnamed"].to_numpy(), -2 - sizes, sizes).tobytes()]})

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        is_key = rows["sizes"].isna()
        key, signed = (unpacked(rows[c][is_key], np.int64) for c in ("keys", "values"))
        order = np.lexsort((signed, key))
        key, signed = key[order], signed[order]
        new = np.append(True, (key[1:] != key[:-1]) | (signed[1:] != signed[:-1]))[:len(key)]
        key, signed = key[new], signed[new]
        same = key[1:] == key[:-1]
        wanted = (np.append(False, same) | np.append(same, False))[:len(key)]
        described = {name: unpacked(rows[c][~is_key], np.int64) for name, c in (("key", "keys"), ("signed", "values"), ("n", "sizes"))}
        return pd.concat([pd.DataFrame({"key": key[wanted], "signed": signed[wanted], "n": -1}), pd.DataFrame(described)])

    named = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), "text")
    return (named.mapInPandas(sign, "part long, keys binary, values binary, sizes binary")
            .groupBy("part").applyInPandas(shared, "key long, signed long, n long"))


def _compare(groups: DataFrame, documents: DataFrame, classes: DataFrame, hundredths: int, led: bool = False) -> DataFrame:
    """Links between the queries and the members of each group, without those that others of the group imply.

    ``groups`` has ``family``, ``group``, ``id``, ``query`` and ``member``. If they are ``led``, the one query that is no member goes
    first, and those that it joins need no comparison of their own: what they are like is joined too or asks for them.
    """
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), dtype=np.int64)]
        is_member, ids = group["member"].to_numpy(), group["id"].to_numpy()
        queries, members = np.flatnonzero(group["query"]), np.flatnonzero(is_member)
        if len(queries) and len(members):
            queries = queries[np.argsort(is_member[queries], kind="stable")]
            hashes = [np.frombuffer(h, dtype=np.uint64) for h in group["hashes"]]
            sets_of_members, index = [hashes[m] for m in members], None
            joined = np.arange(len(ids))  # rows with the same number are linked already
            for query in queries:
                if led and query != queries[0] and joined[query] == joined[queries[0]]:
                    continue
                if len(queries) == 1 or led and query == queries[0]:
                    like = jaccard_links(hashes[query], sets_of_members, hundredths)
                else:
                    index = index or SetIndex(sets_of_members)
                    like = index.links(hashes[query], hundredths)
                linked = members[like]
                linked = linked[joined[linked] != joined[query]]
                if len(linked):
                    numbers, first = np.unique(joined[linked], return_index=True)
                    found.append(np.stack([ids[linked[first]], np.full(len(first), ids[query])], axis=1))
                    joined[np.isin(joined, numbers)] = joined[query]
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return _with_sets(groups, documents, classes).groupBy("family", "group").applyInPandas(compare, "a long, b long").where("a != b")


def _block_pairs(families: DataFrame) -> DataFrame:
    """Groups for ``_compare`` in which every class marked ``unlike`` meets all classes of its family once.

    ``families`` has ``family``, ``id`` and ``unlike``. Small families are one group. In larger ones the unlike classes
    fill the first blocks and the others the following ones, and a group is a pair of blocks, the first of unlike classes.
    """
    blocks = families.groupBy("family").agg(F.count("*").alias("n"), F.count_if("unlike").alias("n_unlike")).where("n_unlike > 0").select(
        "family", F.ceil(F.col("n_unlike") / BLOCK_CLASSES).alias("queried"),
        F.when(F.col("n") > BLOCK_CLASSES, F.ceil((F.col("n") - F.col("n_unlike")) / BLOCK_CLASSES)).otherwise(0).alias("others"))
    number = F.xxhash64("id")
    block = (F.when(F.col("unlike") | (F.col("others") == 0), F.pmod(number, "queried"))
             .otherwise(F.col("queried") + F.pmod(number, F.greatest("others", F.lit(1)))))
    partners = F.when(F.col("unlike"), F.col("queried") + F.col("others")).otherwise(F.col("queried"))
    first, second = F.least("block", "partner"), F.greatest("block", "partner")
    return (families.join(blocks, "family").withColumn("block", block)
            .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)))
            .select("family", (first * (F.col("queried") + F.col("others")) + second).alias("group"), "id",
                    (F.col("unlike") & (F.col("block") == first)).alias("query"), (F.col("block") == second).alias("member")))


def link_documents(documents: DataFrame, hundredths: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Documents link if their sets of distinct 5-word shingles have a Jaccard similarity of at least
    ``hundredths`` / 100. Null and empty texts have no shingles and link with nothing. Every input
    row gives one row, repeated ones too. Other columns are ignored.
    """
    signed = write_rows(_signed(documents, hundredths / 100))
    size = F.when(F.col("n") < 0, -2 - F.col("n")).otherwise(F.col("n"))
    described = signed.where("n != -1").select(F.when(F.col("n") >= 0, F.col("key")).alias("doc_id"), size.alias("n_shingles"),
                                               F.when(size > 0, F.col("signed")).alias("class"))
    classes = (described.where("class is not null and doc_id is not null").groupBy("class")
               .agg(F.min("doc_id").alias("id")))
    classes = cut_lineage(classes)

    shared = signed.where("n = -1").select(
        "key", F.col("signed").bitwiseAND(~0xFF).alias("stem"), F.col("signed").bitwiseAND(0xFF).alias("reserve"))
    # A class has no more keys than its text has words.
    of_class = Window.partitionBy("stem")
    # Most texts that only have a passage in common share fewer keys than any similar pair.
    shared = write_rows(shared.withColumn("keys", F.count("*").over(of_class)).where("keys > reserve").drop("keys"))
    widths = shared.groupBy("key").agg(F.count("*").alias("width")).where("width > 1")
    numbered = classes.select(F.col("class").bitwiseAND(~0xFF).alias("stem"), "id")
    members = write_rows(shared.join(widths, "key")
                          .withColumns({"wide": F.count_if(F.col("width") > WIDE_KEY).over(of_class),
                                        "weight": F.sum("width").over(of_class), "keys": F.count("*").over(of_class)})
                          .where(f"keys > reserve and (width <= {WIDE_KEY} or wide > reserve)")
                          .join(numbered, "stem").select("key", "id", "weight"))

    # The heaviest class of a key is its pivot, and the heaviest pivot that this one meets leads the key's family. Edited
    # copies of one text thus form one family. Classes that share a key always share a family.
    pivots = members.groupBy("key").agg(F.max(F.struct("weight", "id")).alias("pivot"))
    met = members.join(pivots, "key")
    leaders = met.groupBy(F.col("id").alias("met")).agg(F.max("pivot")["id"].alias("family"))
    # Leaders are looked up once for each key, as the pivot of a large family is that of many rows.
    led = pivots.select("key", F.col("pivot.id").alias("met")).join(leaders, "met").select("key", "family")
    families = cut_lineage(members.select("key", "id").join(led, "key").select("family", "id").distinct().where("id != family"))

    # A family of one block is settled in one go. In larger ones each block meets the pivot first.
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_CLASSES).alias("blocks"))
    of_members = families.join(sizes, "family").select(
        "family", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("group"), "id", (F.col("blocks") == 1).alias("query"), F.lit(True).alias("member"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("group")
    of_pivots = sizes.select("family", every_block, F.col("family").alias("id"), F.lit(True).alias("query"), F.lit(False).alias("member"))
    links = cut_lineage(_compare(of_members.union(of_pivots), documents, classes, hundredths, led=True))

    # Classes unlike the pivot of a large family may still be like members in other blocks.
    large = cut_lineage(families.join(sizes.where("blocks > 1"), "family", "left_semi"))
    if not large.isEmpty():
        like = links.select(F.col("a").alias("id"), F.col("b").alias("family"), F.lit(True).alias("like"))
        marked = cut_lineage(large.join(like, ["family", "id"], "left").select("family", "id", F.col("like").isNull().alias("unlike")))
        links = links.union(_compare(_block_pairs(marked), documents, classes, hundredths))
    components = connected_components(links)

    reached = classes.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "class", F.coalesce("component_id", "id").alias("component_id"))
    return (described.join(reached, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _with_sets(groups: DataFrame, documents: DataFrame, classes: DataFrame) -> DataFrame:
    """The groups with the shingle ``hashes`` of each class, made again from the text of its first document.

    Only texts that may be needed are shuffled, and sets go straight to their groups.
    """
    groups = cut_lineage(groups.join(classes, "id"))

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, text, found, right, last, placed = WordHashes(), None, b"", None, None, set()
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.id != last:
                    last, placed = row.id, set()
                if row.text != text:
                    text, hashes = row.text, shingle_set(row.text, words)
                    found, right = hashes.tobytes(), _class_of(hashes) if len(hashes) else None
                place = (row.family, row.group, row.member)
                if right == row.own and place not in placed:  # ids may repeat
                    placed.add(place)
                    rows.append((row.family, row.group, row.id, row.query, row.member, found))
            yield pd.DataFrame(rows, columns=["family", "group", "id", "query", "member", "hashes"])

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where(may_be_in(groups.select("id"))(F.col("id")))
    return (texts.repartition("id").join(groups.withColumnRenamed("class", "own"), "id").sortWithinPartitions("id")
            .mapInPandas(make, "family long, group long, id long, query boolean, member boolean, hashes binary"))


def may_be_in(ids: DataFrame) -> Callable[[Column], Column]:
    """A condition true for all of the ids and for few others, by a bitmap of 8 MB whatever their number."""
    def place(number: Column) -> Column:
        return F.pmod(F.xxhash64(number), F.lit(FILTER_BITS))

    at = place(F.col("id")) + 1
    parts = (ids.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, bits in parts:
        bitmap[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def is_set(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda number: is_set(place(number))
